"""Tests for the published output of sheets, CSV reports and report packs."""

import csv
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest

from leafleague import Period
from leafleague.plans import reports
from leafleague.plans.reports.handouts import list_published
from leafleague.sources import shelf
from tests.support import (
    assert_result,
    write_input_files,
    lot,
    make_request,
    segment,
    collect_sorted,
)

CODES = {
    "areas": ["AS"],
    "centres": ["KOL"],
    "categories": ["CTC"],
    "est_blfs": ["EST"],
}
COLUMN_HEADERS = [
    "Garden",
    *["Sold Qty", "Avg Price", "Rank"] * 2,
    "Diff Qty",
    "Diff Price",
]


def read_csv_bytes(directory):
    return {
        file.name: file.read_bytes() for file in sorted(Path(directory).glob("*.csv"))
    }


def list_visible_names(directory):
    return sorted(
        entry.name for entry in Path(directory).iterdir() if entry.name[0] not in "._"
    )


@pytest.mark.parametrize(
    ("job", "table", "lines"),
    [
        (reports.report_csv_roundtrip, "csv_reports", 201),
        (reports.report_sheets, "sheets", 213),
    ],
)
def test_report_files_are_identical_for_small_and_large_input_plans(
    spark, tmp_path, request, monkeypatch, job, table, lines
):
    monkeypatch.setattr(shelf, "ROWS_PER_FILE", 18)
    data = write_input_files(
        tmp_path, sale_transactions=[lot(f"G{n}", 1, n * 37 % 101) for n in range(200)]
    )
    assert job(spark, data, output=f"{tmp_path}/small").count() == lines
    request.getfixturevalue("as_if_large")
    job(spark, data, output=f"{tmp_path}/large")

    small, large = (
        read_csv_bytes(f"{tmp_path}/{size}/{table}/report=AS_EST")
        for size in ("small", "large")
    )
    assert small == large and len(small) == 12
    header, *rows = csv.reader(b"".join(small.values()).decode().splitlines())
    assert header[:2] == ["segment_no", "segment"]
    assert [int(row[2]) for row in rows] == list(range(1, lines + 1))


def test_direct_read_returns_only_latest_output_after_rerun(spark, tmp_path, output):
    old_data = write_input_files(
        tmp_path / "old", sale_transactions=[lot("A", 1, 1), lot("B", 1, 1, area="CA")]
    )
    for data in old_data, write_input_files(
        tmp_path / "new", sale_transactions=[lot("Z", 1, 1)]
    ):
        reports.report_csv_roundtrip(spark, data, output=output)
        reports.report_pack(spark, data, output=output)

    csv_df = spark.read.csv(f"{output}/csv_reports", header=True)
    for df in csv_df, spark.read.parquet(f"{output}/league_rows"):
        assert collect_sorted(df, "garden") == [("Grand Total",), ("Z",)]
    assert len(list(Path(output).glob("_superseded/*/csv_reports/report=*/*.csv"))) == 2


def test_requested_sheet_uses_its_own_seasons_week_range_and_cutoff(
    spark, tmp_path, output
):
    period = {"cur_season": 2000, "prev_season": 1999, "from_week": 53, "to_week": 60}
    requests = [
        make_request(7, None, cutoff=Decimal("0.001"), **period),
        make_request(8, cutoff=None, **period),
    ]
    lots = [lot("A", 123456, 308640, 2000, sale_no=2), lot(None, 1, 1, 2000, sale_no=3)]
    data = write_input_files(
        tmp_path, sale_transactions=lots, report_requests=[*requests, make_request(9)]
    )

    sheets_df = reports.requested_sheets(spark, data, output=output)

    assert [
        "|".join(row[3:]).rstrip("|")
        for row in collect_sorted(sheets_df.filter("request_id = 7"))
    ] == [
        "League Table",
        "Area: AS",
        "Est / Blf: EST",
        "Centre: KOL",
        "Current Season: Season- 2000 FY- 2000-1",
        "Previous Season: Season- 2000 FY- 2000-1",
        "From Sale No: 1",
        "Category: CTC",
        "To Sale No: 3",
        "Cut Off Qty: 0",
        "Season|2000-01|||1999-00|||Difference",
        "|".join(COLUMN_HEADERS),
        "A|1,23,456|3|1",
        "Grand Total|1,23,456|3",
    ]
    assert (
        sheets_df.filter("request_id = 8 AND line_no = 10").first().cell_a
        == "Cut Off Qty: "
    )
    for table in "sheets", "sheet_numbers", "sheet_layout":
        assert list_visible_names(f"{output}/{table}") == [
            "request_id=7",
            "request_id=8",
        ]


def test_column_widths_fit_longest_header_or_value(run):
    lots = [lot("LONGER THAN TOTAL", 1234567, 1234567), lot("A", "9999999.25", 1, 2024)]
    max_lengths = [17, 11, 9, 4, 12, 9, 4, 13, 10]
    assert_result(
        run(
            reports.report_column_widths, *lots, report_segments=[segment(width_pad=3)]
        ),
        "segment_no bigint, column_letter string, longest bigint, width bigint",
        *(
            (1, letter, length, length + 3)
            for letter, length in zip("abcdefghi", max_lengths, strict=True)
        ),
    )


def test_named_reports_hold_latest_version_and_packs_keep_their_snapshot(
    spark, tmp_path, output
):
    lots = [
        lot("A", 10000, 10000),
        lot("B", 1, 1, sale_no=22),
        lot("C", 1, 1, area="DO"),
    ]
    data = write_input_files(tmp_path, sale_transactions=lots)
    published_df = reports.published_reports(
        spark, data, output=output, last_sales=[21, 22]
    )
    as_est_widths = (13, 10, 11, 6, 10, 11, 6, 12, 12)
    do_est_counts_and_widths = (2, 0, *(width + 2 for width in as_est_widths))
    width_schema = ", ".join(f"width_{letter} bigint" for letter in "abcdefghi")
    assert_result(
        published_df,
        f"""published_name string, segment_no bigint, segment string, last_sale bigint,
            row_count bigint, ranked_rows bigint, {width_schema}""",
        ("AS_EST", 1, "AS EST", 22, 3, 1, *as_est_widths),
        ("DO_TR_EST", 3, "DO EST", 22, *do_est_counts_and_widths),
        ("pack_to_sale_21", 1, "AS EST", 21, 2, 1, *as_est_widths),
        ("pack_to_sale_21", 3, "DO EST", 21, *do_est_counts_and_widths),
        ("pack_to_sale_22", 1, "AS EST", 22, 3, 1, *as_est_widths),
        ("pack_to_sale_22", 3, "DO EST", 22, *do_est_counts_and_widths),
    )
    pack_contents = read_csv_bytes(f"{output}/pack_to_sale_22/sheets").values()
    assert [content.splitlines()[1][:8] for content in pack_contents] == [
        b"1,AS EST",
        b"3,DO EST",
    ]

    reversals = [row | {"total_weight": -row["total_weight"]} for row in lots]
    write_input_files(tmp_path, sale_transactions=reversals)
    reports.publish_reports(spark, data, output=output, last_sale=22)
    assert list_visible_names(output) == ["pack_to_sale_21"]


def test_failed_publish_does_not_expose_staged_output(spark, tmp_path, output):
    data = write_input_files(
        tmp_path, sale_transactions=[lot("A", 1, 1), lot("B", 1, 1, sale_no=22)]
    )
    reports.standard_sheet(spark, data, name="AS EST", output=output)
    with mock.patch.object(
        shelf.Publisher, "publish", side_effect=OSError
    ), pytest.raises(OSError):
        reports.standard_sheet(
            spark, data, name="AS EST", output=output, period=Period(to_week=22)
        )
    assert collect_sorted(
        list_published(spark, output), "published_name", "row_count"
    ) == [("AS_EST", 2)]


def test_report_name_cannot_traverse_paths_or_overwrite_unrelated_directory(
    spark, tmp_path, output
):
    data = write_input_files(tmp_path, sale_transactions=[lot("A", 1, 1)])
    assert (
        reports.custom_sheet(spark, data, name="../*", output=output, **CODES).count()
        == 14
    )
    assert collect_sorted(list_published(spark, output), "published_name") == [
        ("../*",)
    ]

    Path(output, "letters").mkdir()
    with pytest.raises(FileExistsError, match="not a published report"):
        reports.custom_sheet(spark, data, name="letters", output=output, **CODES)
    assert list_visible_names(output) == ["%2E.%2F%2A", "letters"]
