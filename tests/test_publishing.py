"""Test the stored output of report jobs, including after failures, crashes and reruns."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from leafleague import Period
from leafleague.operators.deliveries import (
    get_latest_deliveries,
    get_latest_deliveries_in_period,
)
from leafleague.plans import reports
from leafleague.plans.reports.pack import read_editions
from leafleague.plans.reports.publishing import (
    HEADER_LINES_TABLE,
    ROWS,
    RUN_LOG_TABLE,
    ReportValidationError,
)
from leafleague.plans.reports.single import report_folder
from leafleague.segments import AS_EST
from leafleague.sources.store import Store
from leafleague.sources.tables import read_transactions
from tests.support import (
    make_amendment,
    crash_before_commit,
    write_input_files,
    lot,
    make_request,
    collect_sorted,
)

ESTATE_LOTS = [lot("A", 1, 5), lot("A", 1, 4, 2024)]
FACTORY_LOTS = [lot("B", 1, 5, est_blf="BLF"), lot("B", 1, 4, 2024, est_blf="BLF")]
ORTHODOX = [lot("C", 1, 5, category="ORTHODOX")]


def collect_gardens(df):
    return collect_sorted(df.filter("NOT is_total"), "segment", "garden")


def list_table_files(store, table, pattern):
    root = Path(store.root.removeprefix("file:"))
    return [
        file
        for folder in store.files(table).folders
        for file in sorted((root / folder).glob(pattern))
    ]


def test_report_overwrites_previous_output_with_same_name(spark, tmp_path, output):
    reports.report_as_est(
        spark,
        write_input_files(tmp_path / "old", sale_transactions=ESTATE_LOTS),
        output=output,
    )
    new_input_dir = write_input_files(
        tmp_path / "new", sale_transactions=[lot("Z", 1, 1, sale_no=20)]
    )
    reports.report_as_est(spark, new_input_dir, output=output)

    store = Store(spark, f"{output}/segment=AS EST")
    assert collect_gardens(store.read(ROWS)) == [("AS EST", "Z")]
    header = collect_sorted(store.read(HEADER_LINES_TABLE), "line_no", "line")
    assert len(header) == 9
    assert (8, "To Sale No: 20") in header


def test_strict_report_fails_on_invalid_year_and_keeps_previous_output(
    spark, tmp_path, output
):
    input_dir = write_input_files(tmp_path, sale_transactions=ESTATE_LOTS)
    reports.report_as_est(spark, input_dir, output=output, strict=True)
    write_input_files(
        tmp_path, sale_transactions=[lot("Z", 1, 1), lot("Z", 1, 1, fin_year="FY25")]
    )

    with pytest.raises(
        ReportValidationError, match="AS EST: rows with an unreadable fin_year: 1"
    ):
        reports.report_as_est(spark, input_dir, output=output, strict=True)

    assert collect_gardens(Store(spark, report_folder(output, AS_EST)).read(ROWS)) == [
        ("AS EST", "A")
    ]


def test_report_name_does_not_allow_path_traversal(spark, tmp_path, output):
    filters = {
        "areas": ["AS"],
        "centres": ["KOL"],
        "categories": ["CTC"],
        "est_blfs": ["EST"],
    }
    input_dir = write_input_files(tmp_path, sale_transactions=ESTATE_LOTS)
    report_df = reports.custom_report(
        spark, input_dir, output=output, name="../a: *", cutoff=Decimal(1), **filters
    )
    assert collect_sorted(report_df, "segment", "cur_rank") == [
        ("../a: *", None),
        ("../a: *", 1),
    ]
    assert len(list(Path(output).iterdir())) == 1


def test_combine_reports_preserves_order_and_suffixes_duplicate_names(
    spark, tmp_path, output
):
    input_dir = write_input_files(
        tmp_path, sale_transactions=ESTATE_LOTS + FACTORY_LOTS
    )
    reports.report_as_est(spark, input_dir, output=f"{tmp_path}/may")
    reports.report_as_blf(spark, input_dir, output=f"{tmp_path}/may")
    reports.report_as_blf(spark, input_dir, output=f"{tmp_path}/june")
    folders = [
        "may/segment=AS BLF",
        "failed",
        "may/segment=AS EST",
        "june/segment=AS BLF",
    ]

    pack_df = reports.combine_reports(
        spark, str(tmp_path), folders=folders, output=output
    )

    expected = [(1, "AS BLF"), (2, "AS EST"), (3, "AS BLF_copy")]
    assert (
        collect_sorted(pack_df.filter("is_total"), "segment_no", "segment") == expected
    )
    headers_df = Store(spark, output).read(HEADER_LINES_TABLE)
    assert (
        collect_sorted(headers_df.filter("line_no = 1"), "segment_no", "segment")
        == expected
    )
    with pytest.raises(FileNotFoundError):
        reports.combine_reports(spark, str(tmp_path), folders=["failed"], output=output)


def test_strict_pack_skips_failed_segments_and_logs_reasons(spark, tmp_path, output):
    lots = [*ESTATE_LOTS, *FACTORY_LOTS, *ORTHODOX, lot("A", 1, 1, fin_year="")]
    pack_df = reports.report_pack(
        spark,
        write_input_files(tmp_path, sale_transactions=lots),
        output=output,
        strict=True,
    )

    store = Store(spark, output)
    assert collect_gardens(pack_df) == [("AS BLF", "B")]
    assert set(collect_sorted(store.read(HEADER_LINES_TABLE), "segment")) == {
        ("AS BLF",)
    }
    assert {
        ("AS EST", "bad_year", "rows with an unreadable fin_year: 1"),
        ("AS BLF", "ok", None),
        ("AS ORTH", "missing_season", "nothing sold in season 2024"),
        ("CA TP", "missing_season", "nothing sold in season 2025"),
    } <= set(collect_sorted(store.read(RUN_LOG_TABLE), "segment", "status", "reason"))


def test_empty_run_does_not_return_stale_pack(spark, tmp_path, output):
    reports.report_pack(
        spark,
        write_input_files(tmp_path / "old", sale_transactions=ESTATE_LOTS),
        output=output,
    )
    zero_weight_dir = write_input_files(
        tmp_path / "new", sale_transactions=[lot("A", 0, 5)]
    )

    assert reports.report_pack(spark, zero_weight_dir, output=output).isEmpty()

    store = Store(spark, output)
    assert set(collect_sorted(store.read(ROWS), "run_no")) == {(1,)}
    assert set(collect_sorted(store.read(RUN_LOG_TABLE), "run_no")) == {(1,), (2,)}


def test_only_valid_requests_are_published(spark, tmp_path, output):
    requests = [
        make_request(5, cutoff=Decimal("7500.5")),
        make_request(6, prev_season=2020),
        make_request(9, cutoff=None),
    ]
    input_dir = write_input_files(
        tmp_path, sale_transactions=ESTATE_LOTS, report_requests=requests
    )

    outcomes_df = reports.pack_skip_failed(spark, input_dir, output=output)

    assert collect_sorted(outcomes_df) == [
        (5, "ok", 2, 0, 1),
        (6, "missing_season", 1, 0, None),
        (9, "ok", 2, 0, 2),
    ]
    store = Store(spark, output)
    assert store.files(ROWS).parts == {ROWS.part(5), ROWS.part(9)}
    cutoffs = collect_sorted(
        store.read(HEADER_LINES_TABLE).filter("line_no = 9"), "line"
    )
    assert cutoffs == [("Cut Off Qty: ",), ("Cut Off Qty: 7500.5",)]


def test_resume_after_crash_does_not_rewrite_committed_segments(
    spark, tmp_path, output
):
    input_dir = write_input_files(
        tmp_path, sale_transactions=[*ESTATE_LOTS, *FACTORY_LOTS, *ORTHODOX]
    )
    with crash_before_commit(number=2):
        reports.resume_pack(spark, input_dir, output=output)
    partial_store = Store(spark, output)
    assert collect_gardens(partial_store.read(ROWS)) == [
        ("AS BLF", "B"),
        ("AS EST", "A"),
    ]
    write_input_files(tmp_path, sale_transactions=[lot("TOO LATE", 1, 1)])

    resumed_df = reports.resume_pack(spark, input_dir, output=output).filter(
        "NOT is_total"
    )

    assert collect_sorted(resumed_df, "garden", "run_no") == [
        ("A", 1),
        ("B", 1),
        ("C", 2),
    ]
    files = sorted(Path(output).rglob("*"))
    assert set(list_table_files(partial_store, ROWS, "*")) < set(
        list_table_files(Store(spark, output), ROWS, "*")
    )
    reports.resume_pack(spark, input_dir, output=output)
    assert sorted(Path(output).rglob("*")) == files


def test_resume_recomputes_segments_when_period_changes(spark, tmp_path, output):
    input_dir = write_input_files(
        tmp_path, sale_transactions=[lot("A", 1, 1), lot("A", 2, 1, sale_no=22)]
    )
    for to_week, sold_qty in [(21, 1), (22, 3), (21, 1)]:
        period = Period(to_week=to_week)
        pack_df = reports.resume_pack(
            spark, input_dir, output=output, period=period, segments_per_run=None
        )
        assert collect_sorted(pack_df.filter("is_total"), "cur_sold_qty") == [
            (sold_qty,)
        ]


def test_cleaned_pack_matches_pack_from_manually_cleaned_lots(spark, tmp_path):
    later_load = {"loaded_at": datetime(2025, 6, 1)}
    duplicated, revalued, moved, cancelled = (
        lot("HILL", 6000, value) for value in (10, 20, 40, 80)
    )
    lighter_lot = lot(" hill", 1, 160, 2024)
    null_garden_lot = lot(None, 1, 1)
    heavier_lot = lighter_lot | {"total_weight": Decimal(2)}
    latest_revalued = revalued | later_load | {"sale_value": Decimal(320)}
    redelivered = [
        duplicated,
        latest_revalued,
        moved | later_load | {"sale_no": 30},
        heavier_lot,
    ]
    inserted = lot("Hill", 5, 640)
    dirty_dir = write_input_files(
        tmp_path / "dirty",
        sale_transactions=[
            duplicated,
            revalued,
            moved,
            cancelled,
            lighter_lot,
            null_garden_lot,
            *redelivered,
        ],
        lot_amendments=[
            make_amendment(1, cancelled, "cancel"),
            make_amendment(2, inserted),
        ],
    )
    clean_lots = [
        row | {"garden_mdm": "HILL"}
        for row in (duplicated, latest_revalued, heavier_lot, inserted)
    ]
    clean_dir = write_input_files(tmp_path / "clean", sale_transactions=clean_lots)

    pack_rows = collect_sorted(reports.cleaned_report_pack(spark, dirty_dir))

    assert len(pack_rows) == 2
    assert pack_rows == collect_sorted(reports.report_pack(spark, clean_dir))


def test_canonical_name_ignores_duplicate_and_cancelled_lots(run):
    duplicated = lot("hill", 1, 1)
    cancelled = [lot("Hill", 1, 1) for _ in range(3)]
    cancellations = [
        make_amendment(i, row, "cancel") for i, row in enumerate(cancelled)
    ]
    lots = [*[duplicated] * 3, *cancelled, lot("hILL", 1, 1), lot("hILL", 1, 1)]
    pack_df = run(reports.cleaned_report_pack, *lots, lot_amendments=cancellations)
    assert collect_sorted(pack_df.filter("NOT is_total"), "garden", "cur_sold_qty") == [
        ("hILL", 3)
    ]


@pytest.mark.parametrize("tables", ["sample_data", "odd_data"])
def test_latest_deliveries_in_period_match_full_table_deduplication(
    spark, request, tables
):
    lots_df = read_transactions(spark, request.getfixturevalue(tables))
    expected_df = get_latest_deliveries(lots_df).filter(Period().covers())
    assert collect_sorted(
        get_latest_deliveries_in_period(lots_df, Period())
    ) == collect_sorted(expected_df)


def test_republishing_empty_edition_removes_previous_rows(spark, tmp_path, output):
    for weight, expected_count in [(20000, 2), (-20000, 0)]:
        input_dir = write_input_files(
            tmp_path, sale_transactions=[lot("A", weight, weight)]
        )
        reports.publish_edition(spark, input_dir, output=output, last_sale=21)
        assert read_editions(spark, output).count() == expected_count
    assert not list(Path(output, "last_sale=21", ROWS.name).rglob("*.parquet"))


def test_republishing_edition_leaves_other_editions_unchanged(spark, tmp_path, output):
    input_dir = write_input_files(
        tmp_path, sale_transactions=[lot("A", 1, 1), lot("A", 2, 1, sale_no=2)]
    )
    reports.publish_edition(spark, input_dir, output=output, last_sale=21)
    reports.publish_edition(spark, input_dir, output=output, last_sale=2)
    write_input_files(tmp_path, sale_transactions=[lot("A", 4, 1)])
    reports.publish_edition(spark, input_dir, output=output, last_sale=2)

    totals_df = read_editions(spark, output).filter("is_total")
    assert collect_sorted(totals_df, "last_sale", "cur_sold_qty") == [(2, 7), (21, 1)]


def test_rerun_segment_with_empty_result_removes_stale_rows(spark, tmp_path, output):
    cancellations = [
        make_amendment(i, row, "cancel")
        for i, row in enumerate(ESTATE_LOTS + FACTORY_LOTS)
    ]
    input_dir = write_input_files(
        tmp_path,
        sale_transactions=ESTATE_LOTS + FACTORY_LOTS,
        lot_amendments=cancellations,
    )
    reports.report_pack(spark, input_dir, output=output)
    factory_files = Store(spark, output).files(ROWS).within({ROWS.part(2)})

    pack_df = reports.rerun_segment(spark, input_dir, output=output, name="AS EST")

    assert collect_gardens(pack_df) == [("AS BLF", "B")]
    assert Store(spark, output).files(ROWS) == factory_files
    assert Store(spark, output).files(HEADER_LINES_TABLE).parts == factory_files.parts
    with pytest.raises(ValueError, match="no segment named"):
        reports.rerun_segment(spark, input_dir, output=output, name="AS")


@pytest.mark.parametrize("size", ["small", "large"])
def test_parquet_files_are_sorted_in_report_order(
    spark, tmp_path, output, request, size
):
    if size == "large":
        request.getfixturevalue("as_if_large")
    input_dir = write_input_files(
        tmp_path, sale_transactions=[lot(f"G{n}", 1, n * 37 % 101) for n in range(200)]
    )
    reports.report_pack(spark, input_dir, output=output)

    store = Store(spark, output)
    parquet_rows = [
        row
        for file in list_table_files(store, ROWS, "*.parquet")
        for row in pq.read_table(file).to_pylist()
    ]
    assert [row["row_no"] for row in parquet_rows] == list(range(1, 202))


def test_csv_and_sheet_exports_preserve_edge_case_names(spark, tmp_path, output):
    # Synthetic names chosen to exercise CSV parsing edge cases.
    names = [
        "",
        " ",
        " A ",
        "\tA\t",
        "a,b",
        '"',
        '""',
        'a"b',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\r",
    ]
    names += [
        "a\\",
        '\\"',
        "#1",
        "null",
        "NaN",
        "garden",
        "\ufeffA",
        "th\u00e9 \U0001f343",
        "x" * 50_000,
    ]
    input_dir = write_input_files(
        tmp_path, sale_transactions=[lot(name, "0.07", 10**12) for name in names]
    )

    csv_df = reports.report_csv_roundtrip(spark, input_dir)
    sheets_df = reports.report_sheets(spark, input_dir, output=output)

    assert [name for _, name in collect_gardens(csv_df)] == sorted(names)
    assert collect_sorted(csv_df) == collect_sorted(
        spark.read.parquet(f"{output}/sheet_numbers/report=AS_EST")
    )
    assert collect_sorted(sheets_df.filter("line_no > 12"), "cell_a") == collect_sorted(
        csv_df, "garden"
    )
