"""Test the weekly close, lot history and saved report audit on hand-computed examples."""

from datetime import datetime
from decimal import Decimal
from unittest import mock

import pytest

from leafleague.plans import archive, reports, warehouse
from leafleague.plans.archive.audit import FAULT_COUNTS
from leafleague.plans.reports import closing
from leafleague.plans.reports.publishing import HEADER_LINES_TABLE, ROWS
from leafleague.plans.warehouse.ingest import QUARANTINE_TABLE
from leafleague.plans.warehouse.transactions import SKIPPED_AMENDMENTS_TABLE
from leafleague.sources.schemas import CELL_COLUMNS
from leafleague.sources.store import Store
from tests.support import (
    QTY,
    VALUE,
    make_amendment,
    assert_result,
    lot_at_price,
    crash_before_commit,
    write_input_files,
    lot,
    collect_sorted,
)


def may_date(day):
    return datetime(2025, 5, day)


@pytest.fixture
def week(tmp_path):
    duplicated = lot_at_price("A", 6000, 2)
    cancelled = lot_at_price("B", 10000, 9)
    moved = lot_at_price("C", 500, 1)
    lines = ["2025,2025-26,14,KOL,AS,CTC,EST,A,,,,,,,,,2000,4000"] * 2 + ["cut,off"]
    return write_input_files(
        tmp_path,
        sale_transactions=[
            *[
                duplicated,
                duplicated,
                duplicated | {"total_weight": None},
                cancelled,
                lot_at_price("OLD", 1, 1, 2023),
            ],
            *[moved, moved | {"sale_no": 30, "loaded_at": may_date(1)}],
        ],
        lot_amendments=[
            make_amendment(1, cancelled, "cancel"),
            make_amendment(2, lot_at_price("D", 10000, 3)),
            make_amendment(3, duplicated, "void"),
        ],
        sale_export_lines=[
            {"line_id": n, "file_name": "kol.csv", "raw_line": line}
            for n, line in enumerate(lines)
        ],
    )


def test_weekly_close_reconciles_all_changes(spark, week, output):
    assert_result(
        reports.weekly_close(spark, week, output=output),
        f"""segment_no bigint, season bigint, garden_mdm string, warehouse_qty {QTY},
            redelivery_change {QTY}, amendment_change {QTY}, export_change {QTY}, closed_qty {QTY},
            closed_value {VALUE}, closed_rank bigint""",
        (1, 2025, "A", 12000, -6000, 0, 4000, 10000, 20000, 2),
        (1, 2025, "B", 10000, 0, -10000, 0, 0, 0, None),
        (1, 2025, "C", 500, -500, 0, 0, 0, 0, None),
        (1, 2025, "D", 0, 0, 10000, 0, 10000, 30000, 1),
    )
    store = Store(spark, output)
    closed_lots = collect_sorted(
        store.read(closing.CLOSED_LOTS_TABLE), "garden_mdm", "sale_no"
    )
    assert closed_lots == [*[("A", 14)] * 3, ("C", 30), ("D", 14), ("OLD", 14)]
    assert collect_sorted(store.read(ROWS), "row_no", "garden") == [
        (1, "D"),
        (2, "A"),
        (3, "Grand Total"),
    ]
    assert store.read(HEADER_LINES_TABLE).count() == 9
    assert collect_sorted(store.read(QUARANTINE_TABLE), "line_id", "reason") == [
        (2, "malformed")
    ]
    rejected_df = store.read(closing.REJECTED_AMENDMENTS_TABLE)
    assert collect_sorted(rejected_df, "amendment_id", "reason") == [
        (3, "unknown_kind")
    ]


def test_crash_or_reconciliation_failure_preserves_previous_close(
    spark, tmp_path, week, output
):
    def read_published():
        store = Store(spark, output)
        return collect_sorted(store.read(closing.CLOSED_LOTS_TABLE)), collect_sorted(
            store.read(ROWS).drop("run_no")
        )

    reports.weekly_close(spark, week, output=output)
    first_snapshot = read_published()
    reports.weekly_close(spark, week, output=output)
    write_input_files(tmp_path, sale_transactions=[lot("LATER", 1, 1)])
    with crash_before_commit(number=1):
        reports.weekly_close(spark, week, output=output)

    original_write = Store.write

    def write_with_missing_lots(store, table, df):
        return original_write(
            store, table, df.limit(3) if table is closing.CLOSED_LOTS_TABLE else df
        )

    with mock.patch.object(Store, "write", write_with_missing_lots), pytest.raises(
        closing.ReconciliationError
    ):
        reports.weekly_close(spark, week, output=output)
    assert read_published() == first_snapshot


def test_lot_history_versions_and_point_in_time_queries(spark, tmp_path, output):
    def make_lot_version(lot_id, day, weight):
        return lot("A", weight, None, lot_id=lot_id, loaded_at=may_date(day))

    tied_versions = [make_lot_version(1, 1, 10), make_lot_version(1, 1, None)]
    unchanged = make_lot_version(1, 2, 10)
    changed = make_lot_version(1, 3, 11)
    stale = make_lot_version(1, 4, 99)
    amendments = [
        *[
            make_amendment(5, make_lot_version(1, 4, 50)),
            make_amendment(6, stale, "cancel"),
        ],
        *[
            make_amendment(7, make_lot_version(1, 5, 0), "cancel"),
            make_amendment(3, make_lot_version(1, 6, 11)),
        ],
        *[
            make_amendment(8, make_lot_version(3, 2, 30)),
            make_amendment(9, make_lot_version(4, 2, 40), "cancel"),
        ],
        make_amendment(10, make_lot_version(2, 1, 0), "void"),
    ]
    lots = [
        *tied_versions,
        unchanged,
        changed,
        changed,
        stale,
        make_lot_version(2, 5, 20),
    ]
    data_dir = write_input_files(
        tmp_path, sale_transactions=lots, lot_amendments=amendments
    )

    warehouse.lot_history(spark, data_dir, output=output)
    history_df = warehouse.lot_history(spark, data_dir, output=output)

    assert collect_sorted(history_df, *history_df.columns[:5], "total_weight") == [
        (1, 1, may_date(1), may_date(3), None, 10),
        (1, 2, may_date(3), may_date(4), None, 11),
        (1, 3, may_date(6), None, 3, 11),
        (2, 1, may_date(5), None, None, 20),
        (3, 1, may_date(2), None, 8, 30),
    ]
    assert collect_sorted(
        Store(spark, output).read(SKIPPED_AMENDMENTS_TABLE), "amendment_id"
    ) == [(10,)]
    for as_of, weights in {
        "2025-05-03": [11, 30],
        "2025-05-04": [30],
        "2025-04-30": [],
    }.items():
        snapshot_df = warehouse.lots_as_of(spark, output, moment=as_of)
        assert collect_sorted(snapshot_df, "total_weight") == [
            (Decimal(weight),) for weight in weights
        ]
    with pytest.raises(FileNotFoundError):
        warehouse.lots_as_of(spark, data_dir, moment="2025-05-03")


def test_audit_detects_each_fault_type(spark, tmp_path, output):
    huge_number = "1" + "0" * 40
    sheets = {
        # The rounding tolerance is 0.005 for a difference and 0.005 per row for a total.
        1: [
            "A|1,000.5|9|1|0.5|8|1|1000.005|1",
            "B|1|9|2|||||",
            "Grand Total|1001.515|||.5||||",
        ],
        2: [
            "A|2|5|1|1|4|2|1.0051|",
            "B|x|6|2.0|1|9|4|7|-3",
            "C|1|4|2||||0|",
            "Grand Total|0|||2.021|||-2.021|",
        ],
        3: ["Grand Total|5|||||||", "A|1|||||||"],
        4: [f"A|{huge_number}|,||1|||1|", "Grand Total|1|||||||"],
    }
    rows = [
        {
            "sheet_id": sheet_id,
            "row_no": n,
            **dict(zip(CELL_COLUMNS, line.split("|"), strict=True)),
        }
        for sheet_id, lines in sheets.items()
        for n, line in enumerate(lines, start=1)
    ]
    assert_result(
        archive.saved_report_audit(
            spark, write_input_files(tmp_path, saved_sheet_rows=rows), output=output
        ),
        "sheet_id bigint, row_no bigint, column_letter string, fault string, cell_text string",
        (1, 3, "e", "unreadable", ".5"),
        (2, 1, "d", "order", "1"),
        (2, 1, "h", "difference", "1.0051"),
        (2, 1, "i", "difference", ""),
        (2, 2, "b", "unreadable", "x"),
        (2, 3, "h", "difference", "0"),
        (2, 4, "e", "total", "2.021"),
        (4, 1, "c", "unreadable", ","),
        (4, 1, "h", "difference", "1"),
        (4, 2, "b", "total", "1"),
        (4, 2, "e", "total", ""),
    )
    assert collect_sorted(Store(spark, output).read(FAULT_COUNTS)) == [
        (1, 1),
        (2, 6),
        (3, 0),
        (4, 4),
    ]
