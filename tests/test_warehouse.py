"""Test the stored output of ingestion and archive jobs, including after crashes and reruns."""

from datetime import datetime

from leafleague.plans import archive, warehouse
from leafleague.plans.archive.combine import SKIPPED_SHEETS
from leafleague.plans.warehouse.garden_sales import GARDEN_SALES_TABLE, apply_batch
from leafleague.plans.warehouse.ingest import FILE_COUNTS_TABLE, QUARANTINE_TABLE
from leafleague.plans.warehouse.transactions import (
    AMENDED_TRANSACTIONS_TABLE,
    SKIPPED_AMENDMENTS_TABLE,
    TRANSACTIONS_TABLE,
)
from leafleague.sources.store import Store
from leafleague.sources.tables import read_transactions
from tests.support import (
    make_amendment,
    crash_before_commit,
    write_input_files,
    lot,
    settings,
    collect_sorted,
)


def make_export_file(file_name, first_line_id):
    # Synthetic export: a header, two identical valid lines and a malformed line.
    lines = ["season,fin_year", "2025" + "," * 17, "2025" + "," * 17, '2025,"cut off']
    return [
        {"line_id": line_id, "file_name": file_name, "raw_line": line}
        for line_id, line in enumerate(lines, start=first_line_id)
    ]


def test_export_ingest_is_idempotent_per_file(spark, tmp_path, output):
    input_dir = write_input_files(
        tmp_path, sale_export_lines=make_export_file("a.csv", 10)
    )
    warehouse.export_quarantine(spark, input_dir, output=output)
    warehouse.export_ingest(spark, input_dir, output=output)
    write_input_files(
        tmp_path,
        sale_export_lines=make_export_file("a.csv", 20) + make_export_file("b.csv", 30),
    )

    loaded_df = warehouse.export_ingest(spark, input_dir, output=output)

    store = Store(spark, output)
    assert collect_sorted(loaded_df, "line_id") == [(11,), (12,), (31,), (32,)]
    assert collect_sorted(store.read(QUARANTINE_TABLE), "line_id", "reason") == [
        (13, "malformed"),
        (33, "malformed"),
    ]
    assert collect_sorted(store.read(FILE_COUNTS_TABLE)) == [
        ("a.csv", 1, 2, 1),
        ("b.csv", 1, 2, 1),
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, output):
    # Synthetic exports where sale_no equals the line number; line 150 is deliberately truncated.
    lines = [
        f"2025,,{line_no}" + "," * (3 if line_no == 150 else 15)
        for line_no in range(1, 301)
    ]
    (tmp_path / "a.csv").write_text("\r\n".join(lines))
    (tmp_path / "notes.txt").write_text(lines[0])

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        warehouse.ingest_export_files(spark, str(tmp_path), output=output)
        (tmp_path / "b.csv").write_text(lines[0])
        loaded_df = warehouse.ingest_export_files(spark, str(tmp_path), output=output)

    assert collect_sorted(loaded_df.groupBy("file_name").count()) == [
        ("a.csv", 299),
        ("b.csv", 1),
    ]
    assert loaded_df.filter("line_id != sale_no").isEmpty()
    assert collect_sorted(Store(spark, output).read(QUARANTINE_TABLE), "line_id") == [
        (150,)
    ]


def test_copied_transactions_match_source(spark, odd_data, output):
    warehouse.copy_transactions(spark, odd_data, output=output)
    stored_df = Store(spark, output).read(TRANSACTIONS_TABLE).drop("sale_week")
    assert collect_sorted(stored_df) == collect_sorted(
        read_transactions(spark, odd_data)
    )


def test_reload_overwrites_only_target_sale_even_when_empty(spark, tmp_path, output):
    old_lots = [lot("OLD", 1, 1, sale_no=sale_no) for sale_no in (1, 14, 15, None)]
    new_lots = [lot("NEW", 1, 1, sale_no=sale_no) for sale_no in (1, 53, 15)]
    warehouse.copy_transactions(
        spark,
        write_input_files(tmp_path / "old", sale_transactions=old_lots),
        output=output,
    )
    new_input_dir = write_input_files(tmp_path / "new", sale_transactions=new_lots)

    warehouse.reload_sale(spark, new_input_dir, output=output, season=2025, week=53)
    warehouse.reload_sale(spark, new_input_dir, output=output, season=2025, week=14)

    stored_rows = collect_sorted(
        Store(spark, output).read(TRANSACTIONS_TABLE), "sale_no", "garden_mdm"
    )
    assert stored_rows == [(None, "OLD"), (1, "NEW"), (15, "OLD"), (53, "NEW")]


def test_merge_applies_latest_amendment_and_skips_unknown_types(
    spark, tmp_path, output
):
    updated, cancelled, on_hold, inserted = (lot(name, 1, 1) for name in "ABCD")
    later = datetime(2025, 6, 1)
    amendments = [
        make_amendment(9, updated, "cancel"),
        make_amendment(2, updated, amended_at=later, garden_mdm="A2"),
        make_amendment(1, updated, amended_at=later, garden_mdm="A1"),
        make_amendment(3, cancelled, "cancel"),
        make_amendment(4, on_hold, "hold"),
        make_amendment(5, on_hold, None),
        make_amendment(6, inserted),
    ]
    lots = [updated, updated, cancelled, on_hold, on_hold]
    input_dir = write_input_files(
        tmp_path, sale_transactions=lots, lot_amendments=amendments + amendments[:2]
    )

    merged_df = warehouse.amendments_merge(spark, input_dir, output=output)

    expected = [("A2", 2), ("C", None), ("C", None), ("D", 6)]
    assert collect_sorted(merged_df, "garden_mdm", "amendment_id") == expected
    assert collect_sorted(
        Store(spark, output).read(SKIPPED_AMENDMENTS_TABLE), "amendment_id"
    ) == [(4,), (5,)]
    first_run_rows = collect_sorted(merged_df)
    assert (
        collect_sorted(warehouse.amendments_merge(spark, input_dir, output=output))
        == first_run_rows
    )


def test_interrupted_merge_leaves_previous_version_readable(spark, tmp_path, output):
    original_lot = lot("A", 1, 1)
    input_dir = write_input_files(
        tmp_path, sale_transactions=[original_lot], lot_amendments=[]
    )
    warehouse.amendments_merge(spark, input_dir, output=output)
    write_input_files(
        tmp_path, lot_amendments=[make_amendment(1, original_lot, "cancel")]
    )

    with crash_before_commit(number=1):
        warehouse.amendments_merge(spark, input_dir, output=output)

    assert Store(spark, output).read(AMENDED_TRANSACTIONS_TABLE).count() == 1
    assert warehouse.amendments_merge(spark, input_dir, output=output).isEmpty()


def test_batches_apply_once_in_any_order_and_rewrite_only_affected_seasons(
    spark, tmp_path, output
):
    def apply_and_list_files(batch_no, *lots):
        batch_df = read_transactions(
            spark, write_input_files(tmp_path / str(batch_no), sale_transactions=lots)
        )
        apply_batch(Store(spark, output), batch_df, batch_no)
        return Store(spark, output).files(GARDEN_SALES_TABLE)

    first_files = apply_and_list_files(
        5, lot("A", 1, 10, sale_no=None, category=None), lot("A", 2, None, season=2024)
    )
    second_files = apply_and_list_files(
        3, lot("A", 4, 10, sale_no=None, category=None), lot("B", 8, 10, sale_no=1)
    )
    assert apply_and_list_files(5) == second_files

    unchanged_partitions = {GARDEN_SALES_TABLE.part(2024)}
    assert second_files.within(unchanged_partitions) == first_files.within(
        unchanged_partitions
    )
    assert collect_sorted(Store(spark, output).read(GARDEN_SALES_TABLE)) == [
        (2024, 14, "CTC", "A", 1, 2, 0, 5, 5),
        (2025, None, None, "A", 2, 5, 20, 3, 5),
        (2025, 53, "CTC", "B", 1, 8, 10, 3, 3),
    ]


def test_empty_sheets_are_excluded_from_numbering_and_naming_and_reported(
    spark, tmp_path, output
):
    sheet_specs = [(1, 1, 1), (2, 1, 3), (3, 1, 2), (4, 1, 3), (5, 2, 1), (6, 3, 1)]
    sheets = [
        {
            "sheet_id": sheet_id,
            "pack_id": pack_id,
            "list_pos": list_pos,
            "sheet_name": "X",
            "width_pad": 2,
        }
        for sheet_id, pack_id, list_pos in sheet_specs
    ]
    rows = [{"sheet_id": sheet_id, "row_no": 1} for sheet_id in (2, 3, 4, 5, 99)]
    input_dir = write_input_files(tmp_path, saved_sheets=sheets, saved_sheet_rows=rows)

    archive.combine_saved_reports(spark, input_dir, output=output)
    packs_df = archive.combine_saved_reports(spark, input_dir, output=output)

    assert collect_sorted(
        packs_df, "pack_id", "sheet_no", "sheet_name", "sheet_id"
    ) == [
        (1, 1, "X", 3),
        (1, 2, "X_copy", 2),
        (1, 3, "X_copy", 4),
        (2, 1, "X", 5),
    ]
    assert collect_sorted(Store(spark, output).read(SKIPPED_SHEETS), "sheet_id") == [
        (1,),
        (6,),
    ]
