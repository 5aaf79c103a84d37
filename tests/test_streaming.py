"""Test that streaming jobs match the batch results regardless of arrival order or restarts."""

import json
import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest

from leafleague import Period, streaming
from leafleague.plans.reports.duckdb_sql import REPORT_PACK
from leafleague.plans.reports.publishing import ROWS
from leafleague.sources import store as store_module
from leafleague.sources.store import Store
from leafleague.streaming import duckdb_sql
from leafleague.streaming.totals import GARDEN_TOTALS_TABLE
from tests.odd_market import make_edge_case_tables
from tests.support import (
    make_amendment,
    assert_matches_sql,
    crash_after_commit,
    crash_before_commit,
    write_input_files,
    lot,
    collect_sorted,
)

REFERENCE_SQL = {
    streaming.stream_garden_totals: duckdb_sql.GARDEN_TOTALS,
    streaming.stream_centre_hourly: duckdb_sql.CENTRE_HOURS,
    streaming.stream_dedup_lots: duckdb_sql.CLEAN_LOTS,
    streaming.stream_cutoff_reached: duckdb_sql.CUTOFF_ANNOUNCEMENTS,
    streaming.stream_amendment_match: duckdb_sql.AMENDMENT_MATCHES,
    streaming.stream_report_pack: REPORT_PACK,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL, ids=lambda job: job.__name__
)


def in_any_order(rows):
    shuffled = random.Random(3).sample(rows, len(rows))
    return [shuffled[start::3] for start in range(3)]


@parametrize_jobs
def test_matches_reference_sql_on_sample_data(spark, sample_data, job):
    assert (
        assert_matches_sql(job(spark, sample_data), REFERENCE_SQL[job], sample_data) > 0
    )


@parametrize_jobs
def test_matches_reference_sql_on_empty_input(spark, no_data, job):
    assert_matches_sql(job(spark, no_data), REFERENCE_SQL[job], no_data)


@parametrize_jobs
def test_exactly_once_with_late_edge_case_rows_and_crashes(
    spark, tmp_path, output, job
):
    tables = make_edge_case_tables()
    lot_batches, amendment_batches = map(
        in_any_order, (tables["sale_transactions"], tables["lot_amendments"])
    )
    input_dir = write_input_files(tmp_path, report_segments=tables["report_segments"])
    for batch_no in range(2):
        write_input_files(
            tmp_path,
            sale_transactions=lot_batches[batch_no],
            lot_amendments=amendment_batches[batch_no],
        )

    # The second batch is first written but not committed, then committed but not checkpointed.
    with crash_before_commit(number=2):
        job(spark, input_dir, output=output, files_per_batch=1)
    with crash_after_commit():
        job(spark, input_dir, output=output, files_per_batch=1)
    write_input_files(
        tmp_path, sale_transactions=lot_batches[2], lot_amendments=amendment_batches[2]
    )

    assert (
        assert_matches_sql(
            job(spark, input_dir, output=output), REFERENCE_SQL[job], input_dir
        )
        > 0
    )
    assert Store(spark, output).notes["last_batch"] == 2


def test_each_batch_republishes_full_pack(spark, tmp_path, output):
    def publish_and_collect(*lots):
        input_dir = write_input_files(tmp_path, sale_transactions=lots)
        streaming.stream_report_pack(spark, input_dir, output=output)
        return collect_sorted(
            Store(spark, output).read(ROWS).filter("NOT is_total"), "garden", "cur_rank"
        )

    assert publish_and_collect(lot("A", 10000, 1), lot("B", 10000, 2)) == [
        ("A", 2),
        ("B", 1),
    ]
    assert publish_and_collect(lot("B", -10000, -2)) == [("A", 1)]
    assert publish_and_collect(lot("A", -10000, -1)) == []


def test_restart_with_different_period_raises(spark, tmp_path, output):
    input_dir = write_input_files(
        tmp_path, sale_transactions=[lot("A", 1, 1, sale_no=22)]
    )
    streaming.stream_report_pack(spark, input_dir, output=output)
    with pytest.raises(ValueError, match="use a new output"):
        streaming.stream_report_pack(
            spark, input_dir, output=output, period=Period(to_week=22)
        )


def test_late_rows_update_announcements_to_match_batch_result(spark, tmp_path, caplog):
    def make_lot(garden, weight, day):
        return lot(garden, weight, 1, loaded_at=datetime(2025, 5, day))

    deliveries = {
        "REORDERED": [(6000, 2), (6000, 1)],
        "SPLIT": [(12000, 2), (1000, 2)],
        "EARLIER": [(10000, 2), (10000, 1)],
        "REVERSED": [(10000, 2), (-1, 2)],
        "ON TIME": [(10000, 1), (5, 3)],
    }
    for batch_no in range(2):
        lots = [
            make_lot(garden, *loads[batch_no]) for garden, loads in deliveries.items()
        ]
        input_dir = write_input_files(tmp_path, sale_transactions=lots)

    assert collect_sorted(
        streaming.stream_cutoff_reached(spark, input_dir, files_per_batch=1)
    ) == [
        ("AS EST", 2025, "EARLIER", datetime(2025, 5, 1), 10000, 1),
        ("AS EST", 2025, "ON TIME", datetime(2025, 5, 1), 10000, 1),
        ("AS EST", 2025, "REORDERED", datetime(2025, 5, 2), 12000, 2),
        ("AS EST", 2025, "SPLIT", datetime(2025, 5, 2), 13000, 2),
    ]
    assert "loaded at 2025-05-01 00:00:00 came after" in caplog.text


@pytest.mark.parametrize(
    "job", [streaming.stream_dedup_lots, streaming.stream_amendment_match]
)
def test_folders_read_and_commit_size_stay_bounded(
    spark, tmp_path, output, monkeypatch, job
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS_PER_PART", 2)
    historical_lots = [
        lot("A", 1, 1, sale_no=n, loaded_at=datetime(2023, n, 1)) for n in range(1, 13)
    ]
    duplicate_lot = lot("A", 1, 1)
    for batch_no in range(9):
        lots = [
            duplicate_lot,
            lot("A", batch_no, 1),
            *([] if batch_no else historical_lots),
        ]
        input_dir = write_input_files(
            tmp_path,
            sale_transactions=lots,
            lot_amendments=[make_amendment(batch_no, duplicate_lot)],
        )
    original_read, folders_per_read = Store.read, []

    def counting_read(store, source):
        folders_per_read.append(len(getattr(source, "folders", ())))
        return original_read(store, source)

    monkeypatch.setattr(Store, "read", counting_read)
    assert_matches_sql(
        job(spark, input_dir, output=output, files_per_batch=1),
        REFERENCE_SQL[job],
        input_dir,
    )

    commits = [
        json.loads(file.read_text())
        for file in sorted(Path(output).glob("_commits/0*"))
    ]
    commit_sizes = [sum(map(len, commit["tables"].values())) for commit in commits]
    assert len(commit_sizes) == 9 and max(commit_sizes) == commit_sizes[1]
    assert max(folders_per_read[2:]) <= 3


def test_file_with_old_modification_time_is_processed(spark, tmp_path, output):
    input_dir = write_input_files(tmp_path, sale_transactions=[lot("A", 1, 1)])
    streaming.stream_dedup_lots(spark, input_dir, output=output)
    write_input_files(tmp_path, sale_transactions=[lot("B", 1, 1)])
    old_timestamp = datetime(2020, 1, 1).timestamp()
    os.utime(
        max((tmp_path / "sale_transactions.parquet").iterdir()),
        (old_timestamp, old_timestamp),
    )
    assert streaming.stream_dedup_lots(spark, input_dir, output=output).count() == 2


def test_running_query_picks_up_new_files(spark, tmp_path, output):
    def wait_for_totals(batch_no):
        deadline = time.monotonic() + 120
        while Store(spark, output).notes.get("last_batch") != batch_no:
            assert time.monotonic() < deadline
            time.sleep(0.2)
        return collect_sorted(
            Store(spark, output).read(GARDEN_TOTALS_TABLE), "garden_mdm", "sold_qty"
        )

    input_dir = write_input_files(
        tmp_path, sale_transactions=[lot("A", 1, 1), lot("B", 1, 1)]
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            streaming.stream_garden_totals,
            spark,
            input_dir,
            output=output,
            every="1 second",
        )
        try:
            assert wait_for_totals(0) == [("A", 1), ("B", 1)]
            write_input_files(tmp_path, sale_transactions=[lot("A", 2, 1)])
            assert wait_for_totals(1) == [("A", 3), ("B", 1)]
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().count() == 2


@pytest.mark.usefixtures("as_if_large")
def test_announcement_is_not_retracted_or_duplicated(spark, tmp_path):
    def make_lot(garden, weight, day):
        return lot(garden, weight, 1, loaded_at=datetime(2025, 5, day))

    write_input_files(
        tmp_path,
        sale_transactions=[
            make_lot("A", 6000, 1),
            make_lot("B", 20000, 1),
            make_lot("B", -20000, 1),
        ],
    )
    write_input_files(
        tmp_path,
        sale_transactions=[
            make_lot("A", 4000, 3),
            make_lot("A", None, 2),
            make_lot("A", -9000, 4),
        ],
    )
    input_dir = write_input_files(tmp_path, sale_transactions=[make_lot("A", 50000, 5)])

    announcements_df = streaming.stream_cutoff_reached(
        spark, input_dir, files_per_batch=1
    )

    assert collect_sorted(announcements_df) == [
        ("AS EST", 2025, "A", datetime(2025, 5, 3), 10000, 3)
    ]
