"""Republish the report pack of league tables as transactions arrive."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from leafleague.functions.seasons import DEFAULT_PERIOD, Period
from leafleague.operators.tally import (
    TALLY_COLUMNS,
    merge_tallies,
    to_tally_rows,
    with_report_settings,
)
from leafleague.plans.reports.publishing import ROWS, next_run_metadata, write_run
from leafleague.segments import read_standard_reports
from leafleague.sources.store import Table
from leafleague.sources.tables import SourceLike
from leafleague.streaming.feed import BatchChanges, StreamRunner, StreamOptions

REPORT_AGGREGATES_TABLE = Table("tally", TALLY_COLUMNS)


def stream_report_pack(
    spark: SparkSession,
    data: SourceLike,
    *,
    period: Period = DEFAULT_PERIOD,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Republish the full report pack, including headers, after each batch of transactions.

    One lot can change every other garden's rank, so the pack is rebuilt from running aggregates.
    The aggregates and the pack are committed atomically, and earlier transactions are never reread.
    """
    runner = StreamRunner(spark, data, **options)
    store = runner.store
    reports_df = runner.pin(read_standard_reports(spark, data, period))

    def republish_pack(batch_df: DataFrame) -> BatchChanges:
        aggregate_files = store.write_merged(
            REPORT_AGGREGATES_TABLE,
            merge_tallies(batch_df),
            lambda existing_df, new_df: merge_tallies(existing_df.union(new_df)),
        )
        aggregates_df = with_report_settings(store.read(aggregate_files), reports_df)
        row_files, header_files, log_files = write_run(store, aggregates_df, reports_df)
        return BatchChanges(
            [aggregate_files, row_files, header_files],
            [log_files],
            next_run_metadata(store),
        )

    runner.run(to_tally_rows(runner.arriving(), reports_df), republish_pack)
    return store.read_in_order(ROWS).drop("run_no")
