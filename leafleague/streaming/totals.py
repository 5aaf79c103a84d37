"""Streaming aggregations per garden and per centre and hour."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, window

from leafleague.functions.amounts import QTY
from leafleague.functions.seasons import in_week_range, sale_week, shown_sale_no
from leafleague.operators.joins import null_safe_join
from leafleague.operators.routing import route_to_segments
from leafleague.operators.selection import filter_valid_year
from leafleague.operators.standings import aggregate_trade
from leafleague.segments import read_segments
from leafleague.sources.schemas import SEGMENT_ID_COLUMNS
from leafleague.sources.store import Table
from leafleague.sources.tables import SourceLike
from leafleague.streaming.feed import BatchChanges, StreamRunner, StreamOptions

_METRIC_COLUMNS = {"row_count": "bigint", "sold_qty": QTY, "avg_price": "double"}

GARDEN_TOTALS_TABLE = Table(
    "garden_totals",
    {
        **SEGMENT_ID_COLUMNS,
        "season": "bigint",
        "garden_mdm": "string",
        **_METRIC_COLUMNS,
        "last_sale_no": "bigint",
    },
    partition_by=("season",),
)
CENTRE_HOURS_TABLE = Table(
    "centre_hours",
    {
        "centre": "string",
        "hour_start": "timestamp_ntz",
        **_METRIC_COLUMNS,
        "late_rows": "bigint",
    },
)


def stream_garden_totals(
    spark: SparkSession, data: SourceLike, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Incrementally update each garden's season-to-date quantity and price from the transaction stream."""
    runner = StreamRunner(spark, data, **options)
    transactions_df = filter_valid_year(runner.arriving(), "garden_mdm").filter(
        in_week_range()
    )
    keys = [*SEGMENT_ID_COLUMNS, "season", "garden_mdm"]
    totals_df = aggregate_trade(
        route_to_segments(transactions_df, runner.pin(read_segments(spark, data))),
        keys,
        count("*").alias("row_count"),
        shown_sale_no(F.max(sale_week())).alias("last_sale_no"),
    )
    return _upsert_totals(runner, totals_df, GARDEN_TOTALS_TABLE, keys).drop(
        "segment_no"
    )


def stream_centre_hourly(
    spark: SparkSession, data: SourceLike, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Aggregate each centre's turnover and price by hour; late rows update their event-time window.

    `late_rows` counts the rows that were loaded more than 24 hours after they were sold.
    """
    runner = StreamRunner(spark, data, **options)
    hourly_df = aggregate_trade(
        runner.arriving().filter("sold_at IS NOT NULL"),
        ["centre", window("sold_at", "1 hour")],
        count("*").alias("row_count"),
        expr("count_if(loaded_at > sold_at + INTERVAL 24 HOURS) AS late_rows"),
    ).withColumn("hour_start", col("window.start"))
    return _upsert_totals(
        runner, hourly_df, CENTRE_HOURS_TABLE, ["centre", "hour_start"]
    )


def _upsert_totals(
    runner: StreamRunner, totals_df: DataFrame, table: Table, keys: Sequence[str]
) -> DataFrame:
    """Upsert each micro-batch's updated totals into the target table and return its contents."""

    def merge_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return null_safe_join(existing_df, updates_df, keys, "left_anti").unionByName(
            updates_df
        )

    def upsert_batch(updates_df: DataFrame) -> BatchChanges:
        return BatchChanges(
            replace=[runner.store.write_merged(table, updates_df, merge_updates)]
        )

    runner.run(totals_df, upsert_batch, mode="update")
    return runner.store.read(table)
