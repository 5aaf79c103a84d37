"""A summary table per garden and sale, updated incrementally from each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from leafleague.functions.amounts import QTY, VALUE, sum_quantity, sum_value
from leafleague.functions.seasons import loaded_before, sale_week
from leafleague.operators.selection import filter_valid_year
from leafleague.operators.standings import aggregate_trade
from leafleague.sources.scratch import scratch_path
from leafleague.sources.store import Store, Table
from leafleague.sources.tables import SourceLike, read_transactions

_KEY_COLUMNS = {
    "season": "bigint",
    "sale_week": "bigint",
    "category": "string",
    "garden_mdm": "string",
}

# Rows can arrive months late, so most partitions finer than a season would be rewritten anyway.
GARDEN_SALES_TABLE = Table(
    "garden_sales",
    {
        **_KEY_COLUMNS,
        "row_count": "bigint",
        "sold_qty": QTY,
        "total_value": VALUE,
        "first_batch": "bigint",
        "last_batch": "bigint",
    },
    partition_by=("season",),
)


def apply_batch(store: Store, transactions_df: DataFrame, batch_no: int) -> None:
    """Upsert a batch of transactions into the summary table, unless it was already applied.

    Only the affected season partitions are rewritten. `batch_no` is committed together with the data.
    """
    applied_batches = store.notes.get("applied_batches", [])
    if batch_no in applied_batches:
        return
    valid_df = filter_valid_year(transactions_df, "garden_mdm").withColumn(
        "sale_week", sale_week()
    )
    summary_df = aggregate_trade(
        valid_df, list(_KEY_COLUMNS), count("*").alias("row_count")
    ).withColumns({"first_batch": lit(batch_no), "last_batch": lit(batch_no)})
    merged_files = store.write_merged(GARDEN_SALES_TABLE, summary_df, _merge_summaries)
    store.commit(merged_files, notes={"applied_batches": [*applied_batches, batch_no]})


def load_garden_sales(
    spark: SparkSession,
    data: SourceLike,
    *,
    output: str,
    batch_no: int,
    since: str | None = None,
    before: str | None = None,
) -> None:
    """Upsert the transactions loaded in [`since`, `before`) into the summary table as one batch."""
    batch_df = read_transactions(spark, data)
    if since:
        batch_df = batch_df.filter(~loaded_before(since))
    if before:
        batch_df = batch_df.filter(loaded_before(before))
    apply_batch(Store(spark, output), batch_df, batch_no)


def garden_sale_upsert(
    spark: SparkSession, data: SourceLike, *, split_at: str = "2025-05-01"
) -> DataFrame:
    """Simulate incremental loading: a backfill, an incremental batch, then a replay of that batch."""
    output = scratch_path(spark, "garden-sales")
    load_garden_sales(spark, data, output=output, batch_no=1, before=split_at)
    load_garden_sales(spark, data, output=output, batch_no=2, since=split_at)
    load_garden_sales(spark, data, output=output, batch_no=2, since=split_at)
    return Store(spark, output).read(GARDEN_SALES_TABLE)


def _merge_summaries(stored: DataFrame, new: DataFrame) -> DataFrame:
    combined_df = stored.unionByName(new)
    return combined_df.groupBy(*_KEY_COLUMNS).agg(
        F.sum("row_count").alias("row_count"),
        sum_quantity("sold_qty").alias("sold_qty"),
        sum_value("total_value").alias("total_value"),
        F.min("first_batch").alias("first_batch"),
        F.max("last_batch").alias("last_batch"),
    )
