"""Warehouse transaction tables: one partitioned by sale, one with broker amendments applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from leafleague.functions.amounts import sum_quantity, sum_value
from leafleague.functions.seasons import DEFAULT_PERIOD, in_week_range, sale_week
from leafleague.operators.amendments import apply_amendments, is_known_kind
from leafleague.sources.schemas import AMENDMENT_COLUMNS, TRANSACTION_COLUMNS
from leafleague.sources.scratch import scratch_path
from leafleague.sources.store import Store, Table
from leafleague.sources.tables import SourceLike, read_validated_table

_SALE_KEYS = ("season", "sale_week")

TRANSACTIONS_TABLE = Table(
    "transactions",
    {**TRANSACTION_COLUMNS, "sale_week": "bigint"},
    partition_by=_SALE_KEYS,
    gather_by=_SALE_KEYS,
)
AMENDED_TRANSACTIONS_TABLE = Table(
    "amended_transactions",
    {**TRANSACTION_COLUMNS, "amendment_id": "bigint"},
    partition_by=("season",),
    few_parts=True,
)
SKIPPED_AMENDMENTS_TABLE = Table("amendments_set_aside", AMENDMENT_COLUMNS)


def copy_transactions(spark: SparkSession, data: SourceLike, *, output: str) -> None:
    """Copy all transactions unchanged into a table partitioned by season and sale week."""
    store = Store(spark, output)
    store.commit(
        store.write(TRANSACTIONS_TABLE, _read_validated_transactions(spark, data))
    )


def reload_sale(
    spark: SparkSession, data: SourceLike, *, output: str, season: int, week: int
) -> None:
    """Overwrite one sale's partition from the source, leaving all other partitions unchanged."""
    store = Store(spark, output)
    sale_df = _read_validated_transactions(spark, data).filter(
        (col("season") == season) & in_week_range(week, week)
    )
    retained_files = store.files(TRANSACTIONS_TABLE).without(
        {TRANSACTIONS_TABLE.part(season, week)}
    )
    store.commit(retained_files + store.write(TRANSACTIONS_TABLE, sale_df))


def transactions_store(
    spark: SparkSession,
    data: SourceLike,
    *,
    output: str | None = None,
    season: int = DEFAULT_PERIOD.cur_season,
    week: int = DEFAULT_PERIOD.to_week,
) -> DataFrame:
    """Copy the transactions, reload one sale, and return control totals for the stored table."""
    output = output or scratch_path(spark, "warehouse")
    copy_transactions(spark, data, output=output)
    reload_sale(spark, data, output=output, season=season, week=week)
    stored_df = Store(spark, output).read(TRANSACTIONS_TABLE)
    return stored_df.groupBy(*_SALE_KEYS).agg(
        count("*").alias("row_count"),
        count_distinct("lot_id").alias("lots"),
        sum_quantity().alias("sold_qty"),
        sum_value().alias("total_value"),
    )


def amendments_merge(
    spark: SparkSession, data: SourceLike, *, output: str | None = None
) -> DataFrame:
    """Publish the transactions with all corrections, cancellations and missing lots merged in.

    Amendments with an unknown `change_kind` go to a separate table. Readers see the previous
    merged table until the new one is committed.
    """
    store = Store(spark, output)
    amendments_df = read_validated_table(spark, data, "lot_amendments")
    merged_df = apply_amendments(
        read_validated_table(spark, data, "sale_transactions"), amendments_df
    )
    tables = {
        AMENDED_TRANSACTIONS_TABLE: merged_df,
        SKIPPED_AMENDMENTS_TABLE: amendments_df.filter(~is_known_kind()),
    }
    store.commit(*store.write_all(tables))
    return store.read(AMENDED_TRANSACTIONS_TABLE)


def _read_validated_transactions(spark: SparkSession, data: SourceLike) -> DataFrame:
    return read_validated_table(spark, data, "sale_transactions").withColumn(
        "sale_week", sale_week()
    )
