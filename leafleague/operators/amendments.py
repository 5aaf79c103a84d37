"""Apply brokers' corrections and cancellations to transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number

from leafleague.operators.joins import split_by_ids
from leafleague.sources.schemas import LOT_COLUMNS
from leafleague.sources.scratch import stage_if_large


def is_known_kind() -> Column:
    """Return whether `change_kind` is exactly `upsert` or `cancel`. The result is never null."""
    return expr("change_kind IS NOT NULL AND change_kind IN ('upsert', 'cancel')")


def apply_amendments(transactions: DataFrame, amendments: DataFrame) -> DataFrame:
    """Apply each lot's latest amendment, tagging upserted rows with their `amendment_id`.

    An amendment deletes all rows of its lot; an upsert then inserts its own row, even for an
    unknown lot. The operation is idempotent and independent of the amendments' input order.
    """
    unamended, _ = split_by_ids(transactions, get_amended_lots(amendments))
    return unamended.unionByName(get_upsert_rows(amendments), allowMissingColumns=True)


def get_amended_lots(amendments: DataFrame) -> DataFrame:
    """Return the distinct IDs of lots whose stored rows are superseded by an amendment."""
    return stage_if_large(
        amendments.filter(is_known_kind()).select("lot_id").distinct()
    )


def get_upsert_rows(amendments: DataFrame) -> DataFrame:
    """Return a transaction row for each lot whose latest amendment is an upsert."""
    latest_first = Window.partitionBy("lot_id").orderBy(
        desc("amended_at"), desc("amendment_id")
    )
    # Spark applies the row-number limit in each task before the shuffle, so hot keys cause no skew.
    return (
        amendments.filter(is_known_kind())
        .withColumn("recency", row_number().over(latest_first))
        .filter("recency = 1 AND change_kind = 'upsert'")
        .select(*LOT_COLUMNS, col("amended_at").alias("loaded_at"), "amendment_id")
    )
