"""Checks for lots that distort the reports: duplicates, price outliers and late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when, zeroifnull

from leafleague.functions.amounts import QTY, lot_price, safe_divide, sum_quantity
from leafleague.operators.deliveries import split_duplicate_lots
from leafleague.operators.quantiles import exact_quantiles
from leafleague.operators.selection import filter_priced_lots, filter_valid_year
from leafleague.sources.schemas import LOT_COLUMNS
from leafleague.sources.scratch import stage
from leafleague.sources.tables import SourceLike, read_transactions


def repeated_lots(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Find duplicate lots in the warehouse and the quantity they overcount.

    The latest loaded row is treated as authoritative. `versions = 1` means the rows are
    redeliveries of the same record.
    """
    _, duplicates = split_duplicate_lots(read_transactions(spark, data))
    versions = duplicates.groupBy(*LOT_COLUMNS).agg(
        count("*").alias("copies"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        sum_quantity().alias("qty"),
    )
    latest_row = F.max(
        struct("last_loaded_at", zeroifnull("total_weight").alias("weight"))
    )
    return versions.groupBy("lot_id").agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("versions"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
        sum_quantity("qty").alias("counted_qty"),
        (sum_quantity("qty") - latest_row["weight"]).cast(QTY).alias("excess_qty"),
    )


def lot_price_outliers(
    spark: SparkSession, data: SourceLike, *, factor: float = 3.0, min_lots: int = 5
) -> DataFrame:
    """Find lots priced far from their garden's exact median, e.g. due to a misplaced decimal point."""
    group_keys = ["garden_mdm", "season", "category"]
    lots = filter_priced_lots(read_transactions(spark, data), *group_keys).withColumn(
        "price", lot_price()
    )
    medians = exact_quantiles(
        lots, group_keys, "price", lit(1), {"median_price": Fraction(1, 2)}
    )
    eligible_medians = stage(medians.filter(col("weight") >= min_lots).drop("weight"))
    price = col("price")
    median = col("median_price")
    direction = when(price > factor * median, "high").when(
        factor * price < median, "low"
    )
    return (
        lots.join(eligible_medians, group_keys)
        .select("lot_id", "season", "category", "garden_mdm", "price", "median_price")
        .withColumn("direction", direction)
        .filter("direction IS NOT NULL")
    )


def load_lateness(
    spark: SparkSession, data: SourceLike, *, days: Sequence[int] = (1, 3, 7, 30)
) -> DataFrame:
    """Compute the share of each centre's quantity loaded within each of `days` after its sale.

    Use this to decide how long to wait before publishing and to identify centres that load late.
    """
    transactions = filter_valid_year(read_transactions(spark, data), "sold_at").filter(
        "total_weight > 0"
    )
    thresholds = sorted(set(days))
    delay = expr("loaded_at - sold_at")
    delay_bucket = sum(
        (delay > timedelta(days=threshold)).cast("int") for threshold in thresholds
    )
    bucket_totals = transactions.groupBy(
        "season", "centre", delay_bucket.alias("deadlines_missed")
    ).agg(count("*").alias("row_count"), sum_quantity().alias("qty"))

    def share_within(threshold: int) -> Column:
        on_time_qty = when(
            col("deadlines_missed") <= thresholds.index(threshold), col("qty")
        )
        return safe_divide(sum_quantity(on_time_qty), sum_quantity("qty")).alias(
            f"share_by_day_{threshold}"
        )

    return bucket_totals.groupBy("season", "centre").agg(
        F.sum("row_count").alias("row_count"),
        sum_quantity("qty").alias("sold_qty"),
        *map(share_within, thresholds),
    )
