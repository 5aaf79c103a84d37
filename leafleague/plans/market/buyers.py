"""Buyer concentration and retention metrics per garden."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, min_by, row_number, when

from leafleague.functions.amounts import as_double, safe_divide, sum_quantity
from leafleague.functions.seasons import DEFAULT_PERIOD
from leafleague.operators.selection import filter_purchases
from leafleague.sources.tables import SourceLike, read_transactions


def buyer_concentration(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Compute each garden's top buyer, top-1 and top-3 shares, and Herfindahl-Hirschman index."""
    garden_keys = ["season", "garden_mdm"]
    purchases = filter_purchases(read_transactions(spark, data))
    buyer_totals = purchases.groupBy(*garden_keys, "buyer_mdm").agg(
        sum_quantity().alias("qty")
    )
    garden_totals = buyer_totals.groupBy(*garden_keys).agg(
        sum_quantity("qty").alias("sold_qty"),
        count("*").alias("buyers"),
        F.sum(as_double("qty") ** 2).alias("squares"),
    )
    # Spark applies the row_number limit in each task before the shuffle, so no single task has to
    # process all of a garden's buyers.
    rank_window = Window.partitionBy(*garden_keys).orderBy(desc("qty"), "buyer_mdm")
    top_buyers = (
        buyer_totals.withColumn("place", row_number().over(rank_window))
        .filter("place <= 3")
        .groupBy(*garden_keys)
        .agg(
            min_by("buyer_mdm", "place").alias("top_buyer"),
            F.max("qty").alias("top_qty"),
            F.sum("qty").alias("top3_qty"),
        )
    )
    return garden_totals.join(top_buyers, garden_keys).select(
        *garden_keys,
        "sold_qty",
        "buyers",
        "top_buyer",
        safe_divide("top_qty", "sold_qty").alias("top_share"),
        safe_divide("top3_qty", "sold_qty").alias("top3_share"),
        safe_divide("squares", as_double("sold_qty") ** 2).alias("concentration"),
    )


def buyer_retention(
    spark: SparkSession,
    data: SourceLike,
    *,
    cur_season: int = DEFAULT_PERIOD.cur_season,
    prev_season: int = DEFAULT_PERIOD.prev_season,
) -> DataFrame:
    """Break down each garden's change in quantity by retained, new and churned buyers."""
    season = col("season")
    weight = col("total_weight")
    purchases = filter_purchases(read_transactions(spark, data)).filter(
        season.isin(cur_season, prev_season)
    )
    buyer_totals = purchases.groupBy("garden_mdm", "buyer_mdm").agg(
        F.sum(when(season == cur_season, weight)).alias("cur_qty"),
        F.sum(when(season == prev_season, weight)).alias("prev_qty"),
    )
    retained_qty_change = expr("cur_qty - prev_qty")
    new_qty = expr("if(prev_qty IS NULL, cur_qty, NULL)")
    churned_qty = expr("if(cur_qty IS NULL, prev_qty, NULL)")
    return buyer_totals.groupBy("garden_mdm").agg(
        count(retained_qty_change).alias("kept_buyers"),
        count(new_qty).alias("won_buyers"),
        count(churned_qty).alias("lost_buyers"),
        sum_quantity(new_qty).alias("won_qty"),
        sum_quantity(churned_qty).alias("lost_qty"),
        sum_quantity(retained_qty_change).alias("kept_qty_change"),
    )
