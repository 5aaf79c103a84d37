"""Single-pass approximate aggregations. Only fixed-size sketches are shuffled, not raw values."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from leafleague.functions.amounts import lot_price
from leafleague.operators.selection import filter_priced_lots, filter_valid_year
from leafleague.sources.tables import SourceLike, read_transactions

# 2**14 HyperLogLog registers give a 0.8% standard error, so a 5% error is six standard deviations.
REGISTER_BITS = 14
# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 500
REPORTED_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def approx_distinct_buyers(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Estimate distinct buyers, gardens and garden-buyer pairs per sale and per season, within 5%.

    Season-level rows have a null `sale_no` and are computed by merging the per-sale sketches.
    """
    hash_cols = {
        "buyers": xxhash64("buyer_mdm"),
        "gardens": xxhash64("garden_mdm"),
        "pairs": xxhash64("garden_mdm", "buyer_mdm"),
    }
    transactions = filter_valid_year(
        read_transactions(spark, data), "sale_no", "garden_mdm", "buyer_mdm"
    )
    sale_sketches = (
        transactions.withColumns(hash_cols)
        .groupBy("season", "sale_no")
        .agg(
            count("*").alias("row_count"),
            *(hll_sketch_agg(name, REGISTER_BITS).alias(name) for name in hash_cols),
        )
    )
    return sale_sketches.groupingSets(
        [["season", "sale_no"], ["season"]], "season", "sale_no"
    ).agg(
        F.sum("row_count").alias("row_count"),
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in hash_cols),
    )


def approx_price_quantiles(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentile lot price per season, centre and grade."""
    group_keys = ["season", "centre", "grade_mdm"]
    lots = filter_priced_lots(read_transactions(spark, data), *group_keys).withColumn(
        "price", lot_price()
    )
    quantiles = percentile_approx(
        "price", list(REPORTED_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return lots.groupBy(*group_keys).agg(
        count("*").alias("row_count"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(REPORTED_QUANTILES)
        ),
    )


def approx_heavy_traders(
    spark: SparkSession, data: SourceLike, *, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: the gardens and buyers with at least `share` of a season's lots.

    The sketch is sized to keep the error below `share / 4`, and the output threshold is
    `0.75 * share`. Every trader at or above `share` is therefore returned, and none below `share / 2`.
    """
    min_est_share = 0.75 * share
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(16 / share)
    traders = (
        filter_valid_year(read_transactions(spark, data))
        .selectExpr("season", "garden_mdm AS garden", "buyer_mdm AS buyer")
        .unpivot("season", ["garden", "buyer"], "side", "trader")
        .filter("trader IS NOT NULL")
    )
    return (
        traders.groupBy("season", "side")
        .agg(
            count("*").alias("total_rows"),
            expr(f"approx_top_k(trader, {top_k}, {max_items_tracked}) AS leaders"),
        )
        .selectExpr(
            "season", "side", "total_rows", "inline(leaders) AS (trader, est_rows)"
        )
        .filter(col("est_rows") >= min_est_share * col("total_rows"))
        .select("season", "side", "trader", "total_rows", "est_rows")
    )
