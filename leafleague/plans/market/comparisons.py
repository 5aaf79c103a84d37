"""Like-for-like price comparisons of the same grades across seasons, gardens and centres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    least,
    struct,
    when,
)

from leafleague.functions.amounts import safe_divide, sum_quantity, weighted_mean
from leafleague.functions.seasons import DEFAULT_PERIOD, Period
from leafleague.operators.routing import route_to_segments
from leafleague.operators.selection import (
    MARKET_KEYS,
    filter_market_lots,
    filter_priced_lots,
)
from leafleague.operators.standings import aggregate_trade
from leafleague.segments import read_segments
from leafleague.sources.schemas import SEGMENT_ID_COLUMNS
from leafleague.sources.scratch import stage_if_large
from leafleague.sources.tables import SourceLike, read_transactions


def price_change_breakdown(
    spark: SparkSession, data: SourceLike, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Decompose each garden's price change into a rate effect and a grade mix effect.

    `base_price` values the current grade mix at the previous season's grade prices; new grades use
    their current price. `rate_index * mix_index` equals `cur_price / prev_price`.
    """
    lots = filter_priced_lots(read_transactions(spark, data), "garden_mdm", "grade_mdm")
    routed = route_to_segments(lots.filter(period.covers()), read_segments(spark, data))
    garden_keys = [*SEGMENT_ID_COLUMNS, "garden_mdm"]
    grade_totals = routed.groupBy(*garden_keys, "grade_mdm").agg(
        *(
            F.sum(when(in_season, col(source_col))).alias(f"{side}_{measure}")
            for side, in_season in period.sides().items()
            for measure, source_col in {
                "qty": "total_weight",
                "value": "sale_value",
            }.items()
        )
    )
    base_grade_price = coalesce(
        safe_divide("prev_value", "prev_qty"), safe_divide("cur_value", "cur_qty")
    )
    return (
        grade_totals.groupBy(*garden_keys)
        .agg(
            safe_divide(F.sum("cur_value"), F.sum("cur_qty")).alias("cur_price"),
            safe_divide(F.sum("prev_value"), F.sum("prev_qty")).alias("prev_price"),
            weighted_mean(base_grade_price, "cur_qty").alias("base_price"),
        )
        .filter("cur_price IS NOT NULL AND prev_price IS NOT NULL")
        .withColumn("rate_index", safe_divide("cur_price", "base_price"))
        .withColumn("mix_index", safe_divide("base_price", "prev_price"))
        .drop("segment_no")
    )


def garden_price_premium(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Compare each garden's price with its peers' price for the same grades in the same sales.

    Peer totals are the market totals minus the garden's own, which avoids a pairwise self-join.
    """
    lots = filter_market_lots(read_transactions(spark, data))
    market_totals = lots.groupBy(*MARKET_KEYS).agg(
        F.sum("total_weight").alias("market_qty"),
        F.sum("sale_value").alias("market_value"),
    )
    offers = aggregate_trade(lots, [*MARKET_KEYS, "garden_mdm"]).join(
        stage_if_large(market_totals), list(MARKET_KEYS)
    )
    peer_price = safe_divide(
        expr("market_value - total_value"), expr("market_qty - sold_qty")
    )
    matched_qty = expr("if(market_qty > sold_qty, sold_qty, NULL)")
    matched_value = expr("if(market_qty > sold_qty, total_value, NULL)")
    return (
        offers.groupBy("season", "garden_mdm")
        .agg(
            sum_quantity("sold_qty").alias("sold_qty"),
            sum_quantity(matched_qty).alias("matched_qty"),
            safe_divide(F.sum(matched_value), F.sum(matched_qty)).alias("own_price"),
            weighted_mean(peer_price, matched_qty).alias("peer_price"),
        )
        .withColumn("premium_index", safe_divide("own_price", "peer_price"))
    )


def centre_price_spread(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Compare prices between pairs of auction centres, matching on garden, grade and sale.

    Each match is weighted by the smaller of its two quantities.
    """
    offers = aggregate_trade(
        filter_market_lots(read_transactions(spark, data)), [*MARKET_KEYS, "garden_mdm"]
    )
    # Lots are pre-aggregated, so a window partition has one row per centre regardless of lot count.
    centre_window = (
        Window.partitionBy("garden_mdm", "season", "sale_no", "grade_mdm")
        .orderBy(desc("centre"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    other_offers = collect_list(struct("centre", "sold_qty", "avg_price")).over(
        centre_window
    )
    matches = offers.withColumn("others", other_offers).withColumn(
        "other", explode("others")
    )
    weight = least("sold_qty", "other.sold_qty")
    return matches.groupBy(
        "season",
        "grade_mdm",
        expr("centre AS centre_a"),
        expr("other.centre AS centre_b"),
    ).agg(
        count("*").alias("match_count"),
        sum_quantity(weight).alias("matched_qty"),
        weighted_mean("avg_price", weight).alias("price_a"),
        weighted_mean("other.avg_price", weight).alias("price_b"),
    )
