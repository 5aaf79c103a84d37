"""Sales volume and price summaries by market dimension, week and price band."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lag,
    least,
    lit,
    rint,
    when,
)

from leafleague.functions.amounts import QTY, lot_price, safe_divide, sum_quantity
from leafleague.functions.seasons import (
    DEFAULT_PERIOD,
    Period,
    in_week_range,
    sale_week,
)
from leafleague.operators.quantiles import exact_quantiles
from leafleague.operators.reshaping import pivot_sides
from leafleague.operators.routing import CODE_COLUMNS, route_to_segments
from leafleague.operators.selection import filter_priced_lots, filter_valid_year
from leafleague.operators.standings import aggregate_lots, aggregate_trade
from leafleague.segments import read_segments
from leafleague.sources.schemas import SEGMENT_ID_COLUMNS
from leafleague.sources.tables import SourceLike, read_transactions

PRICE_QUANTILES = {
    "p10": Fraction(1, 10),
    "p50": Fraction(1, 2),
    "p90": Fraction(9, 10),
}
TREND_WEEKS = 4


def market_cube(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Aggregate each season's sales over every combination of area, centre, category and producer type.

    `pooled` is the grouping ID: one bit per rolled-up column, from 8 for area to 1 for producer
    type. It distinguishes subtotal rows from rows whose code is actually null.
    """
    transactions = filter_valid_year(read_transactions(spark, data))
    # Pre-aggregate by garden before expanding into the 16 grouping sets. Unlike CUBE with a distinct
    # count, this keeps a garden's expanded rows in one partition, so re-aggregating needs no shuffle.
    garden_totals = aggregate_lots(
        transactions, ["garden_mdm", "season", *CODE_COLUMNS]
    ).repartition("garden_mdm", "season")
    grouping_id = explode(
        lit(list(range(2 ** len(CODE_COLUMNS)))).cast("array<bigint>")
    )
    masked_codes = {
        code_col: expr(f"if(getbit(pooled, {bit}) = 0, {code_col}, NULL)")
        for bit, code_col in enumerate(reversed(CODE_COLUMNS))
    }
    expanded = garden_totals.withColumn("pooled", grouping_id).withColumns(masked_codes)
    cube_keys = ["season", "pooled", *CODE_COLUMNS]
    cube = aggregate_trade(
        aggregate_lots(expanded, ["garden_mdm", *cube_keys]),
        cube_keys,
        count("garden_mdm").alias("gardens"),
    )
    return cube.select(*cube_keys, "sold_qty", "avg_price", "gardens")


def weekly_market_comparison(
    spark: SparkSession,
    data: SourceLike,
    *,
    cur_season: int = DEFAULT_PERIOD.cur_season,
    prev_season: int = DEFAULT_PERIOD.prev_season,
) -> DataFrame:
    """Compare each segment's weekly and season-to-date quantity and price with the previous season."""
    period = Period.whole(cur_season, prev_season)
    transactions = filter_valid_year(
        read_transactions(spark, data), "garden_mdm"
    ).filter(period.covers())
    routed = route_to_segments(transactions, read_segments(spark, data)).withColumn(
        "sale_week", sale_week()
    )
    weekly_totals = pivot_sides(
        aggregate_trade(routed, [*SEGMENT_ID_COLUMNS, "season", "sale_week"]),
        [*SEGMENT_ID_COLUMNS, "sale_week"],
        period.sides(),
        ["sold_qty", "total_value", "avg_price"],
    )
    # Window partitions are small: a segment has at most one row per week of the season.
    to_date_window = Window.partitionBy("segment_no").orderBy("sale_week")

    def build_measures(side: str) -> list[Column]:
        qty, value = (
            F.sum(f"{side}_{name}").over(to_date_window)
            for name in ("sold_qty", "total_value")
        )
        return [
            col(f"{side}_sold_qty").alias(f"{side}_qty"),
            col(f"{side}_avg_price").alias(f"{side}_price"),
            qty.cast(QTY).alias(f"{side}_to_date_qty"),
            safe_divide(value, qty).alias(f"{side}_to_date_price"),
        ]

    return weekly_totals.select(
        "segment", "sale_week", *build_measures("cur"), *build_measures("prev")
    )


def garden_price_trend(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Compute each garden's weekly price, four-week rolling average price and previous sale price."""
    series_keys = ["season", "category", "garden_mdm"]
    lots = filter_priced_lots(read_transactions(spark, data), *series_keys).filter(
        in_week_range()
    )
    weekly_totals = aggregate_trade(
        lots, [*series_keys, sale_week().alias("sale_week")]
    )
    # Window partitions are small: a series has at most one row per week of the season.
    series_window = Window.partitionBy("garden_mdm", "season", "category").orderBy(
        "sale_week"
    )
    rolling_window = series_window.rangeBetween(1 - TREND_WEEKS, 0)
    rolling_price = safe_divide(
        F.sum("total_value").over(rolling_window),
        F.sum("sold_qty").over(rolling_window),
    )
    return weekly_totals.withColumns(
        {
            "four_week_price": rolling_price,
            "last_week": lag("sale_week").over(series_window),
            "last_price": lag("avg_price").over(series_window),
        }
    ).drop("total_value")


def price_bands(
    spark: SparkSession, data: SourceLike, *, band_width: int = 50, top_band: int = 500
) -> DataFrame:
    """Compute each segment's quantity distribution by price band; the top band has no upper bound."""
    # Find the nearest band edge cheaply in floating point, then use an exact decimal comparison
    # to determine which side of it the lot falls on.
    nearest_edge = least(
        rint(lot_price() / band_width) * band_width, lit(top_band)
    ).cast("int")
    is_at_or_above_edge = col("sale_value") >= nearest_edge * col("total_weight")
    band_from = (
        when(is_at_or_above_edge, nearest_edge)
        .otherwise(nearest_edge - band_width)
        .cast("long")
    )

    routed = route_to_segments(
        filter_priced_lots(read_transactions(spark, data)), read_segments(spark, data)
    )
    band_totals = routed.groupBy(
        *SEGMENT_ID_COLUMNS, "season", band_from.alias("band_from")
    ).agg(count("*").alias("row_count"), sum_quantity().alias("sold_qty"))
    segment_window = Window.partitionBy("segment_no", "season")
    total_qty = F.sum("sold_qty").over(segment_window)
    qty_at_or_above = F.sum("sold_qty").over(segment_window.orderBy(desc("band_from")))
    return band_totals.withColumns(
        {
            "qty_share": safe_divide("sold_qty", total_qty),
            "share_at_or_above": safe_divide(qty_at_or_above, total_qty),
        }
    ).drop("segment_no")


def weighted_price_quantiles(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Compute exact quantity-weighted p10, p50 and p90 prices per season, area and category."""
    market_keys = ["season", "area", "category"]
    lots = filter_priced_lots(read_transactions(spark, data), *market_keys).withColumn(
        "price", lot_price()
    )
    quantiles = exact_quantiles(
        lots, market_keys, "price", col("total_weight"), PRICE_QUANTILES
    )
    return quantiles.select(
        *market_keys, col("weight").cast(QTY).alias("sold_qty"), *PRICE_QUANTILES
    )
