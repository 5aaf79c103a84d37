"""Rankings within each segment of the weekly report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    expr,
    lag,
    lead,
    lit,
    when,
)

from leafleague.functions.amounts import QTY, safe_divide
from leafleague.functions.seasons import (
    LAST_WEEK,
    DEFAULT_PERIOD,
    Period,
    in_week_range,
    sale_week,
)
from leafleague.operators.ordering import GroupSum, RowNumber, with_window_measures
from leafleague.operators.reshaping import pivot_sides
from leafleague.operators.routing import route_to_segments
from leafleague.operators.selection import filter_valid_year
from leafleague.operators.standings import (
    roll_up_trade,
    qualifying_price,
    with_dense_rank,
    aggregate_trade,
)
from leafleague.segments import read_segments
from leafleague.sources.schemas import SEGMENT_ID_COLUMNS
from leafleague.sources.scratch import stage_if_large
from leafleague.sources.tables import SourceLike, read_transactions


def segment_standings(
    spark: SparkSession, data: SourceLike, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the weekly report's unrounded figures, one row per segment, season and garden.

    Useful for checking, for example, why two gardens with the same rounded price rank differently.
    The row with a null garden is the segment's grand total for the season.
    """
    ranked = _rank_by_segment(spark, data, period)
    totals = roll_up_trade(ranked, [*SEGMENT_ID_COLUMNS, "season"])
    return ranked.unionByName(totals, allowMissingColumns=True).select(
        "segment",
        "season",
        "garden_mdm",
        "sold_qty",
        "total_value",
        "avg_price",
        "rank",
    )


def rank_movers(
    spark: SparkSession, data: SourceLike, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Classify each garden's rank change since the previous season, including entries and exits."""
    ranked = _rank_by_segment(spark, data, period)
    pivoted = pivot_sides(
        ranked,
        [*SEGMENT_ID_COLUMNS, "garden_mdm"],
        period.sides(),
        ["sold_qty", "rank"],
    )
    return pivoted.filter("cur_rank IS NOT NULL OR prev_rank IS NOT NULL").selectExpr(
        "segment",
        "garden_mdm",
        "cur_rank",
        "prev_rank",
        "prev_rank - cur_rank AS places_gained",
        """CASE
             WHEN prev_sold_qty IS NULL THEN 'new'
             WHEN prev_rank IS NULL THEN 'qualified'
             WHEN cur_sold_qty IS NULL THEN 'absent'
             WHEN cur_rank IS NULL THEN 'below_cutoff'
             WHEN cur_rank < prev_rank THEN 'up'
             WHEN cur_rank > prev_rank THEN 'down'
             ELSE 'same'
           END AS movement""",
    )


def buyer_league(
    spark: SparkSession, data: SourceLike, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Rank each segment's buyers by quantity in both seasons, with price paid and market share."""
    transactions = filter_valid_year(
        read_transactions(spark, data), "buyer_mdm"
    ).filter(period.covers())
    totals = aggregate_trade(
        route_to_segments(transactions, read_segments(spark, data)),
        [*SEGMENT_ID_COLUMNS, "season", "buyer_mdm"],
    )
    qty = col("qty")
    ranked = with_dense_rank(
        totals.withColumnRenamed("sold_qty", "qty"),
        ["segment_no", "season"],
        when(qty > 0, qty),
        name="rank",
        entrant="buyer_mdm",
        segment_qty=GroupSum(qty),
    )
    pivoted = pivot_sides(
        ranked.withColumn("share", safe_divide(qty, "segment_qty")),
        [*SEGMENT_ID_COLUMNS, "buyer_mdm"],
        period.sides(),
        ["qty", "avg_price", "rank", "share"],
    )
    diff_qty = expr("cur_qty - prev_qty").cast(QTY)
    return pivoted.withColumn("diff_qty", diff_qty).drop("segment_no")


def rank_progression(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Compute each garden's season-to-date rank after every sale, and its change from the prior sale.

    A garden's running totals are forward-filled through sales in which it sold nothing.
    """
    partition_keys = ["segment_no", "season"]
    transactions = filter_valid_year(
        read_transactions(spark, data), "garden_mdm"
    ).filter(in_week_range())
    routed = route_to_segments(transactions, read_segments(spark, data)).withColumn(
        "sale_week", sale_week()
    )
    weekly_totals = stage_if_large(
        aggregate_trade(
            routed, [*SEGMENT_ID_COLUMNS, "cutoff", "season", "garden_mdm", "sale_week"]
        )
    )
    active_weeks = weekly_totals.select(*partition_keys, "sale_week").distinct()

    # Window partitions are small: a garden has at most one row per week of the season.
    garden_window = Window.partitionBy("garden_mdm", *partition_keys).orderBy(
        "sale_week"
    )
    running_totals = weekly_totals.withColumns(
        {
            "sold_qty": F.sum("sold_qty").over(garden_window).cast(QTY),
            "avg_price": safe_divide(
                F.sum("total_value").over(garden_window),
                F.sum("sold_qty").over(garden_window),
            ),
            "next_week": lead("sale_week", default=LAST_WEEK + 1).over(garden_window),
        }
    )
    forward_filled = (
        running_totals.withColumn(
            "sale_week", expr("explode(sequence(sale_week, next_week - 1))")
        )
        .join(stage_if_large(active_weeks), [*partition_keys, "sale_week"], "left_semi")
        .drop("total_value", "next_week")
    )
    ranked = with_dense_rank(
        forward_filled, [*partition_keys, "sale_week"], qualifying_price(col("cutoff"))
    )
    places_gained = lag("price_rank").over(garden_window) - col("price_rank")
    return ranked.select(
        "segment",
        "season",
        "sale_week",
        "garden_mdm",
        "sold_qty",
        "avg_price",
        "price_rank",
        places_gained.alias("places_gained"),
    )


def seller_group_subtotals(
    spark: SparkSession, data: SourceLike, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """List each segment's gardens by seller group, with subtotals and a grand total."""
    transactions = filter_valid_year(
        read_transactions(spark, data), "garden_mdm"
    ).filter(period.covers_current())
    routed = route_to_segments(transactions, read_segments(spark, data))
    garden_totals = stage_if_large(
        aggregate_trade(routed, [*SEGMENT_ID_COLUMNS, "seller_group", "garden_mdm"])
    )
    report_rows = garden_totals.withColumn("row_kind", lit("garden"))
    for row_kind, keys in {
        "subtotal": [*SEGMENT_ID_COLUMNS, "seller_group"],
        "total": SEGMENT_ID_COLUMNS,
    }.items():
        rollup = roll_up_trade(garden_totals, keys).withColumn(
            "row_kind", lit(row_kind)
        )
        report_rows = report_rows.unionByName(rollup, allowMissingColumns=True)
    order_by = [
        expr("row_kind = 'total'"),
        asc_nulls_last("seller_group"),
        expr("row_kind = 'subtotal'"),
        desc_nulls_last("avg_price"),
        "garden_mdm",
    ]
    return with_window_measures(
        report_rows, ["segment_no"], order_by, row_no=RowNumber()
    ).select(
        "segment",
        "row_no",
        "row_kind",
        "seller_group",
        "garden_mdm",
        "sold_qty",
        "avg_price",
    )


def _rank_by_segment(
    spark: SparkSession, data: SourceLike, period: Period
) -> DataFrame:
    transactions = filter_valid_year(
        read_transactions(spark, data), "garden_mdm"
    ).filter(period.covers())
    routed = route_to_segments(transactions, read_segments(spark, data))
    totals = aggregate_trade(
        routed, [*SEGMENT_ID_COLUMNS, "cutoff", "season", "garden_mdm"]
    )
    return with_dense_rank(
        totals, ["segment_no", "season"], qualifying_price(col("cutoff")), "rank"
    )
