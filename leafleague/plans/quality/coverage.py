"""Profile the source data and measure how much of it the report filters exclude."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, expr, isnotnull

from leafleague.functions.amounts import sum_quantity, sum_value
from leafleague.functions.seasons import (
    DEFAULT_PERIOD,
    Period,
    in_week_range,
    sale_week,
    shown_sale_no,
    fin_year_matches_season,
    fin_year_status,
)
from leafleague.operators.routing import CODE_COLUMNS, explode_segment_keys
from leafleague.operators.selection import filter_valid_year
from leafleague.operators.standings import aggregate_trade
from leafleague.segments import read_segments
from leafleague.sources.tables import SourceLike, read_transactions

# Text columns grouped by the entity they describe: seller, buyer and tea on sale.
TEXT_COLUMNS = (
    ["garden_mdm", "area", "est_blf", "seller_group", "broker_code"],
    ["buyer_mdm", "buyer_group"],
    [
        "fin_year",
        "centre",
        "category",
        "grade_mdm",
        "sub_category",
        "tea_type",
        "sub_tea_type",
    ],
)


def season_year_check(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Summarise row counts and quantity by whether the financial year matches the season."""
    group_keys = ["centre", "season", "fin_year"]
    totals = aggregate_trade(
        read_transactions(spark, data), group_keys, count("*").alias("row_count")
    )
    return totals.withColumn("verdict", fin_year_status()).selectExpr(
        *group_keys,
        "verdict",
        "if(verdict = 'ok', season, 0) AS f_year",
        "row_count",
        "sold_qty",
    )


def sale_calendar(spark: SparkSession, data: SourceLike) -> DataFrame:
    """List each centre's sales in season order, showing where sale numbers wrap and collide."""
    sales = (
        filter_valid_year(read_transactions(spark, data), "centre", "sale_no")
        .groupBy("season", "centre", "sale_no")
        .agg(
            count("*").alias("row_count"),
            F.min("sold_at").cast("date").alias("first_day"),
            F.max("sold_at").cast("date").alias("last_day"),
        )
        .withColumn("sale_week", sale_week())
    )
    # Window partitions stay small: each has one row per sale number.
    calendar_window = Window.partitionBy("season", "centre").orderBy("sale_week")
    return sales.select(
        "season",
        "centre",
        "sale_no",
        "sale_week",
        shown_sale_no(col("sale_week")).alias("shown_sale_no"),
        (count("*").over(calendar_window.rangeBetween(0, 0)) > 1).alias("collides"),
        dense_rank().over(calendar_window).cast("long").alias("sale_pos"),
        "row_count",
        "first_day",
        "last_day",
    )


def report_reconciliation(
    spark: SparkSession, data: SourceLike, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Total all transactions by outcome: reported, or the first rule that excludes them."""
    checks = [
        col("season").isin(period.cur_season, period.prev_season).alias("in_seasons"),
        in_week_range(period.from_week, period.to_week).alias("in_window"),
        fin_year_matches_season().alias("year_agrees"),
        isnotnull("garden_mdm").alias("has_garden"),
    ]
    # Pre-aggregate so the segment join runs on a few code combinations, not on every transaction.
    totals = aggregate_trade(
        read_transactions(spark, data),
        ["season", *CODE_COLUMNS, *checks],
        count("*").alias("row_count"),
    )
    segment_keys = explode_segment_keys(read_segments(spark, data)).selectExpr(
        *CODE_COLUMNS, "TRUE AS in_segment"
    )
    outcome = expr("""CASE
             WHEN in_seasons IS NOT TRUE THEN 'other_season'
             WHEN in_window IS NOT TRUE THEN 'other_sale'
             WHEN in_segment IS NOT TRUE THEN 'no_segment'
             WHEN year_agrees IS NOT TRUE THEN 'year_check'
             WHEN has_garden IS NOT TRUE THEN 'no_garden'
             ELSE 'reported'
           END AS outcome""")
    return (
        totals.join(segment_keys.distinct(), CODE_COLUMNS, "left")
        .groupBy("season", "centre", outcome)
        .agg(
            F.sum("row_count").alias("row_count"),
            sum_quantity("sold_qty").alias("sold_qty"),
            sum_value("total_value").alias("total_value"),
        )
    )


def column_profile(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Profile text columns per season: null, empty, padded and distinct counts, min/max, max length."""
    transactions = read_transactions(spark, data)
    # Aggregate correlated columns together to reduce the number of rows to unpivot.
    unpivoted_dfs = (
        transactions.groupBy(*columns, "season")
        .count()
        .unpivot(["season", "count"], columns, "column_name", "text")
        for columns in TEXT_COLUMNS
    )
    column_values = functools.reduce(DataFrame.union, unpivoted_dfs)
    value_counts = column_values.groupBy("text", "season", "column_name").agg(
        F.sum("count").alias("copies")
    )
    measures = {
        "row_count": "sum(copies)",
        "null_count": "sum(if(text IS NULL, copies, 0))",
        "empty_count": "sum(if(text = '', copies, 0))",
        "padded_count": r"sum(if(btrim(text, ' \t') != text, copies, 0))",
        "distinct_count": "count(text)",
        "least_value": "min(text)",
        "greatest_value": "max(text)",
        "longest": "CAST(max(length(text)) AS BIGINT)",
    }
    return value_counts.groupBy("season", "column_name").agg(
        *(expr(measure).alias(name) for name, measure in measures.items())
    )
