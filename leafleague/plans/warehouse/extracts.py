"""Market-wide aggregates used for analysis and statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from leafleague.functions.amounts import sum_value
from leafleague.functions.seasons import sale_week
from leafleague.functions.text import lakh_text, plain_text, whole_text
from leafleague.operators.grouping import aggregate_high_cardinality
from leafleague.operators.selection import filter_valid_year
from leafleague.operators.standings import aggregate_trade
from leafleague.sources.tables import SourceLike, read_transactions

REPORTING_KEYS = [
    "centre",
    "season",
    "fin_year",
    "sale_week",
    "garden_mdm",
    "grade_mdm",
    "buyer_mdm",
    "buyer_group",
    "broker_code",
    "seller_group",
    "category",
    "sub_category",
    "tea_type",
    "sub_tea_type",
    "area",
    "est_blf",
]


def sale_summary(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Sum quantity and value by `REPORTING_KEYS`. `sold_qty` is null if all of a group's weights are."""
    valid_df = filter_valid_year(read_transactions(spark, data)).withColumn(
        "sale_week", sale_week()
    )
    summary_df = aggregate_high_cardinality(
        valid_df,
        REPORTING_KEYS,
        sold_qty=F.sum("total_weight"),
        total_value=sum_value(),
    )
    return summary_df.selectExpr("season AS f_year", "*")


def garden_year_summary(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return quantity, value and weighted average price per garden and financial year."""
    valid_df = filter_valid_year(read_transactions(spark, data), "garden_mdm")
    return aggregate_trade(valid_df, ["fin_year", "garden_mdm"])


def amount_display(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return total value per garden and sale, formatted for statements in the three report formats."""
    grouped_sales = read_transactions(spark, data).groupBy(
        "season", "sale_no", "garden_mdm"
    )
    total_value = col("total_value")
    return grouped_sales.agg(F.sum("sale_value").alias("total_value")).withColumns(
        {
            "plain_text": plain_text(total_value),
            "whole_text": whole_text(total_value),
            "lakh_text": lakh_text(total_value),
        }
    )
