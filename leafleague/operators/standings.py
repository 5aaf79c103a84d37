"""Trade aggregation and price ranking."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, dense_rank, expr, spark_partition_id, when

from leafleague.functions.amounts import as_double, safe_divide, sum_quantity, sum_value
from leafleague.operators.ordering import DenseRank, WindowMeasure, with_window_measures

_NUM_PRERANK_BUCKETS = 256


def aggregate_trade(
    transactions: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Compute `sold_qty`, `total_value`, the weighted `avg_price` and any `extra_aggs` per key.

    Nulls count as 0, so a row with a weight but no value lowers the price. The price is null when
    the quantity is 0.
    """
    return (
        transactions.groupBy(*keys)
        .agg(
            sum_quantity().alias("sold_qty"),
            sum_value().alias("total_value"),
            *extra_aggs,
        )
        .withColumn("avg_price", safe_divide("total_value", "sold_qty"))
    )


def aggregate_lots(transactions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum weight and value per key, keeping the transaction column names for downstream steps."""
    return transactions.groupBy(*keys).agg(
        sum_quantity().alias("total_weight"), sum_value().alias("sale_value")
    )


def roll_up_trade(trade_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up `aggregate_trade` output by `keys`, with a quantity-weighted average price."""
    as_lots = trade_totals.withColumns(
        {"total_weight": col("sold_qty"), "sale_value": priced_value()}
    )
    return aggregate_trade(as_lots, keys)


def priced_value(qty_col: str = "sold_qty", value_col: str = "total_value") -> Column:
    """Return the value to include in a total, or null if the quantity is 0 and there is no price."""
    return expr(f"if({qty_col} != 0, {value_col}, NULL)")


def qualifying_price(
    cutoff: Column | Decimal,
    qty_col: str = "sold_qty",
    price_col: Column | str = "avg_price",
) -> Column:
    """Return the price if the quantity is at least `cutoff`, otherwise null."""
    return when(col(qty_col) >= cutoff, as_double(price_col))


def with_dense_rank(
    df: DataFrame,
    partition_keys: Sequence[str],
    score: Column,
    name: str = "price_rank",
    entrant: str = "garden_mdm",
    **extra_measures: WindowMeasure,
) -> DataFrame:
    """Add a dense rank by descending score within each partition, plus any `extra_measures`.

    Rows with a null score are kept with a null rank and do not affect the other ranks.
    """
    measures = {name: DenseRank(score), **extra_measures}
    return with_window_measures(df, partition_keys, [score.desc(), entrant], **measures)


def filter_top_ranked(
    df: DataFrame, partition_keys: Sequence[str], score: Column, places: int
) -> DataFrame:
    """Keep rows whose `price_rank` within their group is at most `places`, including ties.

    Rows are first pre-ranked in buckets derived from their current Spark partition. This lets Spark
    drop nearly all rows before the shuffle, and spreads even a very large tie over many tasks.
    """
    prerank_window = Window.partitionBy(*partition_keys, "heat").orderBy(score.desc())
    candidates = (
        df.withColumn("heat", spark_partition_id() % _NUM_PRERANK_BUCKETS)
        .withColumn("heat_rank", dense_rank().over(prerank_window))
        .filter(col("heat_rank") <= places)
        .drop("heat", "heat_rank")
    )
    return with_dense_rank(candidates, partition_keys, score).filter(
        col("price_rank") <= places
    )
