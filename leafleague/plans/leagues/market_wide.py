"""Market-wide price rankings, independent of the weekly report's segments."""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, desc, explode, lit

from leafleague.functions.amounts import safe_divide
from leafleague.operators.ordering import (
    DenseRank,
    GroupSum,
    RowNumber,
    with_window_measures,
)
from leafleague.operators.reshaping import pivot_sides
from leafleague.operators.selection import filter_valid_year
from leafleague.operators.standings import (
    aggregate_lots,
    priced_value,
    qualifying_price,
    with_dense_rank,
    aggregate_trade,
    filter_top_ranked,
)
from leafleague.segments import ANY_QUANTITY_CUTOFF, STANDARD_CUTOFF
from leafleague.sources.tables import SourceLike, read_transactions

# These columns come from fixed code lists, so their cardinality per garden is low.
_CODE_DIMENSIONS = (
    "broker_code",
    "grade_mdm",
    "sub_category",
    "tea_type",
    "sub_tea_type",
)
DIMENSIONS = ("seller_group", "buyer_group", *_CODE_DIMENSIONS)


def season_pivot(
    spark: SparkSession,
    data: SourceLike,
    *,
    seasons: Sequence[int] = (2025, 2024, 2023),
    cutoff: Decimal = STANDARD_CUTOFF,
) -> DataFrame:
    """Pivot each garden's full-season quantity, price and category rank by season, newest first."""
    transactions = filter_valid_year(
        read_transactions(spark, data), "category", "garden_mdm"
    )
    partition_keys = ["category", "season"]
    totals = aggregate_trade(
        transactions.filter(col("season").isin(*seasons)),
        ["garden_mdm", *partition_keys],
    )
    return pivot_sides(
        with_dense_rank(totals, partition_keys, qualifying_price(cutoff), "rank"),
        ["category", "garden_mdm"],
        {
            str(season): col("season") == season
            for season in sorted(seasons, reverse=True)
        },
        ["sold_qty", "avg_price", "rank"],
        naming="{measure}_{side}",
    )


def dimension_leagues(
    spark: SparkSession,
    data: SourceLike,
    *,
    dimensions: Sequence[str] = DIMENSIONS,
    cutoff: Decimal = STANDARD_CUTOFF,
) -> DataFrame:
    """Rank brokers, seller groups, buyer groups, grades and tea types by price in one table."""
    partition_keys = ["season", "category", "dimension"]
    transactions = filter_valid_year(read_transactions(spark, data), "category")
    union_by_name = functools.partial(DataFrame.unionByName, allowMissingColumns=True)
    entries = functools.reduce(
        union_by_name, _aggregate_by_dimension(transactions, dimensions)
    ).filter("entry IS NOT NULL")
    totals = aggregate_trade(
        entries, [*partition_keys, "entry"], count("garden_mdm").alias("gardens")
    )
    ranked = with_dense_rank(
        totals, partition_keys, qualifying_price(cutoff), entrant="entry"
    )
    return ranked.select(
        *partition_keys, "entry", "sold_qty", "avg_price", "price_rank", "gardens"
    )


def grade_garden_league(
    spark: SparkSession, data: SourceLike, *, cutoff: Decimal = STANDARD_CUTOFF
) -> DataFrame:
    """Rank gardens by price per season, area and grade, and include the group's average price."""
    partition_keys = ["season", "area", "grade_mdm"]
    transactions = filter_valid_year(
        read_transactions(spark, data), "area", "grade_mdm", "garden_mdm"
    )
    score = qualifying_price(cutoff)
    ranked = with_dense_rank(
        aggregate_trade(transactions, [*partition_keys, "garden_mdm"]),
        partition_keys,
        score,
        ranked_gardens=GroupSum(score.isNotNull().cast("int")),
        league_qty=GroupSum(col("sold_qty")),
        league_value=GroupSum(priced_value()),
    )
    league_price = safe_divide("league_value", "league_qty").alias("league_price")
    return ranked.select(
        *partition_keys,
        "garden_mdm",
        "sold_qty",
        "avg_price",
        "price_rank",
        "ranked_gardens",
        league_price,
    )


def garden_buyer_league(
    spark: SparkSession, data: SourceLike, *, cutoff: Decimal = ANY_QUANTITY_CUTOFF
) -> DataFrame:
    """Assign a price rank and row number to every garden-buyer pair within each season."""
    pair_keys = ["garden_mdm", "buyer_mdm"]
    transactions = filter_valid_year(read_transactions(spark, data), *pair_keys)
    totals = aggregate_trade(transactions, ["season", *pair_keys]).drop("total_value")
    score = qualifying_price(cutoff)
    order_by = [score.desc(), desc("avg_price"), *pair_keys]
    return with_window_measures(
        totals, ["season"], order_by, price_rank=DenseRank(score), row_no=RowNumber()
    )


def sale_top_gardens(
    spark: SparkSession, data: SourceLike, *, places: int = 10
) -> DataFrame:
    """Return the top gardens by price for each sale, centre and category, including ties."""
    sale_keys = ["season", "sale_no", "centre", "category"]
    transactions = filter_valid_year(
        read_transactions(spark, data), *sale_keys, "garden_mdm"
    )
    totals = (
        aggregate_trade(transactions, [*sale_keys, "garden_mdm"])
        .filter("sold_qty > 0")
        .drop("total_value")
    )
    return filter_top_ranked(totals, sale_keys, col("avg_price"), places)


def _aggregate_by_dimension(
    transactions: DataFrame, dimensions: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield partial aggregates that sum to each entry's totals and list each of its gardens once.

    Each DataFrame uses its own column-pruned scan, and data is aggregated before it is unpivoted.
    """
    market_keys = ["season", "category"]
    amount_cols = ["total_weight", "sale_value"]
    garden_keys = ["garden_mdm", *market_keys]
    if code_cols := [name for name in dimensions if name in _CODE_DIMENSIONS]:
        totals = aggregate_lots(transactions, [*market_keys, *code_cols])
        yield totals.unpivot(
            [*market_keys, *amount_cols], code_cols, "dimension", "entry"
        )
        code_sets = transactions.groupBy(*garden_keys).agg(
            *(collect_set(name).alias(name) for name in code_cols)
        )
        unpivoted = code_sets.unpivot(garden_keys, code_cols, "dimension", "entry")
        yield unpivoted.withColumn("entry", explode("entry"))
    for name in (name for name in dimensions if name not in _CODE_DIMENSIONS):
        entries = transactions.withColumn("entry", col(name).cast("string"))
        yield aggregate_lots(entries, [*garden_keys, "entry"]).withColumn(
            "dimension", lit(name)
        )
