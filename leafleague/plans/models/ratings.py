"""Iterative graph-based ratings for gardens and buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from leafleague.functions.amounts import safe_divide, sum_quantity, sum_value
from leafleague.operators.graph import Links, assign_node_ids
from leafleague.operators.selection import (
    MARKET_KEYS,
    filter_market_lots,
    filter_valid_year,
)
from leafleague.operators.standings import aggregate_lots
from leafleague.sources.scratch import stage
from leafleague.sources.tables import SourceLike, read_transactions

# Periodic staging truncates the lineage and limits recomputation after an executor is lost.
STEPS_PER_CHECKPOINT = 4


def garden_quality_index(
    spark: SparkSession, data: SourceLike, *, iterations: int = 10
) -> DataFrame:
    """Rate gardens by price, controlling for grade, sale and centre.

    Models a lot's price as its market's price level times its garden's index. Indexes start at 1,
    and each iteration fits the levels given the indexes, then the indexes given the levels.
    """
    garden_keys = ["season", "garden_mdm"]
    market_keys = list(MARKET_KEYS)
    offers = stage(
        aggregate_lots(
            filter_market_lots(read_transactions(spark, data)),
            [*market_keys, "garden_mdm"],
        )
    )
    proceeds = sum_value().alias("proceeds")
    gardens = assign_node_ids(
        offers, garden_keys, proceeds, sum_quantity().alias("sold_qty")
    )
    markets = assign_node_ids(offers, market_keys, proceeds)
    offers_with_ids = offers.join(gardens.alias("garden"), garden_keys).join(
        markets.alias("market"), market_keys
    )

    def build_edges(source: str, target: str) -> DataFrame:
        return offers_with_ids.select(
            col(f"{source}.node").alias("source"),
            col(f"{target}.node").alias("target"),
            safe_divide("total_weight", f"{target}.proceeds").alias("weight"),
        )

    values = gardens.selectExpr("node", "1D AS value")
    with (
        Links(build_edges("garden", "market"), gardens) as to_markets,
        Links(build_edges("market", "garden"), markets) as to_gardens,
    ):
        values = _iterate(values, [to_markets, to_gardens] * iterations, "1 / received")
    return gardens.join(values, "node").selectExpr(
        *garden_keys, "sold_qty", "degree AS markets", "value AS quality_index"
    )


def trade_network_influence(
    spark: SparkSession,
    data: SourceLike,
    *,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Score gardens and buyers by their centrality in the trade network.

    Runs PageRank with edges weighted by proceeds, so high-scoring partners contribute more.
    Scores sum to 1.
    """
    transactions = filter_valid_year(
        read_transactions(spark, data), "garden_mdm", "buyer_mdm"
    )
    pairs = transactions.filter("sale_value > 0").groupBy("garden_mdm", "buyer_mdm")
    bidirectional_edges = stage(pairs.agg(sum_value().alias("sale_value"))).selectExpr(
        "sale_value",
        """stack(2, 'garden', garden_mdm, 'buyer', buyer_mdm,
                    'buyer', buyer_mdm, 'garden', garden_mdm)
           AS (side, trader, partner_side, partner)""",
    )
    traders = assign_node_ids(
        bidirectional_edges, ["side", "trader"], sum_value().alias("proceeds")
    )
    partners = traders.selectExpr(
        "side AS partner_side", "trader AS partner", "node AS target"
    )
    weighted_edges = (
        bidirectional_edges.join(traders, ["side", "trader"])
        .join(partners, ["partner_side", "partner"])
        .withColumns(
            {"source": col("node"), "weight": safe_divide("sale_value", "proceeds")}
        )
    )
    with Links(weighted_edges, traders) as edges:
        uniform_score = 1 / max(edges.source_count, 1)
        scores = _iterate(
            traders.select("node", lit(uniform_score).alias("value")),
            [edges] * iterations,
            f"{(1 - damping) * uniform_score!r}D + {damping!r}D * received",
        )
    return traders.join(scores, "node").selectExpr(
        "side", "trader", "degree AS partners", "value AS score"
    )


def _iterate(values: DataFrame, steps: list[Links], update_expr: str) -> DataFrame:
    for step_no, edges in enumerate(steps, start=1):
        values = edges.spread(values).selectExpr("node", f"{update_expr} AS value")
        if step_no % STEPS_PER_CHECKPOINT == 0 or step_no == len(steps):
            values = stage(values)
    return values
