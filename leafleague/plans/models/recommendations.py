"""Recommend new gardens to buyers.

Most buyers trade within a community of gardens (the `circle` column). The number of communities
grows with the market, so a fixed-rank factorisation could not separate them. Instead, communities
are detected by label propagation and each buyer is recommended its community's most purchased
gardens. All steps are linear in the number of buyer-garden pairs: there is no buyer-garden cross
join and no pairwise comparison of buyers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, xxhash64

from leafleague.functions.seasons import DEFAULT_PERIOD
from leafleague.operators.ordering import RowNumber, with_window_measures
from leafleague.operators.selection import filter_purchases
from leafleague.sources.scratch import stage, stage_if_large
from leafleague.sources.tables import SourceLike, read_transactions

_BUYER, _GARDEN = "buyer_mdm", "garden_mdm"


def buyer_recommendations(
    spark: SparkSession,
    data: SourceLike,
    *,
    season: int = DEFAULT_PERIOD.cur_season,
    picks: int = 10,
    passes: int = 3,
) -> DataFrame:
    """Recommend gardens that are new to each buyer and popular with similar buyers.

    Trains only on seasons before `season`. `bought_later` indicates whether the buyer actually
    bought from the garden in that season.
    """
    purchases = filter_purchases(read_transactions(spark, data))
    holdout = purchases.filter(col("season") == season).selectExpr(
        _BUYER, _GARDEN, "TRUE AS later"
    )
    return (
        recommend_gardens(purchases.filter(col("season") < season), picks, passes)
        .join(holdout.distinct(), [_BUYER, _GARDEN], "left")
        .selectExpr(_BUYER, "pick_no", _GARDEN, "later IS TRUE AS bought_later")
    )


def recommend_gardens(history: DataFrame, picks: int, passes: int) -> DataFrame:
    """Return each buyer's top gardens, ranked by `pick_no`, excluding those already bought from."""
    pairs = stage(history.groupBy(_BUYER, _GARDEN).agg(count("*").alias("lots")))
    gardens = stage_if_large(
        pairs.groupBy(_GARDEN).agg(
            count("*").alias("buyers"), F.sum("lots").alias("garden_lots")
        )
    )
    community_pairs = pairs.join(_detect_communities(pairs, gardens, passes), _BUYER)
    candidates = stage(_rank_community_candidates(community_pairs, gardens, picks))
    purchased = community_pairs.join(candidates, ["circle", _GARDEN])
    return _first_available_ranks(purchased, ["circle", _BUYER], picks).join(
        candidates, ["circle", "place"]
    )


def _detect_communities(pairs: DataFrame, gardens: DataFrame, passes: int) -> DataFrame:
    """Assign each buyer a `circle` by weighted label propagation, alternating buyers and gardens."""
    buyers = stage_if_large(
        pairs.groupBy(_BUYER).agg(F.sum("lots").alias("buyer_lots"))
    )
    # Normalise by weighted degree, as hubs carry little signal. Integer weights keep the sums exact.
    edge_weight = "ceil(1e9 * lots / sqrt(double(garden_lots) * buyer_lots)) AS tie"
    edges = stage(
        pairs.join(gardens, _GARDEN)
        .join(buyers, _BUYER)
        .selectExpr(_BUYER, _GARDEN, edge_weight)
    )

    def select_top_label(labelled_edges: DataFrame, node_col: str) -> DataFrame:
        votes = labelled_edges.groupBy(node_col, "circle").agg(
            F.sum("tie").alias("votes")
        )
        return votes.groupBy(node_col).agg(
            expr("max((votes, circle)).circle AS circle")
        )

    buyer_labels = select_top_label(
        edges.withColumn("circle", xxhash64(_GARDEN)), _BUYER
    )
    for _ in range(passes - 1):
        garden_labels = select_top_label(
            edges.join(stage_if_large(buyer_labels), _BUYER), _GARDEN
        )
        buyer_labels = select_top_label(
            edges.join(stage_if_large(garden_labels), _GARDEN), _BUYER
        )
    return stage(buyer_labels)


def _rank_community_candidates(
    community_pairs: DataFrame, gardens: DataFrame, picks: int
) -> DataFrame:
    """Rank each community's gardens as `place`: those it buys from first, then popular fallbacks."""
    popularity_ranks = stage_if_large(
        with_window_measures(gardens, [], [desc("buyers"), _GARDEN], place=RowNumber())
    )
    demand = community_pairs.groupBy("circle", _GARDEN).agg(F.sum("lots").alias("lots"))
    purchased = stage_if_large(demand.join(popularity_ranks, _GARDEN))
    fallbacks = _first_available_ranks(purchased, ["circle"], picks).join(
        popularity_ranks, "place"
    )
    candidates = purchased.unionByName(fallbacks, allowMissingColumns=True).selectExpr(
        "circle", _GARDEN, "lots", "place AS popularity"
    )
    ranked = with_window_measures(
        candidates, ["circle"], [desc("lots"), "popularity"], place=RowNumber()
    )
    return ranked.select("circle", _GARDEN, "place")


def _first_available_ranks(
    used_ranks: DataFrame, group_keys: list[str], picks: int
) -> DataFrame:
    """Return each group's first `picks` unused ranks, as `pick_no` and `place`.

    A group's k-th used rank is preceded by `place - k` unused ranks. Its n-th unused rank is
    therefore n plus the number of used ranks preceded by fewer than n unused ones.
    """
    numbered = with_window_measures(
        used_ranks.select(*group_keys, "place"), group_keys, ["place"], k=RowNumber()
    )
    rank_exprs = ", ".join(
        f"{n} + count_if(place - k < {n})" for n in range(1, picks + 1)
    )
    return (
        numbered.groupBy(*group_keys)
        .agg(expr(f"array({rank_exprs}) AS places"))
        .selectExpr(*group_keys, "posexplode(places) AS (pick, place)")
        .selectExpr(*group_keys, "pick + 1L AS pick_no", "place")
    )
