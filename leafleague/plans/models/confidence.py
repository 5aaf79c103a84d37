"""Bootstrap confidence intervals for garden price ranks."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from leafleague.functions.amounts import as_double, safe_divide
from leafleague.functions.seasons import DEFAULT_PERIOD, Period
from leafleague.operators.routing import route_to_segments
from leafleague.operators.selection import filter_valid_year
from leafleague.operators.standings import (
    aggregate_lots,
    qualifying_price,
    with_dense_rank,
    aggregate_trade,
)
from leafleague.segments import read_segments
from leafleague.session import get_shuffle_partitions
from leafleague.sources.schemas import SEGMENT_ID_COLUMNS
from leafleague.sources.scratch import stage
from leafleague.sources.tables import SourceLike, read_transactions

_GARDEN_KEYS = ["segment_no", "garden_mdm"]
_HASH_RANGE = 2**30
_MAX_POISSON_COUNT = 12
_LOTS_PER_CHUNK = 1_000


def rank_confidence(
    spark: SparkSession,
    data: SourceLike,
    *,
    period: Period = DEFAULT_PERIOD,
    resamples: int = 200,
    confidence: float = 0.9,
    seed: int = 0,
) -> DataFrame:
    """Estimate a confidence interval for the rank of each garden ranked this season.

    Uses a Poisson bootstrap: each resample weights every lot by a Poisson(1) count and re-ranks
    the same gardens. A garden with no resampled quantity falls back to its published price.
    `rank_low` and `rank_high` bound the central `confidence` fraction of its ranks. Counts are
    derived by hashing the seed, lot and resample number, so results are deterministic.
    """
    transactions = filter_valid_year(
        read_transactions(spark, data), "garden_mdm"
    ).filter(period.covers_current())
    lots = route_to_segments(transactions, read_segments(spark, data))
    garden_totals = aggregate_trade(
        lots, [*SEGMENT_ID_COLUMNS, "cutoff", "garden_mdm"], count("*").alias("lots")
    )
    ranked = with_dense_rank(
        garden_totals, ["segment_no"], qualifying_price(col("cutoff"))
    )
    qualified = ranked.filter("price_rank IS NOT NULL")
    published = stage(qualified.withColumn("entrant", monotonically_increasing_id()))

    qualified_lots = aggregate_lots(
        lots.join(published, _GARDEN_KEYS), ["lot_id", "entrant", "lots"]
    )
    resampled_prices = _bootstrap_prices(qualified_lots, resamples, seed)
    samples = resampled_prices.join(published, "entrant").selectExpr(
        "segment_no", "resample", "entrant", "coalesce(drawn_price, avg_price) AS price"
    )
    reranked = with_dense_rank(
        samples, ["segment_no", "resample"], col("price"), "rank", "entrant"
    )
    ranks = reranked.groupBy("entrant").agg(
        sort_array(collect_list("rank")).alias("ranks")
    )

    tail_size = math.floor(round(resamples * (1 - confidence) / 2, 6))
    return published.join(ranks, "entrant").selectExpr(
        "segment",
        "garden_mdm",
        "lots",
        "sold_qty",
        "avg_price",
        "price_rank",
        f"ranks[{tail_size}] AS rank_low",
        f"ranks[{(resamples - 1) // 2}] AS rank_median",
        f"ranks[{resamples - 1 - tail_size}] AS rank_high",
        f"size(filter(ranks, rank -> rank <= price_rank)) / {resamples} AS share_as_good",
    )


def _bootstrap_prices(lots: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Compute each ranked garden's price per resample, or null if it has no resampled quantity."""
    # Repartition by garden and salt to avoid skew before exploding each lot into its resamples.
    salt = pmod(xxhash64("lot_id"), ceil(col("lots") / _LOTS_PER_CHUNK))
    repartitioned = lots.repartition(
        get_shuffle_partitions(lots.sparkSession), "entrant", salt
    )
    # Scale to whole thousandths: these sum exactly as doubles, which is much cheaper than decimals.
    amounts = repartitioned.select(
        "entrant",
        "lot_id",
        as_double(col("total_weight") * 1000).alias("weight"),
        as_double(col("sale_value") * 1000).alias("value"),
    )
    exploded = amounts.withColumn(
        "resample", expr(f"explode(sequence(1, {resamples:d}))")
    )
    poisson_count = _poisson_from_hash(xxhash64(lit(seed), "lot_id", "resample"))
    resample_totals = (
        exploded.withColumn("copies", poisson_count)
        .groupBy("entrant", "resample")
        .agg(
            expr("sum(copies * weight) AS weight"), expr("sum(copies * value) AS value")
        )
    )
    price = when(col("weight") > 0, safe_divide("value", "weight"))
    return resample_totals.select("entrant", "resample", price.alias("drawn_price"))


def _poisson_from_hash(hash_col: Column) -> Column:
    """Map a hash to a Poisson(1) count using inverse transform sampling."""
    uniform = hash_col.bitwiseAND(_HASH_RANGE - 1)
    cdf = itertools.accumulate(
        math.exp(-1) / math.factorial(n) for n in range(_MAX_POISSON_COUNT)
    )
    return sum(
        (uniform >= round(probability * _HASH_RANGE)).cast("int") for probability in cdf
    )
