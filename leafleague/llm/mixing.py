"""Mix sources to target weights by weighted sampling, using only native Spark expressions.

Each source first contributes as many full epochs as fit its target. The remainder is sampled
without replacement (Efraimidis and Spirakis, "Weighted random sampling with a reservoir", 2006):
each document gets an exponentially distributed key divided by its quality, and documents are
selected in key order for as long as that brings their cumulative size closer to the budget.

No global sort is needed. Sizes are aggregated over narrow bands of keys, and only the band in which
the budget runs out is sorted. The result is one *cutoff* key per source.

Size is measured in words; a null text has size zero, and a source with no words contributes
nothing. A null source is treated like any other. Duplicate rows all count, and are selected or
dropped together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    log2,
    nanvl,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from leafleague.llm.tables import broadcast_if_small, read_corpus
from leafleague.operators.joins import null_safe_join
from leafleague.operators.ordering import (
    GroupSum,
    RowNumber,
    RunningSum,
    with_window_measures,
)
from leafleague.sources.scratch import stage
from leafleague.sources.tables import SourceLike

MIN_QUALITY = 1e-6

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BANDS_PER_DOUBLING = 32


@dataclass(frozen=True, eq=False)
class MixConfig:
    """Configuration for a training data mix.

    `weights` maps each source to its weight; unlisted sources are excluded. A sequence is instead
    assigned round-robin to the sources sorted by name, nulls last. The total budget is `volume`
    times the corpus size, but each source is capped at `max_epochs` epochs; any excess is
    redistributed to the other sources by weight. `quality` is a positive-valued document column,
    such as a classifier score, and defaults to the text's lexical diversity.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    volume: float = 1.0
    max_epochs: int = 3
    quality: Column | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative."
            )


def compute_sampling_keys(
    docs: DataFrame, config: MixConfig, payload: Column
) -> DataFrame:
    """Return each document's `source`, `size` and sampling `key`, with `payload` as `row`.

    A null, NaN or non-positive quality is treated as `MIN_QUALITY`.
    """
    words = regexp_extract_all(coalesce("text", lit("")), lit(_WORD_PATTERN), 0)
    hash_bits = shiftrightunsigned(xxhash64(lit(config.seed), "doc_id", "text"), 12)
    features_df = docs.select(
        payload.alias("row"),
        "source",
        words.alias("words"),
        ((hash_bits + 0.5) / 2**52).alias("uniform"),
        lit(config.quality).cast("double").alias("quality"),
    )
    diversity = try_divide(
        log1p(F.size(array_distinct("words"))), log1p(F.size("words"))
    )
    quality = diversity if config.quality is None else nanvl("quality", lit(0.0))
    weight = least(greatest(quality, lit(MIN_QUALITY)), lit(1 / MIN_QUALITY))
    size = F.size("words").cast("long").alias("size")
    return features_df.select(
        "row", "source", size, (-log("uniform") / weight).alias("key")
    )


def plan_mix(keys: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `source_size`, `target`, full `epochs` and `cutoff` from staged keys."""
    banded = keys.withColumn("band", floor(log2("key") * _BANDS_PER_DOUBLING))
    bands = stage(banded.groupBy("source", "band").agg(F.sum("size").alias("size")))
    sizes = bands.groupBy("source").agg(F.sum("size").alias("source_size"))
    epochs = expr("coalesce(floor(try_divide(target, source_size)), 0)")
    targets = stage(
        _allocate_targets(_assign_weights(sizes, config.weights), config).withColumn(
            "epochs", epochs
        )
    )

    # Keys span fewer than 100 powers of two, so a source has at most a few thousand bands.
    cumulative_size = F.sum("size").over(Window.partitionBy("source").orderBy("band"))
    cutoff_bands = stage(
        null_safe_join(bands.withColumn("so_far", cumulative_size), targets, ["source"])
        .withColumn("budget", expr("target - epochs * source_size - (so_far - size)"))
        .filter("budget > 0 AND budget <= size")
        .select("source", "band", "budget")
    )
    cutoff_candidates = (
        null_safe_join(banded, broadcast_if_small(cutoff_bands), ["source", "band"])
        .groupBy("source", "budget", "key")
        .agg(F.sum("size").alias("size"))
    )
    # Include the document that exhausts the budget if at least half of it fits.
    cutoffs = (
        with_window_measures(
            cutoff_candidates, ["source"], ["key"], so_far=RunningSum(col("size"))
        )
        .filter("so_far - size < budget AND budget <= so_far")
        .selectExpr(
            "source", "key AS cutoff", "so_far - size / 2 <= budget AS cutoff_taken"
        )
    )
    return stage(null_safe_join(targets, cutoffs, ["source"], "left"))


def with_copy_counts(keys: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each document to its source's plan and add its number of `copies` in the mix."""
    is_sampled = "key < cutoff OR (key = cutoff AND cutoff_taken)"
    joined = null_safe_join(keys, broadcast_if_small(plan), ["source"])
    return joined.withColumn("copies", expr(f"epochs + IF({is_sampled}, 1, 0)"))


def mix_corpus(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the mixed corpus, with each row repeated by its copy count and its columns unchanged.

    Sampling keys are recomputed on the full rows to avoid shuffling the texts.
    """
    plan = plan_mix(stage(compute_sampling_keys(docs, config, col("doc_id"))), config)
    copies_df = with_copy_counts(compute_sampling_keys(docs, config, struct("*")), plan)
    return copies_df.selectExpr("inline(array_repeat(row, int(copies)))")


def mix_sources(
    spark: SparkSession,
    data: SourceLike,
    *,
    weights: Sequence[float] = MixConfig.weights,
    volume: float = MixConfig.volume,
    max_epochs: int = MixConfig.max_epochs,
    seed: int = MixConfig.seed,
) -> DataFrame:
    """Compute how many copies and words each document contributes to the training mix."""
    config = MixConfig(weights, volume, max_epochs, seed=seed)
    keys = stage(
        compute_sampling_keys(
            read_corpus(spark, data, "documents"), config, col("doc_id")
        )
    )
    return with_copy_counts(keys, plan_mix(keys, config)).selectExpr(
        "row AS doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def _assign_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(name), weight)
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0)).cast("double"))
    ranked = with_window_measures(
        sources, [], [asc_nulls_last("source")], place=RowNumber()
    )
    weight_array = lit([float(weight) for weight in weights])
    return ranked.withColumn("weight", weight_array[(col("place") - 1) % len(weights)])


def _allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate each source's `target` by water-filling: level times weight, capped at its ceiling.

    Sources saturate in order of their ceiling-to-weight ratio. Assuming that all sources before a
    given one are saturated yields a candidate level for the rest; the true level is the maximum.
    """
    sources = sources.withColumn("ceiling", col("source_size") * config.max_epochs)
    cumulative_df = with_window_measures(
        sources.filter("weight > 0"),
        [],
        [expr("ceiling / weight").desc(), "source"],
        open_weight=RunningSum(col("weight").cast("decimal(28,12)")),
        open_ceilings=RunningSum(col("ceiling")),
        ceilings=GroupSum(col("ceiling")),
    )
    total_budget = config.volume * (sources.agg(F.sum("source_size")).first()[0] or 0)
    remaining_budget = float(total_budget) - (col("ceilings") - col("open_ceilings"))
    level = (
        cumulative_df.agg(F.max(remaining_budget / col("open_weight"))).first()[0]
        or 0.0
    )
    target = least(col("weight") * level, col("ceiling"))
    return sources.select("source", "source_size", target.alias("target"))
