"""Join helpers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit

from leafleague.sources.scratch import has_small_input, stage

MAX_BROADCAST_IDS = 2**20


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def split_by_ids(
    rows: DataFrame,
    ids: DataFrame,
    keep: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into (unmatched, matched) by membership in `ids`. Null keys never match.

    `ids` is a single column of distinct integers. If it is too large to broadcast, a bounded-size
    Bloom filter is broadcast instead, and only the rows that pass it are shuffled and joined.
    `keep` is applied to the joined rows, so that a caller that reuses them can stage them.
    """
    (key,) = ids.columns
    broadcast_disabled = (
        rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")[0] == "-"
    )
    if not (broadcast_disabled or has_small_input(rows)):
        if ids.count() > MAX_BROADCAST_IDS:
            return _split_with_bloom_filter(rows, ids, key, keep)
        ids = broadcast(ids)
    return rows.join(ids, key, "left_anti"), keep(rows.join(ids, key, "left_semi"))


def _split_with_bloom_filter(
    rows: DataFrame, ids: DataFrame, key: str, keep: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split rows using a blocked Bloom filter in which each ID sets three bits of one word.

    A row cannot match if any of its bits is unset.
    """
    key_hash = f"xxhash64(bigint({key}))"
    word_index = expr(f"pmod({key_hash}, {MAX_BROADCAST_IDS})")
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_filter = stage(
        ids.groupBy(word_index.alias("_word")).agg(bit_or(expr(mask)).alias("_bits"))
    )
    probed = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = expr(f"(_bits & ({mask})) <=> ({mask})")
    columns = [key, *rows.drop(key).columns]
    unmatched, candidates = (
        probed.filter(cond).select(*columns) for cond in (~may_match, may_match)
    )
    # Spark would push a semi or anti join below the Bloom filter, and so shuffle every row.
    joined = keep(candidates.join(ids.withColumn("_matched", lit(True)), key, "left"))
    return (
        unmatched.union(joined.filter("_matched IS NULL").select(*columns)),
        joined.filter("_matched").select(*columns),
    )
