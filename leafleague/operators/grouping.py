"""Aggregation by high-cardinality keys, where there are nearly as many groups as rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from leafleague.sources.scratch import has_small_input

ROWS_PER_TASK = 250_000

_NUM_BUCKETS = 2**16


def aggregate_high_cardinality(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Group by `keys` and compute the aggregates. Null is treated as a regular key value.

    A plain `groupBy` partially aggregates each input partition. With high-cardinality keys this
    reduces nothing, but buffers the whole partition in memory and spills it. Large input is
    therefore counted and repartitioned, unaggregated, across as many tasks as it needs. Only skewed
    hash buckets that would overload a task, such as a hot key's, are aggregated before the shuffle.
    """
    keyed = rows.withColumn("_keys", struct(*keys))
    key_hash = xxhash64("_keys")

    def aggregate(df: DataFrame) -> DataFrame:
        # Spilled groups are sorted, which is faster when the first key distinguishes them.
        return (
            df.groupBy(key_hash, "_keys")
            .agg(*(expr.alias(name) for name, expr in aggregates.items()))
            .select("_keys.*", *aggregates)
        )

    if has_small_input(rows):
        return aggregate(keyed)

    bucket = pmod(key_hash, lit(_NUM_BUCKETS))
    bucket_sizes = keyed.groupBy(bucket.alias("bucket")).count()
    bucket_if_skewed = when(col("count") > ROWS_PER_TASK, col("bucket"))
    num_rows, skewed_buckets = bucket_sizes.agg(
        zeroifnull(F.sum("count")), collect_list(bucket_if_skewed)
    ).first()
    num_tasks = max(
        math.ceil(num_rows / ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    is_skewed = bucket.isin(skewed_buckets) if skewed_buckets else lit(False)
    non_skewed = aggregate(keyed.filter(~is_skewed).repartition(num_tasks, "_keys"))
    return non_skewed.union(aggregate(keyed.filter(is_skewed)))
