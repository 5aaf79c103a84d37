"""Iterative algorithms for large graphs: message passing and connected components."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    monotonically_increasing_id,
)

from leafleague.session import get_shuffle_partitions
from leafleague.sources.scratch import stage

MAX_BROADCAST_NODES = 2_000_000
LINKS_PER_SHARD = 500_000
MIN_LINKS_PER_PARTITION = 40_000


def assign_node_ids(
    edges: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per distinct key with a unique `node` ID, its `degree` and any aggregates."""
    nodes = edges.groupBy(*keys).agg(count("*").alias("degree"), *aggregates)
    return stage(nodes.withColumn("node", monotonically_increasing_id()))


class Links:
    """Weighted edges, partitioned once so that later iterations do not shuffle them.

    `edges` has the columns `source`, `target` and `weight`; `sources` has each source's `node` and
    `degree`. With few sources, edges are partitioned by target and source values are broadcast.
    Otherwise edges are partitioned by source. In both cases a node's edges are salted into shards
    if there can be more than `LINKS_PER_SHARD` of them.
    """

    def __init__(self, edges: DataFrame, sources: DataFrame) -> None:
        self.source_count, edge_count = sources.selectExpr(
            "count(*)", "sum(degree)"
        ).first()
        edges = edges.select("source", "target", "weight")
        self._busy = None
        if self.source_count <= MAX_BROADCAST_NODES:
            # Cached partitions are not coalesced, and each one adds overhead to every iteration.
            max_partitions = 1 + (edge_count or 0) // MIN_LINKS_PER_PARTITION
            num_partitions = min(
                max_partitions, get_shuffle_partitions(edges.sparkSession)
            )
            num_shards = math.ceil(self.source_count / LINKS_PER_SHARD)
            salt = (
                [expr(f"pmod(xxhash64(source), {num_shards})")]
                if num_shards > 1
                else []
            )
            self._links = edges.repartition(num_partitions, "target", *salt)
            return
        num_shards = ceil(col("degree") / LINKS_PER_SHARD).alias("shards")
        self._busy = stage(
            sources.select(expr("node AS source"), num_shards).filter("shards > 1")
        )
        self._links = (
            edges.join(self._busy, "source", "left")
            .selectExpr(
                *edges.columns, "pmod(xxhash64(target), coalesce(shards, 1)) AS shard"
            )
            .repartition("source", "shard")
            .sortWithinPartitions("source", "shard")
        )

    def __enter__(self) -> Self:
        # Spark uses a cached DataFrame's partitioning only after it has been materialized.
        self._links.persist().count()
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._links.unpersist()

    def spread(self, values: DataFrame) -> DataFrame:
        """Propagate each `node`'s `value`, returning the weighted sum per target as `received`."""
        messages = values.selectExpr("node AS source", "value")
        if self._busy is None:
            joined = self._links.join(broadcast(messages), "source")
        else:
            salted_messages = messages.join(self._busy, "source", "left").selectExpr(
                "source",
                "value",
                "explode(sequence(0L, coalesce(shards, 1) - 1)) AS shard",
            )
            joined = self._links.join(salted_messages, ["source", "shard"])
        return joined.groupBy(expr("target AS node")).agg(
            expr("sum(weight * value) AS received")
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the (`a`, `b`) edges with a representative node of its `component`.

    Each iteration contracts every node into the lowest-hash node among itself and its neighbours.
    The hash changes per iteration, so the graph shrinks by a constant factor whatever its topology
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings = []
    for step in itertools.count():
        edges = stage(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if mappings and edges.isEmpty():
            break
        min_node = f"least((xxhash64({step}, a) AS h, a AS id), (xxhash64({step}, b) AS h, b AS id))"
        mapping = stage(
            edges.selectExpr("explode(array(a, b)) AS node", f"{min_node} AS winner")
            .groupBy("node")
            .agg(expr("min(winner).id AS component"))
        )
        mappings.append(mapping)
        for endpoint, other in ("ab", "ba"):
            renamed = mapping.withColumnRenamed("node", endpoint)
            edges = edges.join(renamed, endpoint).selectExpr(
                f"component AS {endpoint}", other
            )

    labels = mappings.pop()
    for depth, mapping in enumerate(reversed(mappings), start=1):
        next_labels = labels.selectExpr("node AS component", "component AS later")
        labels = mapping.join(next_labels, "component", "left").selectExpr(
            "node", "coalesce(later, component) AS component"
        )
        if depth % 8 == 0:
            labels = stage(labels)
    return labels
