"""Connected components of 64-bit fingerprints by Hamming distance, without materializing pairs.

Fingerprints are bucketed by their Golay keys. Each task verifies the distances within its buckets
and emits only a spanning forest, with at most one edge per fingerprint.

With billions of fingerprints, random collisions alone put thousands in every bucket. One task
processes such a bucket whole, applying the pigeonhole principle again to limit the comparisons.

A bucket much larger than that is *skewed*, and is salted into blocks. The skew comes from
near-duplicates, so linking within each block already connects almost all of them. Any missing edge
must have an endpoint outside the bucket's largest component, so a second pass replicates only those
*outliers* to every block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, coalesce, count, expr

from leafleague.llm.golay import CHANCE_SHARE, MAX_DISTANCE, GolayHasher
from leafleague.llm.tables import broadcast_if_small
from leafleague.operators.graph import connected_components
from leafleague.sources.scratch import stage

BLOCK_SIZE = 2048

_EXPECTED_BUCKETS_PER_BLOCK = 4
_SAMPLES_PER_BLOCK = 32
_NEIGHBOUR_WINDOW = 64
_ROWS_PER_FOREST = 2**18


def hamming_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Map each distinct `fingerprint` that has a neighbour to its `component` representative.

    The target block size is `block_size`, or a multiple of the expected bucket size if that is
    larger. It only affects performance; the components are exact for any value.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"Golay keys find fingerprints up to {MAX_DISTANCE} bits apart."
        )
    expected_bucket_size = int(CHANCE_SHARE * fingerprints.count())
    block_size = max(block_size, _EXPECTED_BUCKETS_PER_BLOCK * expected_bucket_size)
    members = _with_bucket_keys(fingerprints)
    skewed_buckets = _find_skewed_buckets(fingerprints, block_size)
    if skewed_buckets.isEmpty():
        return _label_components(_build_spanning_forest(members, "key", max_distance))

    skewed_buckets = broadcast_if_small(skewed_buckets)
    members = members.join(skewed_buckets, "key", "left").withColumn(
        "block", expr("pmod(xxhash64(key, fingerprint), blocks)")
    )
    edges = stage(_build_spanning_forest(members, "xxhash64(key, block)", max_distance))
    outlier_groups = _meet_strays(
        members.filter("blocks > 1"), _label_components(edges), block_size
    )
    return _label_components(
        edges.union(
            _build_spanning_forest(
                outlier_groups, "xxhash64(key, block, party)", max_distance
            )
        )
    )


def _with_bucket_keys(fingerprints: DataFrame) -> DataFrame:
    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = GolayHasher()
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            keys, row_indices = hasher.keys(values)
            yield pa.record_batch({"key": keys, "fingerprint": values[row_indices]})

    return fingerprints.select("fingerprint").mapInArrow(
        add_keys, "key long, fingerprint long"
    )


def _find_skewed_buckets(fingerprints: DataFrame, block_size: int) -> DataFrame:
    """Return the keys that need multiple `blocks`, estimated from a deterministic sample."""
    stride = max(block_size // _SAMPLES_PER_BLOCK, 1)
    sample_df = _with_bucket_keys(
        fingerprints.filter(f"pmod(xxhash64(fingerprint), {stride}) = 0")
    )
    num_blocks = ceil(count("*") * stride / block_size).alias("blocks")
    return stage(sample_df.groupBy("key").agg(num_blocks).filter("blocks > 1"))


def _meet_strays(
    members: DataFrame, components: DataFrame, block_size: int
) -> DataFrame:
    """Replicate rows to pair each `block` of a bucket with each shard (`party`) of its outliers."""
    members = stage(
        members.join(components, "fingerprint", "left").withColumn(
            "component", coalesce("component", "fingerprint")
        )
    )
    num_shards = expr(f"ceil((sum(count) - max(count)) / {block_size}) AS parties")
    unresolved_buckets = stage(
        members.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(expr("max((count, component)).component AS main"), num_shards)
        .filter("parties > 0")
    )
    members = members.join(broadcast_if_small(unresolved_buckets), "key")
    replicated_members = members.selectExpr(
        "key", "fingerprint", "block", "explode(sequence(0L, parties - 1)) AS party"
    )
    replicated_outliers = members.filter("component != main").selectExpr(
        "key",
        "fingerprint",
        "explode(sequence(0L, blocks - 1)) AS block",
        "pmod(xxhash64(fingerprint, key), parties) AS party",
    )
    return replicated_members.union(replicated_outliers)


def _label_components(edges: DataFrame) -> DataFrame:
    return stage(connected_components(edges).withColumnRenamed("node", "fingerprint"))


def _build_spanning_forest(
    members: DataFrame, group_expr: str, max_distance: int
) -> DataFrame:
    """Return edges (`a`, `b`) that connect each group's fingerprints within `max_distance`."""

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups, fingerprints in _iter_complete_groups(batches):
            yield _link_groups(groups, fingerprints, max_distance)

    partitioned = members.selectExpr(
        f"{group_expr} AS bucket", "fingerprint"
    ).repartition("bucket")
    return partitioned.sortWithinPartitions("bucket").mapInArrow(
        build_edges, "a long, b long"
    )


def _iter_complete_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the sorted group and fingerprint arrays in chunks that never split a group."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        if buffer.shape[1] >= _ROWS_PER_FOREST:
            chunk, buffer = np.hsplit(
                buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
            )
            yield chunk
    yield buffer


def _link_groups(
    groups: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Build a spanning forest of the near-duplicates within each of the sorted groups.

    A sliding-window comparison fully covers small groups and connects most near-duplicates in large
    ones. For large groups, the bits are then split into `max_distance + 1` interleaved masks.
    Near-duplicates must be equal under at least one mask, so only such pairs are compared, and only
    if they are not already connected.
    """
    unique_fingerprints, nodes = np.unique(fingerprints, return_inverse=True)
    forest = _UnionFind(unique_fingerprints, max_distance)
    starts, ends = (np.searchsorted(groups, groups, side) for side in ("left", "right"))
    next_rows = np.arange(len(groups)) + 1
    forest.join_near(nodes, next_rows, np.minimum(next_rows + _NEIGHBOUR_WINDOW, ends))

    is_large = ends - starts > _NEIGHBOUR_WINDOW
    groups, nodes = groups[is_large], nodes[is_large]
    for first_bit in range(max_distance + 1):
        mask = np.bitwise_or.reduce(1 << np.arange(first_bit, 64, max_distance + 1))
        keys = np.stack(
            [forest.roots[nodes], unique_fingerprints[nodes] & mask, groups]
        )
        order = np.lexsort(keys)
        forest.join_near(
            nodes[order], _run_ends(keys[:, order]), _run_ends(keys[1:, order])
        )
    return forest.links()


def _run_ends(keys: np.ndarray) -> np.ndarray:
    """Return, for each column, the exclusive end index of its run of equal columns."""
    ends = np.append(np.flatnonzero(np.diff(keys).any(axis=0)) + 1, keys.shape[1])
    return np.repeat(ends, np.diff(ends, prepend=0))


class _UnionFind:
    """Vectorized union-find over fingerprints, with full path compression."""

    def __init__(self, fingerprints: np.ndarray, max_distance: int) -> None:
        self.roots = np.arange(len(fingerprints))
        self._fingerprints = fingerprints
        self._max_distance = max_distance

    def join_near(
        self, nodes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> None:
        """Union each `nodes[i]` with its near-duplicates in `nodes[starts[i]:ends[i]]`."""
        bits = self._fingerprints[nodes].view(np.uint64)
        rows = np.arange(len(nodes))
        num_candidates = ends - starts
        for offset in range(num_candidates.max(initial=0)):
            rows = rows[num_candidates[rows] > offset]
            candidates = starts[rows] + offset
            is_near = (
                np.bitwise_count(bits[rows] ^ bits[candidates]) <= self._max_distance
            )
            self._unite(nodes[rows[is_near]], nodes[candidates[is_near]])

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root fingerprint `a` to its root `b`."""
        root_fingerprints = self._fingerprints[self.roots]
        is_child = self._fingerprints != root_fingerprints
        return pa.record_batch(
            {"a": self._fingerprints[is_child], "b": root_fingerprints[is_child]}
        )

    def _unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents
