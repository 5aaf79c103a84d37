"""Near-duplicate detection with SimHash (Charikar, "Similarity estimation techniques", 2002).

Text is ASCII-lowercased and split on ASCII whitespace. Every shingle of `shingle_words` consecutive
words is hashed, including repeats; a shorter text is a single shingle. A fingerprint bit is set if
it is set in more than half of the hashes. Documents are linked if the Hamming distance between
their fingerprints is at most `max_distance`, and each connected component is a duplicate group.

Null, empty and blank texts have a fingerprint of zero and are linked like any other. Exact
duplicates share a fingerprint, which is compared only once regardless of the number of copies.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lower, lpad, min_by, struct, to_json, xxhash64

from leafleague.llm.batches import map_texts
from leafleague.llm.golay import MAX_DISTANCE
from leafleague.llm.hamming import hamming_components
from leafleague.llm.tables import broadcast_if_small, read_texts
from leafleague.operators.joins import null_safe_join
from leafleague.sources.scratch import stage
from leafleague.sources.tables import SourceLike

SHINGLE_WORDS = 4
HASH_SEED = 42

# Matches a chunk that ends on a word boundary and is small enough for per-bit counts to fit in uint16.
_STRETCH = re.compile(rb"(?s).{1,65536}\S*")
_ROW_KEY = ["doc_id", "text_hash"]


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of each row's `text` as a signed 64-bit integer."""

    def hash_texts(texts: pa.StringArray) -> pa.Array:
        fingerprints = [
            _simhash(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(fingerprints, pa.int64())

    return map_texts(lambda: hash_texts, "bigint")


def near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum id in its group).

    Null ids sort last, so `component_id` is null only if every id in the group is null.
    """
    hashed_df = _fingerprints(docs_df, shingle_words)
    return hashed_df.join(
        _find_duplicate_groups(hashed_df, max_distance), "fingerprint", "left"
    ).selectExpr(
        "doc_id", "fingerprint", "coalesce(first.doc_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum `doc_id` in each group, with its columns unchanged.

    Exactly one row per group is kept, even if that row is duplicated or ids are non-unique or null.
    """
    hashed_df = _fingerprints(docs_df, shingle_words)
    grouped_df = hashed_df.join(
        _find_duplicate_groups(hashed_df, max_distance), "fingerprint"
    )
    is_first = expr(
        "doc_id <=> first.doc_id AND text_hash = first.text_hash AS is_first"
    )
    duplicate_keys_df = stage(
        grouped_df.groupBy(*_ROW_KEY, is_first)
        .count()
        .filter("count > 1 OR NOT is_first")
    )

    keyed_df = docs_df.select("doc_id", _text_hash(), struct("*").alias("row"))
    result_df = null_safe_join(
        keyed_df, broadcast_if_small(duplicate_keys_df), _ROW_KEY, "left_anti"
    )
    tied_keys_df = duplicate_keys_df.filter("is_first")
    if not tied_keys_df.isEmpty():
        tied_rows_df = null_safe_join(
            keyed_df, broadcast_if_small(tied_keys_df), _ROW_KEY, "left_semi"
        )
        deduped_df = tied_rows_df.groupBy(*_ROW_KEY).agg(
            min_by("row", to_json("row")).alias("row")
        )
        result_df = result_df.unionByName(deduped_df)
    return result_df.select("row.*")


def find_near_duplicates(
    spark: SparkSession,
    data: SourceLike,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(
        read_texts(spark, data), shingle_words, max_distance
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def _fingerprints(docs_df: DataFrame, shingle_words: int) -> DataFrame:
    hashed_df = docs_df.select(
        "doc_id", _text_hash(), fingerprint(shingle_words).alias("fingerprint")
    )
    return stage(hashed_df)


def _text_hash() -> Column:
    """Return a hash of `text` that distinguishes rows with the same `doc_id`."""
    return xxhash64("text").alias("text_hash")


def _find_duplicate_groups(hashed_df: DataFrame, max_distance: int) -> DataFrame:
    """Map each `fingerprint` in a multi-row group to the key of that group's `first` row."""
    distinct_df = stage(
        hashed_df.groupBy("fingerprint").agg(
            expr("min((doc_id IS NULL AS unnamed, doc_id, text_hash)) AS first"),
            expr("count(*) AS copies"),
        )
    )
    members_df = stage(
        distinct_df.join(
            hamming_components(distinct_df, max_distance), "fingerprint", "left"
        )
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )
    first_keys_df = stage(
        members_df.groupBy("component").agg(F.min("first").alias("first"))
    )
    grouped_df = members_df.drop("first").join(
        broadcast_if_small(first_keys_df), "component"
    )
    return broadcast_if_small(stage(grouped_df.drop("component")))


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    seeds = itertools.repeat(HASH_SEED)
    for shingles in _iter_shingle_chunks(text, shingle_words):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, seeds), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _iter_shingle_chunks(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield shingles in chunks to avoid materializing the full word list of a long text."""
    words, is_short = [], True
    for chunk in _STRETCH.finditer(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + chunk[0].lower().split()
        )
        is_short &= len(words) < shingle_words
        yield map(
            b" ".join,
            zip(*(words[offset:] for offset in range(shingle_words)), strict=False),
        )
    if is_short and words:
        yield [b" ".join(words)]
