"""Detect and remove documents that contain an exact or approximate copy of a benchmark item.

Matching ignores case and punctuation; `cgk.MatchTolerance` sets how many word edits are allowed.
The item index is shipped to the executors, so the search needs no shuffle. A benchmark that is too
large for one index is searched block by block.

Null and empty texts contain no items, and null and empty items match nothing. Rows are evaluated
independently, so duplicate rows get the same result. Items are deduplicated on id and text.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    collect_set,
    explode,
    floor,
    octet_length,
    sha2,
    sort_array,
    struct,
    unhex,
)

from leafleague.llm.batches import map_texts, sanitize_text
from leafleague.llm.cgk import ItemIndex, MatchTolerance
from leafleague.llm.tables import read_corpus, read_texts
from leafleague.operators.ordering import RunningSum, with_window_measures
from leafleague.sources.scratch import stage
from leafleague.sources.tables import SourceLike

INDEX_TEXT_BYTES = 4 * 2**20

_LEAKS_TYPE = "array<struct<edits: bigint, item_id: bigint>>"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    index_text_bytes: int = INDEX_TEXT_BYTES,
) -> DataFrame:
    """Add or replace `leaks`: the `edits` and `item_id` of each item in `text`, closest first.

    Each index holds up to `index_text_bytes` of item text, plus at most one extra item. Only the
    first index is embedded in the returned plan. Each additional index takes a separate pass over
    the documents, and its matches are joined back in.
    """
    match_cols = (
        _match_items(items, tolerance)
        for items in _iter_item_blocks(benchmark, index_text_bytes)
    )
    no_leaks = array().cast(_LEAKS_TYPE)
    first_matches = next(match_cols, no_leaks)
    digest = unhex(sha2("text", 256)).alias("digest")
    match_dfs = [
        stage(docs.select(digest, explode(col).alias("leak"))) for col in match_cols
    ]
    if not match_dfs:
        return docs.withColumn("leaks", sort_array(array_distinct(first_matches)))

    by_digest = functools.reduce(DataFrame.union, match_dfs).groupBy("digest")
    extra_leaks = stage(by_digest.agg(collect_set("leak").alias("further")))
    rows = docs.withColumn("leaks", first_matches).select(
        digest, struct("*").alias("row")
    )
    leaks = sort_array(array_union("row.leaks", coalesce("further", no_leaks)))
    merged_row = F.col("row").withField("leaks", leaks)
    return (
        rows.join(extra_leaks, "digest", "left")
        .select(merged_row.alias("row"))
        .select("row.*")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return the rows that match no benchmark item, with their columns unchanged."""
    leaks_df = find_leaks(
        docs.select("text", struct("*").alias("row")), benchmark, tolerance
    )
    return leaks_df.filter(F.size("leaks") == 0).select("row.*")


def find_contamination(
    spark: SparkSession,
    data: SourceLike,
    *,
    edit_share: float = MatchTolerance.edit_share,
    recall: float = MatchTolerance.recall,
) -> DataFrame:
    """Return each document's contamination flag, number of matched items and closest match."""
    benchmark = read_corpus(spark, data, "benchmark")
    leaks_df = find_leaks(
        read_texts(spark, data), benchmark, MatchTolerance(edit_share, recall=recall)
    )
    return leaks_df.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "get(leaks, 0).item_id AS closest_item",
        "get(leaks, 0).edits AS word_edits",
    )


def _iter_item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    size = octet_length("text")
    cumulative_df = with_window_measures(
        items.filter(size > 0), [], ["item_id", "text"], so_far=RunningSum(size)
    )
    blocks = stage(
        cumulative_df.withColumn("block", floor((F.col("so_far") - size) / block_bytes))
    )
    for (block,) in sorted(blocks.select("block").distinct().collect()):
        yield blocks.filter(F.col("block") == block).toArrow().sort_by("so_far")


def _match_items(items: pa.Table, tolerance: MatchTolerance) -> Column:
    item_ids = items["item_id"].to_pylist()
    index = ItemIndex(items["text"].combine_chunks().cast(pa.string()), tolerance)

    def search(texts: pa.StringArray) -> pa.ListArray:
        leaks = [[] for _ in range(len(texts))]
        for match in index.search(texts):
            leaks[match.text].append((match.edits, item_ids[match.item]))
        return pa.array(
            leaks, pa.list_(pa.struct({"edits": pa.int64(), "item_id": pa.int64()}))
        )

    return map_texts(lambda: search, _LEAKS_TYPE)
