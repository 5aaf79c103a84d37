"""Exact token counting that skips BPE merges for pre-tokens known to encode to a single token.

Vocabulary membership does not guarantee this, because the merge rules may split a string
differently. Each entry is therefore encoded once up front, and only those that produce a single
token take the fast path.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leafleague.llm.batches import TextKernel, map_texts, prefix_sums
from leafleague.llm.tables import read_texts, with_struct_fields
from leafleague.llm.vocabularies import (
    TOKENIZER_SLICE_BYTES,
    MemoizedFunction,
    TokenizerFile,
)
from leafleague.sources.schemas import to_ddl
from leafleague.sources.tables import SourceLike

COUNT_COLUMNS = dict.fromkeys(["n_bytes", "n_tokens", "n_whole_tokens"], "bigint")


def find_whole_tokens(tokenizer_file: TokenizerFile) -> list[str]:
    """Return the vocabulary strings that encode to exactly one token in isolation."""
    tokenizer = tokenizer_file.open()
    vocab_strings = sorted(set(tokenizer.strings()))
    encoded = zip(vocab_strings, tokenizer.encode(vocab_strings), strict=True)
    return [text for text, ids in encoded if len(ids) == 1]


def with_token_counts(docs_df: DataFrame, tokenizer: str) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `n_whole_tokens` (tokens that needed no merge) for each `text`.

    Counts match the tokenizer's own library, excluding BOS and EOS tokens. Null text is treated as
    empty. Each row is counted independently; existing columns with the same names are replaced.
    """
    tokenizer_file = TokenizerFile.read(tokenizer)
    whole_tokens = pa.array(find_whole_tokens(tokenizer_file), pa.string())
    counts = map_texts(
        lambda: _make_count_kernel(tokenizer_file, whole_tokens),
        to_ddl(COUNT_COLUMNS),
        TOKENIZER_SLICE_BYTES,
    )
    return with_struct_fields(docs_df, counts, COUNT_COLUMNS)


def count_tokens(
    spark: SparkSession,
    data: SourceLike,
    *,
    tokenizer: str = "piece_bpe_32k.model",
    limit: int = 4096,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length."""
    return with_token_counts(read_texts(spark, data), tokenizer).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
        "n_whole_tokens",
    )


def _make_count_kernel(
    tokenizer_file: TokenizerFile, whole_tokens: pa.StringArray
) -> TextKernel:
    tokenizer = tokenizer_file.open()
    count_bpe_tokens = MemoizedFunction(
        lambda strings: list(map(len, tokenizer.encode(strings))), pa.int32()
    )

    def count_batch(texts: pa.StringArray) -> pa.StructArray:
        pre_tokens = tokenizer.split(texts)
        is_whole = np.asarray(pc.is_in(pre_tokens.values, whole_tokens))
        token_counts = np.ones(len(is_whole), np.int32)
        token_counts[~is_whole] = count_bpe_tokens(pre_tokens.values.filter(~is_whole))
        offsets = pre_tokens.offsets.to_numpy()
        totals = [
            np.diff(prefix_sums(values)[offsets]) for values in (token_counts, is_whole)
        ]
        byte_counts = pc.binary_length(texts).cast(pa.int64())
        return pa.StructArray.from_arrays([byte_counts, *totals], list(COUNT_COLUMNS))

    return count_batch
