"""Test token counts and token files against the tokenizer libraries run on the full text."""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from leafleague.llm import count_tokens, export_token_ids, vocabularies
from leafleague.llm.token_counts import find_whole_tokens, with_token_counts
from leafleague.llm.token_files import (
    TokenShard,
    read_document_index,
    write_token_files,
)
from leafleague.llm.vocabularies import MemoizedFunction, TokenizerFile, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_texts,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted

BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
FRAGMENTS = [
    *" \n\t\r'.,|<>a1Zé▁\u00a0\u2003\u3000\x85\x1c日я",
    "  ",
    "s",
    "ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    byte_tokenizer = tokenizers.Tokenizer.from_file(str(tokenizer_path(BYTES)))
    return {
        BYTES: lambda text: byte_tokenizer.encode(text, add_special_tokens=False).ids,
        PIECES: sentencepiece.SentencePieceProcessor(
            model_file=str(tokenizer_path(PIECES))
        ).encode,
    }


def file_order(row):
    doc_id, text = row
    text_hash = int.from_bytes(xxhash.xxh64_digest(text.encode(), 42), signed=True)
    return doc_id is not None, doc_id, text_hash


def expected_index(rows, encode):
    start = 0
    for doc_id, text in sorted(rows, key=file_order):
        ids = np.array([*encode(text), 2], "<u4")
        yield doc_id, start, len(ids), zlib.crc32(ids)
        start += len(ids)


@pytest.mark.parametrize("name", [BYTES, PIECES])
def test_pre_token_encoding_matches_full_text_encoding(library, name):
    tokenizer = TokenizerFile.read(name).open()

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text()
        )
    )
    def check(texts):
        splits = tokenizer.split(pa.array(["skipped", *texts])[1:]).to_pylist()
        assert [sum(tokenizer.encode(pre_tokens), []) for pre_tokens in splits] == [
            *map(library[name], texts)
        ]

    check()


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerFile.read("word_bpe_49k.json").open()


def test_memoization_computes_each_string_once_and_is_correct_after_eviction(
    monkeypatch,
):
    cache_misses = []
    memoized = MemoizedFunction(
        lambda texts: cache_misses.extend(texts) or [len(text) for text in texts],
        pa.int32(),
    )
    assert memoized(pa.array(["a", "bb", "a"])).to_pylist() == [1, 2, 1]
    assert memoized(pa.array(["ccc", "bb", "dddd"])).to_pylist() == [3, 2, 4]
    assert cache_misses == ["a", "bb", "ccc", "dddd"]
    monkeypatch.setattr(vocabularies, "MEMO_BYTES", 15)
    assert memoized(pa.array(["dddd", "a"])).to_pylist() == [4, 1]
    assert cache_misses[4:] == ["dddd"]


def test_find_whole_tokens_excludes_multi_token_strings(library):
    tokenizer_file = TokenizerFile.read(BYTES)
    whole_tokens = set(find_whole_tokens(tokenizer_file))
    excluded = set(tokenizer_file.open().strings()) - whole_tokens
    assert " the" in whole_tokens
    assert excluded and all(len(library[BYTES](text)) > 1 for text in excluded)


def test_token_counts_match_reference_tokenizer(spark, any_corpus, library):
    counts_df = count_tokens(spark, any_corpus)
    assert counts_df.schema.simpleString().startswith(
        "struct<doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean"
    )
    assert collect_sorted(counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit") == [
        (
            doc_id,
            len(text.encode()),
            n_tokens := len(library[PIECES](text)),
            n_tokens > 4096,
        )
        for doc_id, text in sorted(read_texts(any_corpus).items())
    ]


def test_byte_level_token_counts_preserve_other_columns(spark, library):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_TEXTS)).selectExpr(
        "*", "-1 AS n_tokens"
    )
    counts_df = with_token_counts(docs_df.union(docs_df), BYTES)
    assert counts_df.columns == [
        *docs_df.columns[:-1],
        "n_bytes",
        "n_tokens",
        "n_whole_tokens",
    ]
    expected_counts = [
        (n, len(library[BYTES](text or ""))) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert collect_sorted(counts_df, "doc_id", "n_tokens") == sorted(
        2 * expected_counts
    )


def test_common_words_use_whole_token_fast_path(spark):
    counts_df = with_token_counts(
        documents(spark, ["the cat sat on kalomirentus"]), PIECES
    )
    assert counts_df.first().n_whole_tokens == 4


def test_exported_token_ids_match_reference_tokenizer(
    spark, any_corpus, output, library
):
    index_df = export_token_ids(spark, any_corpus, output=output)
    assert index_df.dtypes == [
        (c, "bigint") for c in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    rows = sorted(read_texts(any_corpus).items())
    assert collect_sorted(index_df) == list(expected_index(rows, library[BYTES]))


@pytest.mark.parametrize("sequence_length", [1, 7])
def test_shards_keep_duplicate_and_null_doc_ids_in_order(
    spark, as_if_large, library, sequence_length
):
    rows = [
        (None, "no id"),
        *[(1, "a # b")] * 3,
        (1, "b"),
        *((n, prose(n)) for n in range(2, 40)),
    ]
    docs_df = with_clashing_columns(
        create_df(spark, rows[::-1], "doc_id bigint, text string")
    )
    output_dir = write_token_files(
        docs_df, sequence_length=sequence_length, shard_text_bytes=1000
    )
    assert spark.read.parquet(f"{output_dir}/manifest").count() > 3
    index = read_document_index(spark, output_dir).orderBy("start").collect()
    assert index == list(expected_index(rows, library[BYTES]))


@pytest.mark.parametrize("distinct_texts", [1, 400])
def test_skewed_doc_id_is_split_across_shards(spark, library, distinct_texts):
    rows = [(5, prose(20, n % distinct_texts)) for n in range(400)]
    docs_df = create_df(spark, rows, "doc_id bigint, text string").repartition(8)
    output_dir = write_token_files(docs_df, shard_text_bytes=8000)
    assert max(
        collect_sorted(spark.read.parquet(f"{output_dir}/manifest"), "n_docs")
    ) < (150,)
    index = read_document_index(spark, output_dir).orderBy("start").collect()
    assert index == list(expected_index(rows, library[BYTES]))


def test_sequence_access_is_zero_copy(spark, output, library):
    text = prose(250_000)
    write_token_files(documents(spark, [text]), output, sequence_length=1000)
    ids = [*library[BYTES](text), 2]
    shard = TokenShard(f"{output}/shard-000000.arrow")
    assert len(shard) == -(-len(ids) // 1000) > 600

    allocated_bytes = pa.total_allocated_bytes()
    (middle, full_mask), (last, last_mask) = shard[600], shard[-1]
    assert pa.total_allocated_bytes() == allocated_bytes
    assert middle.tolist() == ids[600_000:601_000] and full_mask.true_count == 1000
    assert (
        len(last) == 1000
        and last[np.asarray(last_mask)].tolist() == ids[-(len(ids) % 1000) :]
    )


def test_preserves_ids_above_uint16_and_rejects_existing_output(spark, output):
    write_token_files(documents(spark, [""]), output, end_id=70_000)
    assert TokenShard(f"{output}/shard-000000.arrow")[0][0][0] == 70_000
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["again"]), output)


def test_ignores_partial_file_from_failed_task(spark, output):
    write_token_files(documents(spark, ["one", "two"]), output)
    Path(output, ".shard-000000.arrow.unfinished").write_bytes(b"ARROW1")
    assert read_document_index(spark, output).count() == 2
