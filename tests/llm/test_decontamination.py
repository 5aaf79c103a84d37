"""Tests for benchmark decontamination, checked against a reference edit distance over full texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leafleague.llm import find_contamination
from leafleague.llm.cgk import ItemIndex, MatchTolerance, substring_edit_distance
from leafleague.llm.decontamination import drop_contaminated, find_leaks
from leafleague.llm.pair_screen import PairPrefilter
from tests.llm.corpus import documents, prose, read_texts, with_clashing_columns
from tests.support import create_df, collect_sorted

WORDS = st.sampled_from([i * 0x9E3779B1 % 2**32 for i in range(1, 9)])


def reference_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, start=1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(words, num_edits, rng):
    """Return a copy of the words, deliberately corrupted with random synthetic edits."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        new_word = prose(1, rng.random())
        words[pos : pos + 1] = rng.choice([[], [new_word], [new_word, words[pos]]])
    return words


def items(spark, *texts):
    return create_df(
        spark, list(enumerate(texts, start=10)), "item_id bigint, text string"
    )


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 4))
)
def test_bit_parallel_edit_distance(item, text):
    assert substring_edit_distance(item, text) == reference_edit_distance(item, text)


@settings(deadline=None)
@given(
    st.lists(st.lists(WORDS, min_size=1, max_size=40), min_size=1, max_size=3),
    st.data(),
)
def test_prefilter_retains_start_of_every_match(sequences, data):
    max_edits = MatchTolerance().edits
    prefix = data.draw(st.lists(WORDS))
    edited = list(sequences[-1])
    for _ in range(max_edits(len(edited))):
        pos = data.draw(st.integers(0, len(edited) - 1))
        new_word = data.draw(WORDS)
        edited[pos : pos + 1] = data.draw(
            st.sampled_from([[], [new_word], [new_word, edited[pos]]])
        )
    text = np.array(prefix + edited, np.uint32)

    prefilter = PairPrefilter(
        [np.array(s, np.uint32) for s in sequences], range(len(sequences)), max_edits
    )

    other_matches = [(0, item) for item in range(len(sequences) - 1)]
    assert len(prefix) in prefilter.sightings(
        text, np.array([0, len(text)])
    ).open_starts(other_matches)


def test_high_recall_at_edit_limit_without_false_positives():
    rng = random.Random(0)
    benchmark = [
        prose(length, seed=length).split() for length in [*range(8, 70), 130, 200]
    ]
    texts, expected = [], set()
    for i in range(1280):
        item = benchmark[i % len(benchmark)]
        edited = apply_random_edits(item, len(item) // (2 if i % 5 == 0 else 4), rng)
        texts.append([*prose(i % 7, -i - 500).split(), *edited, *"the end".split()])
        if reference_edit_distance(item, texts[-1]) <= len(item) // 4:
            expected.add((i, i % len(benchmark)))

    index = ItemIndex(pa.array(map(" ".join, benchmark)), MatchTolerance())
    matches = index.search(pa.array(map(" ".join, texts)))
    assert {(match.text, match.item) for match in matches} <= expected
    assert len(matches) >= 0.99 * len(expected) > 1000
    assert all(
        m.edits == reference_edit_distance(benchmark[m.item], texts[m.text])
        for m in matches
    )


@pytest.mark.parametrize(("drops", "adds"), [(1, 0), (0, 1), (1, 1)])
def test_matches_items_with_deleted_inserted_or_replaced_clause(drops, adds):
    # Use more items of one length than the prefilter has groups, so that some share a group.
    lengths = [*range(8, 70), 130, 200, *[40] * 300]
    benchmark = [prose(length, seed).split() for seed, length in enumerate(lengths)]
    rng, texts = random.Random(0), []
    for i, item in enumerate(benchmark):
        # Build synthetic, deliberately corrupted quotes.
        clause_len = len(item) // 4
        pos = rng.randint(0, len(item) - clause_len)
        clause = prose(adds * clause_len, 1000 + i).split()
        prefix = prose(i % 7, 2000 + i).split()
        texts.append([*prefix, *item[:pos], *clause, *item[pos + drops * clause_len :]])

    index = ItemIndex(pa.array(map(" ".join, benchmark)), MatchTolerance())
    assert index.search(pa.array(map(" ".join, texts))) == [
        (i, i, reference_edit_distance(item, texts[i]))
        for i, item in enumerate(benchmark)
    ]


@pytest.mark.parametrize("edit_share", [0.25, 0.45])
def test_matches_are_independent_of_hash_keys(edit_share):
    rng = random.Random(0)
    tolerance = MatchTolerance(edit_share, min_words=1, recall=0.01)
    benchmark = [rng.choices("abcd", k=length) for length in range(1, 25)]
    texts = [rng.choices("abcd", k=length) for length in range(60)]

    index = ItemIndex(pa.array(map(" ".join, benchmark)), tolerance)
    assert [match[:2] for match in index.search(pa.array(map(" ".join, texts)))] == [
        (text_idx, item_idx)
        for text_idx, text in enumerate(texts)
        for item_idx, item in enumerate(benchmark)
        if reference_edit_distance(item, text) <= tolerance.edits(len(item))
    ]


@pytest.mark.parametrize("keeps_the_end", [True, False])
def test_hash_keys_alone_match_quotes_truncated_at_either_end(
    monkeypatch, keeps_the_end
):
    monkeypatch.setattr("leafleague.llm.cgk._Table.leftovers", lambda *_: ())
    lengths = [11, 15, 23, 31, 44, 47, 63, 64] * 10
    benchmark = [prose(length, seed).split() for seed, length in enumerate(lengths)]
    trim_lengths = [length // 4 for length in lengths]
    # Build synthetic, deliberately truncated quotes.
    quotes = [
        item[trim_len:] if keeps_the_end else item[:-trim_len]
        for item, trim_len in zip(benchmark, trim_lengths, strict=True)
    ]

    index = ItemIndex(pa.array(map(" ".join, benchmark)), MatchTolerance())
    matches = index.search(pa.array(map(" ".join, quotes)))
    assert matches == [(i, i, trim_len) for i, trim_len in enumerate(trim_lengths)]


def test_finds_all_overlapping_items():
    words = prose(40).split()
    benchmark = [words[:30], words[5:35], [*words[:12], "x", "y", "z", *words[15:30]]]
    index = ItemIndex(pa.array(map(" ".join, benchmark)), MatchTolerance())
    assert index.search(pa.array([" ".join(words)])) == [
        (0, 0, 0),
        (0, 1, 0),
        (0, 2, 3),
    ]


def test_matches_do_not_cross_document_boundaries():
    words = prose(40).split()
    index = ItemIndex(pa.array([" ".join(words)]), MatchTolerance())
    assert index.search(pa.array([" ".join(words[:22]), " ".join(words[22:])])) == []


def test_flags_exactly_the_contaminated_documents(spark, any_corpus):
    benchmark = [text for text in read_texts(any_corpus, "benchmark").values() if text]
    assert collect_sorted(
        find_contamination(spark, any_corpus), "doc_id", "n_items", "contaminated"
    ) == [
        (
            doc_id,
            match_count := sum(item in text for item in benchmark),
            match_count > 0,
        )
        for doc_id, text in sorted(read_texts(any_corpus).items())
    ]


@pytest.mark.parametrize("index_text_bytes", [60, 10_000])
def test_handles_case_punctuation_scripts_and_short_items(spark, index_text_bytes):
    benchmark_df = items(
        spark,
        "Which river flows through the old city of Évora, and why?",
        "次の文章を読んで質問に答えなさい",
        "name the tallest tree",
        "yes",
        "?!",
    )
    texts = [
        "Quiz: “WHICH river flows\nthrough the old city of ÉVORA—and why”",
        "which river runs through the city of évora and why",
        "では次の文章を読んで問に答えなさい。Name the tallest tree!",
        "yes, name the oldest tree?!",
    ]
    duplicated_benchmark_df = benchmark_df.union(benchmark_df)
    docs_df = with_clashing_columns(documents(spark, [*texts, None, texts[1]]))
    result_df = find_leaks(
        docs_df, duplicated_benchmark_df, MatchTolerance(), index_text_bytes
    )
    assert result_df.columns == docs_df.columns
    assert collect_sorted(result_df, "doc_id", "leaks") == [
        (0, [(0, 10)]),
        (1, [(2, 10)]),
        (2, [(0, 12), (1, 11)]),
        (3, []),
        (4, []),
        (5, [(2, 10)]),
    ]


def test_preserves_uncontaminated_rows(spark):
    texts = [prose(99, 1) + " " + prose(20), prose(99, 2), None]
    docs_df = with_clashing_columns(documents(spark, texts))
    clean_df = drop_contaminated(docs_df.union(docs_df), items(spark, prose(20)))
    assert clean_df.columns == docs_df.columns
    assert collect_sorted(clean_df) == collect_sorted(
        docs_df.union(docs_df).filter("doc_id > 0")
    )
    assert drop_contaminated(docs_df, items(spark)).count() == 3
