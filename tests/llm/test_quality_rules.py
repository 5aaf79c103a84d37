"""Tests for the quality rule ledger, using a reference implementation and hand-computed cases."""

from __future__ import annotations

import collections
import random
import re

from leafleague.llm import quality_ledger, quality_rule_ablation
from leafleague.llm.quality_rules import (
    MEASUREMENTS,
    POLICIES,
    RULE_BITS,
    QualityPolicy,
    ablate_rules,
    keep_passing,
    with_quality_metrics,
)
from tests.llm.corpus import documents, prose, read_texts, with_clashing_columns
from tests.support import create_df, collect_sorted

CLEAN_TEXT = prose(60)
# Synthetic low-quality texts, each designed to fail exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_short": prose(49),
    "repeated_phrases": f"{prose(30)} {prose(30)}",
    "many_symbols": CLEAN_TEXT.replace(" ", "### "),
    "few_letter_words": CLEAN_TEXT + " " + " ".join(map(str, range(100, 130))),
    "shouting": CLEAN_TEXT.upper(),
    "odd_word_length": " ".join(word * 6 for word in CLEAN_TEXT.split()),
    "repeated_lines": CLEAN_TEXT + "\nmenu" * 8,
    "bullet_list": "• " + CLEAN_TEXT.replace("\n", "\n • "),
    "teasers": CLEAN_TEXT.replace("\n", "...\n"),
}


def reference_quality_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = collections.Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_reference(spark, any_corpus):
    ledger_df = quality_ledger(spark, any_corpus)
    assert [dtype for _, dtype in ledger_df.dtypes[:8]] == 6 * ["bigint"] + 2 * [
        "boolean"
    ]
    assert collect_sorted(ledger_df, *ledger_df.columns[:7]) == [
        (doc_id, *reference_quality_metrics(text))
        for doc_id, text in sorted(read_texts(any_corpus).items())
    ]
    assert ledger_df.filter("base_failed AND kept").isEmpty()


def test_trigrams_and_lines_do_not_cross_document_boundaries(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n"], k=i % 11)) for i in range(3000)
    ]
    metrics = collect_sorted(
        with_quality_metrics(documents(spark, texts)), "doc_id", *list(MEASUREMENTS)[:5]
    )
    assert metrics == [
        (i, *reference_quality_metrics(text)[:5]) for i, text in enumerate(texts)
    ]


def test_each_rule_sets_its_own_bit(spark):
    ledger_df = with_quality_metrics(
        documents(spark, [*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT, prose(50)])
    )
    assert [
        bits for _, bits in collect_sorted(ledger_df, "doc_id", "failure_bits")
    ] == [
        *RULE_BITS.values(),
        0,
        0,
    ]


def test_later_policies_are_stricter_and_leave_rows_unchanged(spark):
    docs_df = with_clashing_columns(
        documents(spark, [CLEAN_TEXT, *LOW_QUALITY_TEXTS.values(), None])
    )
    duplicated_df = docs_df.union(docs_df)
    assert [
        keep_passing(duplicated_df, policy).count() for policy in POLICIES.values()
    ] == [16, 8, 2]
    assert keep_passing(docs_df, POLICIES[3]).collect() == [docs_df.first()]


def test_ablation_matches_hand_computed_results(spark):
    entries = [
        (0b000, 1),
        (0b001, 10),
        (0b001, 20),
        (0b011, 40),
        (0b111, 80),
        (0b1100, 160),
    ]
    policy = QualityPolicy(("too_short", "repeated_phrases", "many_symbols"))
    assert collect_sorted(
        ablate_rules(
            create_df(spark, entries, "failure_bits long, n_words long"), policy
        )
    ) == [
        ("many_symbols", 0b100, 2, 1, 160, 0b000, 0b011),
        ("repeated_phrases", 0b010, 2, 0, 0, 0b001, 0b101),
        ("too_short", 0b001, 4, 2, 30, 0b000, 0b110),
    ]


def test_rules_keep_high_quality_text_and_ablation_reads_only_ledger(
    spark, sample_data, output
):
    ledger_df = quality_ledger(spark, sample_data, output=output)
    labelled_df = ledger_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{sample_data}/labels.parquet"), "doc_id"
    )
    assert labelled_df.filter("quality = 1 AND NOT kept").isEmpty()
    assert (
        labelled_df.filter("quality = 0 AND kept").count()
        < 0.2 * labelled_df.filter("quality = 0").count()
    )

    ablation_df = quality_rule_ablation(spark, "/no/documents/here", output=output)
    too_short_row = ablation_df.filter("rule = 'too_short'").first()
    assert too_short_row.failed_docs == ledger_df.filter("n_words < 50").count()
