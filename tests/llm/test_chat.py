"""Tests for chat formatting. All conversations in this module are synthetic."""

from __future__ import annotations

import hashlib
import itertools
import random

import pyarrow.parquet as pq
import pytest

from leafleague.llm import chat, format_chats
from leafleague.llm.chat import digest_transcripts, format_conversations
from tests.llm.corpus import EDGE_CASE_TEXTS, uses_python_worker, with_clashing_columns
from tests.support import create_df, collect_sorted

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<text>",
    "<more>",
    "<",
    "\\",
    "turn>",
    "more>",
    "\n",
    "😀",
    "$1",
]


def reference_digests(rows):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    turns = sorted(
        (c is not None, c, n is None, n, role or "", t or "") for c, n, role, t in rows
    )
    for conv_id, conv_turns in itertools.groupby(turns, lambda turn: turn[1]):
        messages = [turn[-2:] for turn in conv_turns]
        full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        yield conv_id, len(messages), sha256_hex(full_text), len(
            assistant_text
        ), sha256_hex(assistant_text)


def test_formats_transcript_and_loss_spans(spark):
    rows = [
        (1, 3, "assistant", "Use </turn>."),
        (1, None, "assistant", None),
        (1, 1, "user", "Hi 😀"),
        (1, 2, "user", r"a < b, <\more>?"),
    ]
    (formatted,) = format_conversations(create_df(spark, rows, TURNS_SCHEMA)).collect()
    assert formatted.transcript == (
        "<turn>user<text>Hi 😀<more>a < b, <\\\\more>?</turn>\n"
        "<turn>assistant<text>Use <\\/turn>.<more></turn>\n"
    )
    assert formatted.loss_spans == [(71, 13), (90, 0)]


@pytest.mark.parametrize("turns_per_part", [1024, 5])
def test_adversarial_turns_round_trip(spark, as_if_large, turns_per_part):
    rng = random.Random(0)
    rows = [
        (
            rng.choice([None, 0, 0, 0, rng.randrange(80)]),
            rng.choice([None, *range(30)]),
            rng.choice(["user", "assistant", "assistant", None, "a<text>\nb", "<"]),
            rng.choice(
                [None, *["".join(rng.choices(FRAGMENTS, k=rng.randrange(7)))] * 5]
            ),
        )
        for _ in range(600)
    ]
    rows += rows[:50] + [
        (99, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    turns_df = with_clashing_columns(create_df(spark, rows, TURNS_SCHEMA))
    formatted_df = format_conversations(turns_df, turns_per_part)
    digests_df = digest_transcripts(formatted_df)
    assert collect_sorted(digests_df.drop("formatted_chars")) == list(
        reference_digests(rows)
    )
    assert not uses_python_worker(digests_df)
    turn_counts = [
        t.count("<text>") + t.count("<more>")
        for (t,) in collect_sorted(formatted_df, "transcript")
    ]
    assert max(turn_counts) <= turns_per_part and sum(turn_counts) == len(rows)


def test_splits_long_conversations_by_byte_size(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART_BYTES", 4096)
    rows = [(1, turn, "user", "x" * 3000) for turn in range(4)] + [
        (2, 0, "user", "x" * 4096)
    ]
    formatted_df = format_conversations(create_df(spark, rows, TURNS_SCHEMA))
    assert collect_sorted(formatted_df, "conv_id", "part_no", "is_whole") == [
        (1, 0, False),
        (1, 1, False),
        (1, 2, False),
        (2, 0, True),
    ]


def test_writes_transcripts_for_sample_data(spark, sample_data, output):
    digests_df = format_chats(spark, sample_data, output=output)
    rows = map(
        dict.values, pq.read_table(f"{sample_data}/conversations.parquet").to_pylist()
    )
    assert collect_sorted(digests_df.drop("formatted_chars")) == list(
        reference_digests(rows)
    )
    stored_df = spark.read.parquet(f"{output}/transcripts").selectExpr(
        "conv_id", "length(transcript)"
    )
    assert collect_sorted(stored_df) == collect_sorted(
        digests_df, "conv_id", "formatted_chars"
    )


def test_empty_input_returns_no_rows(spark, no_corpus):
    assert format_chats(spark, no_corpus).isEmpty()
