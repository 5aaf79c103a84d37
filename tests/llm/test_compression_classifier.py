"""Tests for the compression classifier, evaluated on held-out labels."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from leafleague.llm import score_quality
from leafleague.llm.compression_classifier import CompressionClassifier
from tests.llm.corpus import (
    documents,
    prose,
    save_corpus,
    read_texts,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted

LABELS_SCHEMA = "doc_id bigint, quality int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def spam(words, seed):
    """Generate synthetic, deliberately low-quality text."""
    return prose(words, seed).upper().replace(" ", "!!! ")


@pytest.fixture(scope="module")
def labels(sample_data):
    rows = pq.read_table(f"{sample_data}/labels.parquet").to_pylist()
    return {row["doc_id"]: row["quality"] for row in rows}


@pytest.fixture(scope="module")
def scores(spark, sample_data):
    return collect_sorted(score_quality(spark, sample_data))


@pytest.fixture(scope="module")
def classifier(spark):
    docs_df = documents(spark, [(prose if i % 2 else spam)(150, i) for i in range(200)])
    labels_df = create_df(
        spark,
        [(i, i % 2) for i in range(300)] * 2 + [(None, 1), (1, None)],
        LABELS_SCHEMA,
    )
    return CompressionClassifier.fit(
        with_clashing_columns(docs_df.union(docs_df)), labels_df, 120
    )


def test_held_out_auc_accuracy_and_calibration(scores, labels):
    test_rows = [
        (score, pred, labels[n])
        for n, held_out, score, pred in scores
        if held_out and n in labels
    ]
    score, pred, label = np.array(test_rows).T
    assert (score[label == 1][:, None] > score[label == 0]).mean() > 0.95
    assert (pred == label).mean() > 0.93
    assert ((score - label) ** 2).mean() < label.var() / 2


def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, sample_data, tmp_path, scores, labels
):
    modified_dir = save_corpus(
        tmp_path,
        documents=reversed(read_texts(sample_data).items()),
        labels=[
            (doc_id, 1 - label if is_held_out(doc_id) else label)
            for doc_id, label in labels.items()
        ],
    )
    assert collect_sorted(score_quality(spark, modified_dir)) == scores


@pytest.mark.parametrize("corpus", ["odd_corpus", "no_corpus"])
def test_scores_every_document_with_few_or_no_labels(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    scored_df = score_quality(spark, data_dir)
    assert [dtype for _, dtype in scored_df.dtypes] == [
        "bigint",
        "boolean",
        "double",
        "int",
    ]
    rows = collect_sorted(scored_df)
    assert [row[:2] for row in rows] == [
        (doc_id, is_held_out(doc_id)) for doc_id in sorted(read_texts(data_dir))
    ]
    assert all(0 <= score <= 1 and pred == (score >= 0.3) for *_, score, pred in rows)


def test_score_defaults_to_half_without_labels(spark):
    docs_df = documents(spark, [None, prose(50)])
    untrained_model = CompressionClassifier.fit(
        docs_df, create_df(spark, [], LABELS_SCHEMA)
    )
    assert collect_sorted(docs_df.select(untrained_model.score())) == [(0.5,), (0.5,)]


def test_score_uses_full_text(spark, classifier):
    texts = [
        prose(500, 901) + spam(5000, 902),
        spam(500, 903) + prose(5000, 904),
        None,
        "",
    ]
    scored_df = documents(spark, texts).select("doc_id", classifier.score())
    mostly_bad, mostly_good, null, empty = (
        score for _, score in collect_sorted(scored_df)
    )
    assert mostly_bad < 0.2 and mostly_good > 0.8 and null == empty


def test_save_and_load_round_trip(spark, classifier, output):
    classifier.save(spark, output)
    assert CompressionClassifier.load(spark, output) == classifier
