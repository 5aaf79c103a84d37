"""Tests for each corpus pipeline stage, using documents with injected defects."""

from __future__ import annotations

import collections
from unittest import mock

import pytest

import corpus_pipeline
from leafleague.llm.token_files import TokenShard
from leafleague.sources.scratch import stage
from tests.llm.corpus import prose, save_corpus, with_clashing_columns

BENCHMARK_ITEM = prose(30, seed=999)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    clean = [(i, prose(2000, i), "abc"[i % 3]) for i in range(30)]
    low_quality = [(30, None, "a"), (31, "too short", None), (32, "buy now " * 99, "a")]
    duplicates = [clean[0], (33, clean[1][1], "a"), (34, clean[2][1] + " again", "b")]
    leaks = [
        (35, f"{prose(99, 35)} {BENCHMARK_ITEM} {prose(99, 36)}", "c"),
        (36, f"{prose(99, 37)} {BENCHMARK_ITEM.replace(' ', ' oh ', 3).title()}", "c"),
    ]
    data_dir = save_corpus(
        tmp_path,
        documents=clean + low_quality + duplicates + leaks,
        benchmark=[(1, BENCHMARK_ITEM)],
    )
    docs_df = input_df = with_clashing_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )

    ids_by_stage = {}
    for name, transform in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = stage(transform(spark, docs_df, data_dir))
        ids_by_stage[name] = sorted(row.doc_id for row in docs_df.collect())

    assert ids_by_stage["quality_rules"] == [0, *range(30), 33, 34, 35, 36]
    assert ids_by_stage["near_duplicates"] == [*range(30), 35, 36]
    assert ids_by_stage["decontamination"] == [*range(30)]
    assert collections.Counter(doc_id % 3 for doc_id in ids_by_stage["mixing"]) == {
        0: 5,
        1: 10,
        2: 15,
    }
    assert [row.doc_id for row in docs_df.orderBy("start").collect()] == ids_by_stage[
        "mixing"
    ]


@pytest.mark.parametrize(("corpus", "kept"), [("odd_corpus", [-9]), ("no_corpus", [])])
def test_pipeline_end_to_end(spark, request, corpus, kept):
    index_df = corpus_pipeline.run(spark, request.getfixturevalue(corpus))
    assert [row.doc_id for row in index_df.collect()] == kept


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, output):
    data_dir = save_corpus(tmp_path, documents=[(1, prose(60), "a")], benchmark=[])
    failing_read = mock.patch.object(
        corpus_pipeline, "read_document_index", side_effect=OSError
    )
    with failing_read, pytest.raises(OSError):
        corpus_pipeline.run(spark, data_dir, output=output)
    with mock.patch.object(corpus_pipeline, "keep_passing", side_effect=AssertionError):
        assert corpus_pipeline.run(spark, data_dir, output=output).count() == 1
    assert len(TokenShard(f"{output}/token_ids/files/shard-000000.arrow")) == 1


@pytest.mark.parametrize("table", ["documents", "benchmark"])
def test_resume_rejects_changed_input(spark, tmp_path, output, table):
    data_dir = save_corpus(
        tmp_path, documents=[(1, prose(60))], benchmark=[(1, BENCHMARK_ITEM)]
    )
    with mock.patch.object(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1]):
        corpus_pipeline.run(spark, data_dir, output=output)
    save_corpus(tmp_path, **{table: [(1, prose(60, seed=1))]})
    with pytest.raises(ValueError, match="other input"):
        corpus_pipeline.run(spark, data_dir, output=output)
