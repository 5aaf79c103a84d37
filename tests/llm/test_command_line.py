"""Tests for running the corpus jobs and pipeline from the command line."""

from __future__ import annotations

import runpy
import sys

import pytest

from tests.llm.corpus import prose, save_corpus
from tests.support import collect_sorted


@pytest.fixture
def command(spark, tmp_path, monkeypatch):
    """Return a function that runs a module on one synthetic page and document and reads its result."""
    data_dir = save_corpus(
        tmp_path,
        pages=[(1, "http://a.org/x")],
        documents=[(7, prose(60))],
        benchmark=[],
    )

    def run_cli(module, *args):
        result_path = f"{tmp_path}/result"
        monkeypatch.setattr(
            sys, "argv", [module, *args, "--data", data_dir, "--save", result_path]
        )
        with pytest.raises(SystemExit, match="0"):
            runpy.run_module(module, run_name="__main__")
        return spark.read.parquet(result_path)

    return run_cli


def test_job_accepts_cli_options(command):
    verdicts_df = command(
        "leafleague.llm", "filter_urls", "--block", "b.org/", "a.org/x"
    )
    assert collect_sorted(verdicts_df, "rule", "verdict") == [("a.org/x", "block")]


def test_pipeline_runs_with_output_directory(command, output):
    index_df = command("corpus_pipeline", "run", "--output", output)
    assert collect_sorted(index_df, "doc_id", "start") == [(7, 0)]
