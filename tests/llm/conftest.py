"""Shared corpus fixtures for the text operator tests."""

from __future__ import annotations

import pytest

from leafleague.llm.tables import CORPUS_TABLES
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, save_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Corpus of edge-case texts in descending ID order, including empty and null source values."""
    sources = ["b", None, "", "B", "é"]
    return save_corpus(
        tmp_path_factory.mktemp("odd corpus"),
        documents=[
            (7 - i, text, sources[i % 5]) for i, text in enumerate(EDGE_CASE_TEXTS)
        ],
        benchmark=[(1, None), (2, ""), (3, prose(24))],
        labels=[(7, 1), (6, None), (5, 0)],
    )


@pytest.fixture(scope="session")
def no_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Corpus in which every table is empty."""
    return save_corpus(
        tmp_path_factory.mktemp("no corpus"), **dict.fromkeys(CORPUS_TABLES, ())
    )


@pytest.fixture
def as_if_large(as_if_large: None, monkeypatch: pytest.MonkeyPatch) -> None:
    """Force large-input query plans, which never broadcast tables that grow with the corpus."""
    monkeypatch.setattr("leafleague.llm.tables.MAX_BROADCAST_BYTES", 0)


@pytest.fixture(params=["sample_data", "odd_corpus", "no_corpus"])
def any_corpus(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
