"""Tests for the helpers shared by the text operators."""

from __future__ import annotations

import pytest

from leafleague.llm import tables
from leafleague.sources.scratch import stage
from tests.support import create_df, get_physical_plan


@pytest.mark.parametrize(
    ("urls", "is_broadcast"),
    [([], True), (["a", None], True), (["a" * 1000], False), ([None] * 20, False)],
)
def test_broadcast_respects_byte_limit(
    spark, as_if_large, monkeypatch, urls, is_broadcast
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 1000)
    lookup_df = tables.broadcast_if_small(
        stage(create_df(spark, [(url,) for url in urls], "url string"))
    )
    joined_df = (
        spark.range(9).selectExpr("string(id) AS url").join(lookup_df, "url", "left")
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
