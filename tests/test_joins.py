"""Tests that splitting rows by an ID set too large to broadcast is exact and shuffles few rows."""

import pytest

from leafleague.operators import joins
from leafleague.operators.deliveries import split_duplicate_lots
from leafleague.plans import warehouse
from leafleague.plans.warehouse.duckdb_sql import LOT_HISTORY
from tests.support import (
    assert_matches_sql,
    count_shuffled_rows,
    collect_sorted,
    written_plans,
)

pytestmark = pytest.mark.usefixtures("too_many_ids")


@pytest.mark.parametrize(
    "limit", [1, 16, 5000], ids=["full screen", "screen", "broadcast"]
)
def test_split_by_ids_matches_anti_and_semi_joins(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", limit)
    df = spark.range(2000).selectExpr(
        "id AS kg", "int(nullif(id % 900 - 450, 0)) AS lot_id"
    )
    ids_df = spark.range(-500, 500, 5).selectExpr("nullif(id, 0) AS lot_id")
    for split_df, how in zip(
        joins.split_by_ids(df, ids_df), ["left_anti", "left_semi"], strict=True
    ):
        assert collect_sorted(split_df) == collect_sorted(
            df.join(ids_df, "lot_id", how)
        )


def test_unique_lots_are_not_shuffled(spark):
    unique_df, duplicates_df = split_duplicate_lots(
        spark.range(2050).selectExpr("id % 2000 AS lot_id", "id")
    )
    assert (len(unique_df.collect()), duplicates_df.count()) == (1950, 100)
    assert count_shuffled_rows(unique_df) == 0


def test_short_lot_histories_are_built_in_single_pass(spark, odd_data):
    with written_plans() as plans:
        history_df = warehouse.lot_history(spark, odd_data)
    assert assert_matches_sql(history_df, LOT_HISTORY, odd_data) > 0
    # One write deduplicates events with the same timestamp; the other is the history itself.
    assert sum("Window [" in plan for plan in plans) <= 2
    assert not any("step#" in plan for plan in plans)
