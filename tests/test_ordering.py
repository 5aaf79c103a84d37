"""Test ranks, row numbers, running sums and quantiles against brute-force results."""

from fractions import Fraction

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from leafleague.operators import ordering
from leafleague.operators.ordering import (
    DenseRank,
    GroupSum,
    RowNumber,
    RunningSum,
    with_window_measures,
)
from leafleague.operators.quantiles import exact_quantiles
from leafleague.operators.standings import filter_top_ranked
from leafleague.sources.scratch import stage
from tests import support
from tests.support import create_df, collect_sorted

SCHEMA = "id bigint, league string, score double, amount bigint"

entries_strategy = st.lists(
    st.tuples(
        st.sampled_from(["big", "big", "big", "small", None]),
        st.sampled_from([None, -1.0, 0.0, -0.0, 2.5, 2.5, 2.5, 7.0, 9.0, 11.0]),
        st.one_of(st.none(), st.integers(-5, 9)),
    ),
    max_size=60,
)
fast_settings = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def compute_window_measures(df, groups=("league",)):
    amount = col("amount")
    return with_window_measures(
        df,
        groups,
        [desc("score"), "id"],
        row_no=RowNumber(),
        rank=DenseRank(col("score")),
        so_far=RunningSum(amount),
        whole=GroupSum(amount),
    )


def brute_force(rows):
    for row in rows:
        _, league, score, _ = row
        group_rows = [other for other in rows if other[1] == league]
        group_rows.sort(
            key=lambda other: (other[2] is None, -(other[2] or 0), other[0])
        )
        row_no = group_rows.index(row) + 1
        rank = (
            None if score is None else len({other[2] for other in group_rows[:row_no]})
        )
        amounts = [other[3] or 0 for other in group_rows]
        yield (*row, row_no, rank, sum(amounts[:row_no]), sum(amounts))


@pytest.mark.usefixtures("either_size")
@fast_settings
@given(entries_strategy)
@example([("big", 1.0, 1)] * 50)
@example([("big", None, None)] * 40 + [("big", 3.0, 1)])
@example(
    [("big", 5.0, 1)] + [("big", 2.0, 1)] * 40 + [("big", 1.0, 1), (None, 1.0, 2)] * 9
)
def test_window_measures_match_brute_force(spark, entries):
    rows = [(row_id, *entry) for row_id, entry in enumerate(entries)]
    assert collect_sorted(
        compute_window_measures(create_df(spark, rows, SCHEMA))
    ) == list(brute_force(rows))


@pytest.mark.usefixtures("either_size")
def test_window_measures_without_group_keys(spark):
    rows = [(row_id, "all", float(row_id % 7), 1) for row_id in range(100)]
    assert collect_sorted(
        compute_window_measures(create_df(spark, rows, SCHEMA), groups=())
    ) == list(brute_force(rows))


@pytest.fixture
def staged(as_if_large, monkeypatch):
    """Capture the DataFrames staged by `with_window_measures`, in write order."""
    staged_dfs = []

    def stage_and_record(df):
        staged_dfs.append(stage(df))
        return staged_dfs[-1]

    monkeypatch.setattr(ordering, "stage", stage_and_record)
    return staged_dfs


@pytest.mark.parametrize(("limit", "is_sliced"), [(59, True), (60, False)])
def test_slices_only_when_largest_group_exceeds_limit(spark, staged, limit, is_sliced):
    rows = [
        (row_id, "big" if row_id < 60 else str(row_id), 1.0, 1) for row_id in range(200)
    ]
    with support.settings(spark, {ordering.WINDOW_ROWS_SETTING: str(limit)}):
        assert collect_sorted(
            compute_window_measures(create_df(spark, rows, SCHEMA))
        ) == list(brute_force(rows))
    assert ("_slice" in staged[-1].columns) == is_sliced


def test_tied_rows_are_distributed_across_all_slices(spark, staged):
    tied_df = spark.range(80_000).selectExpr(
        "id", "'one' AS league", "1D AS score", "1L AS amount"
    )

    result_df = compute_window_measures(tied_df)

    assert result_df.filter("row_no != id + 1 OR rank != 1 OR whole != 80000").isEmpty()
    slice_sizes = [
        row["count"] for row in staged[-1].groupBy("_slice").count().collect()
    ]
    assert len(slice_sizes) == 8
    assert max(slice_sizes) < 16_000


@pytest.mark.usefixtures("either_size")
def test_filter_top_ranked_keeps_ties(spark):
    rows = [(f"G{i}", i % 2, float(i // 6)) for i in range(120)]
    prices_df = create_df(
        spark, rows, "garden_mdm string, sale int, price double"
    ).repartition(5)
    actual = collect_sorted(
        filter_top_ranked(prices_df, ["sale"], col("price"), places=3)
    )
    assert actual == sorted((*row, 20 - row[2]) for row in rows if row[2] >= 17)


@pytest.mark.usefixtures("either_size")
def test_quantile_is_smallest_value_reaching_cumulative_weight(spark):
    rows = [("even", price, 1) for price in (4.0, 1.0, 3.0, 2.0)]
    rows += [("tenth", 1.0, 1), ("tenth", 2.0, 4), ("tenth", 2.0, 4), ("tenth", 3.0, 1)]
    rows += [(None, 8.0, 5)]
    lots_df = create_df(spark, rows, "market string, price double, kg bigint")
    probabilities = {
        "low": Fraction(1, 10),
        "middle": Fraction(1, 2),
        "high": Fraction(9, 10),
    }
    assert collect_sorted(
        exact_quantiles(lots_df, ["market"], "price", col("kg"), probabilities)
    ) == [
        (None, 5, 8.0, 8.0, 8.0),
        ("even", 4, 1.0, 2.0, 4.0),
        ("tenth", 10, 1.0, 2.0, 2.0),
    ]
