"""Test that sketch-based estimates stay within their documented error bounds."""

import bisect

import pytest

from leafleague.plans import estimates
from leafleague.plans.duckdb_sql import VALID_TRANSACTIONS, LOT_PRICE, IS_PRICED
from tests.support import write_input_files, connect_duckdb, lot, collect_sorted


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory):
    """Write far more distinct keys than a sketch retains, with gardens at 1% and just under 0.5%."""
    gardens = ["AT 1%"] * 400 + ["UNDER HALF"] * 199 + [f"G{n}" for n in range(39_401)]
    lots = [
        lot(garden, 1, n + 1, buyer_mdm=f"B{n % 9000}")
        for n, garden in enumerate(gardens)
    ]
    data_dir = tmp_path_factory.mktemp("crowded")
    for start in range(4):
        write_input_files(data_dir, sale_transactions=lots[start::4])
    return str(data_dir)


@pytest.fixture(params=["larger_data", "crowded_data", "odd_data", "no_data"])
def data(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows, key_length):
    return {row[:key_length]: row[key_length:] for row in rows}


def test_distinct_counts_are_within_five_percent(spark, data):
    exact = connect_duckdb(data).execute(
        f"""SELECT season, sale_no, count(*), count(DISTINCT buyer_mdm), count(DISTINCT garden_mdm),
                   count(DISTINCT (garden_mdm, buyer_mdm))
            FROM {VALID_TRANSACTIONS}
            WHERE sale_no IS NOT NULL AND garden_mdm IS NOT NULL AND buyer_mdm IS NOT NULL
            GROUP BY season, ROLLUP (sale_no)"""
    )
    expected = index_by_key(exact.fetchall(), 3)
    actual = index_by_key(
        collect_sorted(estimates.approx_distinct_buyers(spark, data)), 3
    )
    assert actual.keys() == expected.keys()
    for sale, counts in expected.items():
        assert actual[sale] == pytest.approx(counts, rel=0.05, abs=2)


def test_quantiles_are_observed_prices_within_one_percent_rank_error(spark, data):
    exact = connect_duckdb(data).execute(
        f"""SELECT season, centre, grade_mdm, count(*), list_sort(list({LOT_PRICE})) FROM {VALID_TRANSACTIONS}
            WHERE {IS_PRICED} AND centre IS NOT NULL AND grade_mdm IS NOT NULL GROUP BY ALL"""
    )
    expected = index_by_key(exact.fetchall(), 4)
    actual = index_by_key(
        collect_sorted(estimates.approx_price_quantiles(spark, data)), 4
    )
    assert actual.keys() == expected.keys()
    for group, (prices,) in expected.items():
        assert list(actual[group]) == sorted(actual[group])
        for quantile, price in zip([0.05, 0.5, 0.95], actual[group], strict=True):
            assert price in prices
            assert (
                bisect.bisect_left(prices, price) <= (quantile + 0.01) * len(prices) + 1
            )
            assert (
                bisect.bisect_right(prices, price)
                >= (quantile - 0.01) * len(prices) - 1
            )


def test_finds_all_heavy_hitters_and_excludes_infrequent_traders(spark, data):
    exact = connect_duckdb(data).execute(
        f"""SELECT season, side, trader, sum(count(*)) OVER (PARTITION BY season, side), count(*)
            FROM (UNPIVOT {VALID_TRANSACTIONS} ON garden_mdm AS garden, buyer_mdm AS buyer
                  INTO NAME side VALUE trader)
            GROUP BY season, side, trader"""
    )
    expected = index_by_key(exact.fetchall(), 3)
    actual = index_by_key(
        collect_sorted(estimates.approx_heavy_traders(spark, data)), 3
    )
    heavy_hitters = {
        trader
        for trader, (total, row_count) in expected.items()
        if 100 * row_count >= total
    }
    assert heavy_hitters <= set(actual)
    for trader, (actual_total, estimate) in actual.items():
        total, row_count = expected[trader]
        assert actual_total == total
        assert abs(estimate - row_count) <= 0.005 * total <= row_count
