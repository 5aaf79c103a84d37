"""Tests for the ML models: holdout accuracy, data leakage and brute-force checks on edge cases."""

import statistics
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from leafleague.plans import leagues, models
from leafleague.plans.duckdb_sql import (
    VALID_TRANSACTIONS,
    LOT_PRICE,
    IS_PRICED,
    SUM_QTY,
    ROUTED_TRANSACTIONS,
)
from tests.odd_market import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    write_input_files,
    connect_duckdb,
    lot,
    collect_sorted,
)

MODELLED_LOTS_SQL = f"{VALID_TRANSACTIONS} WHERE {IS_PRICED} AND sale_week BETWEEN 14 AND 65 AND season <= 2025"
FUTURE_SALES_FILTER = "season = 2025 AND sale_week > 21"
LOTS_TO_VALUE_SQL = f"""
    SELECT lot_id, sale_week, garden_mdm, grade_mdm, {LOT_PRICE} AS actual_price
    FROM {MODELLED_LOTS_SQL} AND {FUTURE_SALES_FILTER}"""
UNDECIDED_GARDENS_SQL = f"""
    SELECT segment, garden_mdm, coalesce(sum(total_weight) FILTER (sale_no <= 17), 0) AS early_qty,
           {SUM_QTY} >= cutoff AS reached
    FROM {ROUTED_TRANSACTIONS} WHERE season = 2025 AND sale_no BETWEEN 14 AND 21 AND garden_mdm IS NOT NULL
    GROUP BY segment, garden_mdm, cutoff HAVING min(sale_no) <= 17 AND early_qty < cutoff"""


def write_modified_future_data(directory, is_future, **overrides):
    tables = make_edge_case_tables()
    lots = [
        row | overrides if is_future(row) else row
        for row in tables["sale_transactions"]
    ]
    return write_input_files(
        directory, sale_transactions=lots, report_segments=tables["report_segments"]
    )


@pytest.mark.parametrize(
    "job",
    [
        models.buyer_recommendations,
        models.cutoff_forecast,
        models.garden_peer_groups,
        models.lot_price_model,
        models.rank_confidence,
    ],
)
def test_empty_input_returns_no_rows(spark, no_data, job):
    assert job(spark, no_data).collect() == []


def test_price_model_halves_error_of_median_baseline(spark, sample_data):
    predictions_df = models.lot_price_model(spark, sample_data)
    baseline_sql = f"SELECT median({LOT_PRICE}) FROM {MODELLED_LOTS_SQL} AND NOT ({FUTURE_SALES_FILTER})"
    (baseline,) = connect_duckdb(sample_data).execute(baseline_sql).fetchone()
    actual, predicted = np.array(
        collect_sorted(predictions_df, "actual_price", "predicted_price")
    ).T
    assert np.median(abs(predicted / actual - 1)) <= 0.5 * np.median(
        abs(baseline / actual - 1)
    )


def test_price_model_scores_every_edge_case_lot_without_target_leakage(
    spark, odd_data, tmp_path
):
    def is_priced_future_lot(row):
        is_future = row["season"] == 2025 and row["sale_no"] not in range(14, 22)
        return is_future and (row["sale_value"] or 0) > 0

    predictions_df = models.lot_price_model(spark, odd_data)
    modified_data = write_modified_future_data(
        tmp_path, is_priced_future_lot, sale_value=Decimal(1)
    )

    assert_matches_sql(
        predictions_df.drop("predicted_price"), LOTS_TO_VALUE_SQL, odd_data
    )
    predictions = collect_sorted(predictions_df, "lot_id", "predicted_price")
    assert all(0 < price < float("inf") for _, price in predictions)
    assert_same_rows(
        collect_sorted(
            models.lot_price_model(spark, modified_data), "lot_id", "predicted_price"
        ),
        predictions,
    )


def test_price_model_predicts_without_training_data(spark, tmp_path):
    data = write_input_files(
        tmp_path, sale_transactions=[lot(None, 1, 5, sale_no=30, grade_mdm=None)]
    )
    assert collect_sorted(models.lot_price_model(spark, data), "predicted_price") == [
        (1.0,)
    ]


def test_forecast_auc_is_at_least_80_percent(spark, larger_data):
    forecast_df = models.cutoff_forecast(spark, larger_data)
    assert_matches_sql(
        forecast_df.drop("probability"), UNDECIDED_GARDENS_SQL, larger_data
    )
    labels, probabilities = np.array(
        collect_sorted(forecast_df, "reached", "probability")
    ).T
    margins = probabilities[labels == 1][:, None] - probabilities[labels == 0]
    assert min(margins.shape) >= 50
    assert (np.sign(margins).mean() + 1) / 2 >= 0.8


def test_forecast_does_not_leak_future_sales(spark, odd_data, tmp_path):
    def is_future(row):
        is_early = row["sale_no"] in range(14, 18)
        return row["season"] == 2026 or (row["season"] == 2025 and not is_early)

    forecast_df = models.cutoff_forecast(spark, odd_data)
    modified_data = write_modified_future_data(
        tmp_path, is_future, total_weight=Decimal(90000)
    )

    assert_matches_sql(forecast_df.drop("probability"), UNDECIDED_GARDENS_SQL, odd_data)
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_sorted(forecast_df, "probability")
    )
    assert_same_rows(
        collect_sorted(models.cutoff_forecast(spark, modified_data).drop("reached")),
        collect_sorted(forecast_df.drop("reached")),
    )


def test_first_season_forecast_uses_run_rate_only(spark, tmp_path):
    data = write_input_files(
        tmp_path, sale_transactions=[lot("FAR", 10, 1), lot("NEAR", 9000, 1)]
    )
    probabilities = dict(
        collect_sorted(models.cutoff_forecast(spark, data), "garden_mdm", "probability")
    )
    assert 0 < probabilities["FAR"] < 0.5 < probabilities["NEAR"] < 1


def squared_distances_to_centroids(clusters_df, data):
    """Return each garden's grade mix and squared distances to all centroids and its assigned one."""
    weights = connect_duckdb(data).execute(
        f"""SELECT garden_mdm, grade_mdm, CAST({SUM_QTY} AS DOUBLE) AS qty FROM {VALID_TRANSACTIONS}
            WHERE garden_mdm IS NOT NULL AND grade_mdm IS NOT NULL AND total_weight > 0
            GROUP BY ALL"""
    )
    qty_by_grade = (
        weights.df()
        .pivot(index="garden_mdm", columns="grade_mdm", values="qty")
        .fillna(0)
    )
    qty_by_grade = qty_by_grade[qty_by_grade.sum(axis=1) >= 10000]
    actual = clusters_df.toArrow().to_pandas().set_index("garden_mdm").sort_index()
    assert list(actual.index) == list(qty_by_grade.index)
    assert np.allclose(actual.sold_qty.astype(float), qty_by_grade.sum(axis=1))
    assert set(actual.peer_group) <= set(range(8))
    mixes = qty_by_grade.div(qty_by_grade.sum(axis=1), axis=0)
    centroids = mixes.groupby(actual.peer_group).mean()
    assigned_sq_dists = (
        (mixes.to_numpy() - centroids.loc[actual.peer_group].to_numpy()) ** 2
    ).sum(axis=1)
    assert np.allclose(actual.distance, np.sqrt(assigned_sq_dists))
    return (
        mixes,
        ((mixes.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2),
        assigned_sq_dists,
    )


def test_peer_groups_are_compact_and_converged(spark, larger_data):
    clusters_df = models.garden_peer_groups(spark, larger_data)
    mixes, all_sq_dists, assigned_sq_dists = squared_distances_to_centroids(
        clusters_df, larger_data
    )
    assert (assigned_sq_dists <= all_sq_dists.min(axis=1) + 1e-12).mean() >= 0.95
    assert (
        assigned_sq_dists.sum() <= 0.55 * ((mixes - mixes.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.usefixtures("as_if_large")
def test_peer_distances_are_exact_on_edge_cases(spark, odd_data):
    squared_distances_to_centroids(models.garden_peer_groups(spark, odd_data), odd_data)


def test_peer_groups_separate_gardens_differing_only_in_rare_grades(spark, tmp_path):
    gardens = [f"G{n}" for n in range(160)]
    common_lots = [
        lot(garden, 1, 1, grade_mdm=f"C{n}") for garden in gardens for n in range(300)
    ]
    rare_lots = [
        lot(garden, 20000, 1, grade_mdm=f"R{n % 8}") for n, garden in enumerate(gardens)
    ]
    data = write_input_files(tmp_path, sale_transactions=common_lots + rare_lots)
    clusters_df = models.garden_peer_groups(spark, data)
    mixes, all_sq_dists, assigned_sq_dists = squared_distances_to_centroids(
        clusters_df, data
    )
    assert (assigned_sq_dists <= all_sq_dists.min(axis=1) + 1e-12).mean() >= 0.95
    assert (
        assigned_sq_dists.sum() <= 0.55 * ((mixes - mixes.mean()) ** 2).to_numpy().sum()
    )


def test_fewer_gardens_than_peer_groups(spark, tmp_path):
    data = write_input_files(
        tmp_path, sale_transactions=[lot("A", 10000, 1), lot("SMALL", 9999, 1)]
    )
    assert collect_sorted(models.garden_peer_groups(spark, data)) == [
        ("A", 10000, 0, 0.0)
    ]


def validate_recommendations(recommendations_df, data):
    """Check recommendation invariants and return the model and popularity baseline hit rates."""
    purchases = connect_duckdb(data).execute(
        f"""SELECT DISTINCT buyer_mdm, garden_mdm, season = 2025 FROM {VALID_TRANSACTIONS}
            WHERE season <= 2025 AND garden_mdm IS NOT NULL AND buyer_mdm IS NOT NULL
              AND total_weight > 0"""
    )
    gardens_by_buyer = defaultdict(set)
    buyers_by_garden = defaultdict(set)
    holdout = set()
    for buyer, garden, is_holdout in purchases.fetchall():
        if is_holdout:
            holdout.add((buyer, garden))
        else:
            gardens_by_buyer[buyer].add(garden)
            buyers_by_garden[garden].add(buyer)
    popular_gardens = sorted(
        buyers_by_garden, key=lambda garden: (-len(buyers_by_garden[garden]), garden)
    )

    recommended = defaultdict(list)
    model_hits = []
    baseline_hits = []
    for buyer, pick_no, garden, bought_later in collect_sorted(recommendations_df):
        recommended[buyer].append(garden)
        model_hits.append(bought_later)
        assert (pick_no, bought_later) == (
            len(recommended[buyer]),
            (buyer, garden) in holdout,
        )
    assert recommended.keys() <= gardens_by_buyer.keys()
    for buyer, gardens in gardens_by_buyer.items():
        candidates = [garden for garden in popular_gardens if garden not in gardens]
        assert (
            len(set(recommended[buyer]) & set(candidates))
            == len(recommended[buyer])
            == len(candidates[:10])
        )
        baseline_hits += [(buyer, garden) in holdout for garden in candidates[:10]]
    return statistics.mean(model_hits), statistics.mean(baseline_hits)


def test_recommendations_beat_popularity_baseline(spark, larger_data):
    model_hit_rate, baseline_hit_rate = validate_recommendations(
        models.buyer_recommendations(spark, larger_data), larger_data
    )
    assert model_hit_rate >= 1.5 * baseline_hit_rate


@pytest.mark.usefixtures("as_if_large")
def test_recommends_all_candidates_when_buyer_has_few(spark, odd_data):
    validate_recommendations(models.buyer_recommendations(spark, odd_data), odd_data)


def test_recommends_gardens_from_buyer_community_before_popular_gardens(
    spark, tmp_path
):
    communities = {"NEAR": (3, 3), "FAR": (12, 12), "ALONE": (1, 1)}
    lots = [
        lot(f"{community} G{garden}", 1, 1, 2024, buyer_mdm=f"{community} B{buyer}")
        for community, (num_gardens, num_buyers) in communities.items()
        for garden in range(num_gardens)
        for buyer in range(num_buyers)
        if (community, garden, buyer) != ("NEAR", 2, 0)
    ]
    data = write_input_files(tmp_path, sale_transactions=lots)
    recommendations_df = models.buyer_recommendations(spark, data)
    validate_recommendations(recommendations_df, data)
    top_two_df = recommendations_df.where("buyer_mdm = 'NEAR B0' AND pick_no <= 2")
    assert collect_sorted(top_two_df, "pick_no", "garden_mdm") == [
        (1, "NEAR G2"),
        (2, "FAR G0"),
    ]


def test_rank_intervals_cover_ranked_gardens_and_are_deterministic(
    spark, odd_data, request
):
    intervals_df = models.rank_confidence(spark, odd_data)
    standings_df = leagues.segment_standings(spark, odd_data).where(
        "season = 2025 AND rank > 0"
    )
    columns = ["segment", "garden_mdm", "sold_qty", "avg_price"]
    assert collect_sorted(intervals_df, *columns, "price_rank") == collect_sorted(
        standings_df, *columns, "rank"
    )
    assert all(
        1 <= row.rank_low <= row.rank_median <= row.rank_high
        for row in intervals_df.collect()
    )

    expected = collect_sorted(intervals_df)
    request.getfixturevalue("as_if_large")
    assert collect_sorted(models.rank_confidence(spark, odd_data)) == expected


def test_rank_intervals_match_numpy_bootstrap(spark, tmp_path):
    rng = np.random.default_rng(0)
    mean_prices = {
        "CLEAR FIRST": 900,
        "A": 212,
        "B": 206,
        "C": 200,
        "D": 194,
        "CLEAR LAST": 100,
    }
    prices = np.array(
        [rng.normal(mean_price, 20, 30).round() for mean_price in mean_prices.values()]
    )
    lots = [
        lot(garden, 1000, 1000 * price, lot_id=100 * garden_index + lot_index)
        for garden_index, garden in enumerate(mean_prices)
        for lot_index, price in enumerate(prices[garden_index])
    ]
    data = write_input_files(tmp_path, sale_transactions=lots)
    intervals = {
        row.garden_mdm: row
        for row in models.rank_confidence(spark, data, resamples=2000).collect()
    }

    means = np.array(
        [
            rng.choice(garden_prices, (20_000, 30)).mean(axis=1)
            for garden_prices in prices
        ]
    )
    ranks = 1 + (means[None] > means[:, None]).sum(axis=1)
    for garden, garden_ranks in zip(mean_prices, ranks, strict=True):
        row = intervals[garden]
        assert row.share_as_good == pytest.approx(
            (garden_ranks <= row.price_rank).mean(), abs=0.05
        )
        assert (
            (garden_ranks >= row.rank_low) & (garden_ranks <= row.rank_high)
        ).mean() >= 0.88
    assert (intervals["CLEAR FIRST"].rank_high, intervals["CLEAR LAST"].rank_low) == (
        1,
        6,
    )
