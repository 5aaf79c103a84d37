"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from leafleague import Period
from leafleague.operators import graph, routing
from leafleague.operators.amendments import apply_amendments
from leafleague.operators.names import with_canonical_names
from leafleague.operators.tally import tally_transactions
from leafleague.plans import archive, estimates, leagues, market, reports
from leafleague.plans.reports.duckdb_sql import SEGMENT_ROUTING
from leafleague.segments import read_standard_reports
from leafleague.sources.scratch import SMALL_INPUT_CONF_KEY
from leafleague.sources.tables import read_table, read_transactions
from tests.support import (
    assert_matches_sql,
    create_df,
    get_physical_plan,
    settings,
    written_plans,
)

LAZY_JOBS = [
    *(
        getattr(package, name)
        for package in (leagues, market, estimates)
        for name in package.__all__
    ),
    archive.sheet_numeric_cleaning,
    reports.report_header,
]
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}


def test_pack_aggregation_uses_one_pruned_scan_with_pushdown_and_one_shuffle(
    spark, sample_data
):
    segments = read_standard_reports(spark, sample_data, Period(to_week=56))
    plan = get_physical_plan(
        tally_transactions(read_transactions(spark, sample_data), segments)
    )

    (scan,) = (
        line for line in plan.splitlines() if "sale_transactions.parquet" in line
    )
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*) ReadSchema: (.*)", scan
    ).groups()
    assert all(
        f"In({column}," in pushed_filters
        for column in ["season", *routing.CODE_COLUMNS]
    )
    assert "LessThanOrEqual(sale_no,4)" in pushed_filters
    assert read_schema.count(":") == 10
    assert "BroadcastHashJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan


def test_routing_does_not_shuffle_transactions(spark, sample_data):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        reports.segment_routing(spark, sample_data)
    )


@pytest.mark.parametrize("limit", ["MAX_BROADCAST_SEGMENTS", "MAX_BROADCAST_KEYS"])
def test_segments_above_limit_are_not_broadcast(spark, odd_data, monkeypatch, limit):
    monkeypatch.setattr(routing, limit, 3)
    routed_df = reports.segment_routing(spark, odd_data)
    assert "Broadcast" not in get_physical_plan(routed_df)
    assert_matches_sql(routed_df, SEGMENT_ROUTING, odd_data)


@pytest.mark.parametrize("job", [leagues.sale_top_gardens, market.buyer_concentration])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_data, job):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(job(spark, sample_data))
    )


@pytest.mark.parametrize(("broadcast_limit", "shuffles"), [(1000, 0), (0, 2)])
@pytest.mark.usefixtures("as_if_large")
def test_graph_iteration_does_not_shuffle_edges(
    spark, monkeypatch, broadcast_limit, shuffles
):
    monkeypatch.setattr(graph, "MAX_BROADCAST_NODES", broadcast_limit)
    edges_df = spark.range(1000).selectExpr(
        "id % 10 AS source", "id % 7 AS target", "1D AS weight"
    )
    nodes_df = spark.range(10).selectExpr("id AS node", "100 AS degree", "2D AS value")

    with graph.Links(edges_df, nodes_df) as partitioned_edges:
        received_df = partitioned_edges.spread(nodes_df)
        # Only the node values joined to the edges and the per-target sums may be shuffled.
        shuffle_keys = re.findall(
            r"Exchange hashpartitioning\((.*)\), ENSURE_REQ",
            get_physical_plan(received_df),
        )
        assert (
            len([keys for keys in shuffle_keys if "shard" in keys or "target" in keys])
            == shuffles
        )
        assert sum(amount for _, amount in received_df.collect()) == 2000


@pytest.mark.usefixtures("as_if_large")
def test_apply_amendments_uses_skew_join_for_hot_lot_id(spark, odd_data):
    amendments_df = read_table(spark, odd_data, "lot_amendments")
    lots_df = spark.range(300_000).selectExpr(
        "if(id % 2 = 0, -1, id) AS lot_id", "uuid() AS centre"
    )
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        merged_df = apply_amendments(lots_df, amendments_df).selectExpr("max(centre)")
        merged_df.collect()
    assert "skew=true" in get_physical_plan(merged_df)


@pytest.mark.usefixtures("as_if_large")
def test_name_canonicalization_uses_skew_join_for_hot_garden(spark):
    lots_df = spark.range(300_000).selectExpr(
        "if(id % 2 = 0, 'hot', string(id))", "uuid()"
    )
    variants_df = create_df(
        spark, [("hot", "HOT")], "garden_mdm string, main_name string"
    )
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        renamed_df = with_canonical_names(
            lots_df.toDF("garden_mdm", "centre"), variants_df
        )
        counts_df = renamed_df.selectExpr("count_if(garden_mdm = 'HOT')", "max(centre)")
        assert counts_df.collect()[0][0] == 150_000
    assert "skew=true" in get_physical_plan(counts_df)


def test_edges_of_hot_target_are_salted(spark, monkeypatch):
    monkeypatch.setattr(graph, "LINKS_PER_SHARD", 50)
    monkeypatch.setattr(graph, "MIN_LINKS_PER_PARTITION", 1)
    edges_df = spark.range(1000).selectExpr(
        "id AS source", "0L AS target", "1D AS weight"
    )
    nodes_df = spark.range(1000).selectExpr("id AS node", "1 AS degree", "2D AS value")
    with graph.Links(edges_df, nodes_df) as partitioned_edges:
        received_df = partitioned_edges.spread(nodes_df)
        assert re.search(
            r"hashpartitioning\(.*pmod\(xxhash64\(source",
            get_physical_plan(received_df),
        )
        assert received_df.collect() == [(0, 2000)]


def test_large_pack_computes_league_sizes_once(spark, sample_data):
    with settings(spark, {SMALL_INPUT_CONF_KEY: "0"}), written_plans() as plans:
        reports.report_pack(spark, sample_data)
    # Two staging writes (aggregates and metrics) and three outputs (rows, headers and run log).
    assert len(plans) == 5


@pytest.mark.usefixtures("as_if_large")
def test_cleaning_reads_full_rows_only_within_period(spark, sample_data):
    with written_plans() as plans:
        reports.cleaned_report_pack(spark, sample_data)
    scan_pattern = r"FileScan parquet \[(.*?)\].*sale_transactions.parquet.*PushedFilters: (.*) ReadSchema"
    scans = re.findall(scan_pattern, "\n".join(plans))
    (unfiltered_scan_columns,) = (
        columns
        for columns, pushed_filters in scans
        if "In(season," not in pushed_filters
    )
    assert len(unfiltered_scan_columns.split(",")) == 7
    assert sum("buyer_mdm" in columns for columns, _ in scans) == 1


def test_dimensions_are_aggregated_before_unpivot(spark, sample_data):
    plan = get_physical_plan(leagues.dimension_leagues(spark, sample_data))
    operators = re.findall("Expand|Aggregate|FileScan", plan)
    assert (
        operators.count("FileScan")
        == " ".join(operators).count("Aggregate FileScan")
        == 4
    )


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda job: job.__name__)
def test_plan_has_no_python_udf_cross_join_or_single_partition(spark, sample_data, job):
    plan = get_physical_plan(job(spark, sample_data))
    assert not re.search("EvalPython|Cartesian|NestedLoop|SinglePartition", plan)
