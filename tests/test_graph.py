"""Tests for connected components and value propagation along graph edges."""

import random

import pytest

from leafleague.operators import graph
from leafleague.plans import models
from leafleague.plans.models import duckdb_sql
from tests.support import (
    assert_matches_sql,
    write_input_files,
    create_df,
    lot,
    collect_sorted,
)


def test_long_path_star_and_cycle_each_form_one_component(spark):
    path_nodes = random.Random(0).sample(range(2000), 2000)
    edges = list(zip(path_nodes, path_nodes[1:], strict=False))
    edges += [(5000, 5001 + leaf) for leaf in range(500)]
    edges += [(9000 + i, 9000 + (i + 1) % 7) for i in range(7)] * 2 + [(9000, 9000)]

    components_df = graph.connected_components(
        create_df(spark, edges, "a bigint, b bigint")
    )

    nodes_by_component = {}
    for node, component in collect_sorted(components_df):
        nodes_by_component.setdefault(component, []).append(node)
    expected = [range(2000), range(5000, 5501), range(9000, 9007)]
    assert sorted(nodes_by_component.values()) == [list(nodes) for nodes in expected]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_garden_and_owner_with_same_name_are_distinct_nodes(spark, tmp_path):
    garden_owners = [
        ("C", "X"),
        ("B", "X"),
        ("B", "Y"),
        ("D", "Y"),
        ("X", None),
        ("Y", ""),
        ("E", "B"),
        ("", "X"),
    ]
    lots = [
        lot(garden, 1, 1, seller_group=owner)
        for garden, owner in [*garden_owners, ("", "B")]
    ]
    assert collect_sorted(
        models.ownership_families(
            spark, write_input_files(tmp_path, sale_transactions=lots)
        )
    ) == [
        ("B", "B", 3, 2),
        ("C", "B", 3, 2),
        ("D", "B", 3, 2),
        ("E", "E", 1, 1),
        ("X", "X", 1, 0),
        ("Y", "Y", 1, 0),
    ]


@pytest.fixture
def too_many_nodes_to_broadcast(as_if_large, monkeypatch):
    monkeypatch.setattr(graph, "MAX_BROADCAST_NODES", 0)
    monkeypatch.setattr(graph, "LINKS_PER_SHARD", 5)


@pytest.mark.usefixtures("too_many_nodes_to_broadcast")
def test_influence_scores_match_sql_with_sharded_edges(spark, odd_data):
    scores_df = models.trade_network_influence(spark, odd_data)
    assert_matches_sql(scores_df, duckdb_sql.TRADE_NETWORK_INFLUENCE, odd_data)
