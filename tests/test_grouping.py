"""Tests that high-cardinality aggregation avoids in-memory partition buffering and key skew."""

import re

import pytest
from pyspark.sql.functions import count

from leafleague.operators import grouping
from leafleague.plans import warehouse
from tests.support import lot, get_physical_plan, count_shuffled_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_summary_aggregates_after_single_shuffle_sized_by_row_count(
    spark, run, monkeypatch
):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 10)
    num_partitions = spark.sparkContext.defaultParallelism + 3
    summary_df = run(
        warehouse.sale_summary, *(lot(str(n), 1, 1) for n in range(10 * num_partitions))
    )

    plan_nodes = re.findall(
        "Aggregate|Exchange|FileScan", get_physical_plan(summary_df)
    )
    assert plan_nodes == ["Aggregate", "Aggregate", "Exchange", "FileScan"]
    assert summary_df.rdd.getNumPartitions() == num_partitions
    assert summary_df.count() == 10 * num_partitions


def test_skewed_key_is_aggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 500)
    df = spark.range(0, 5000, 1, 4).selectExpr("if(id < 100, id, NULL) AS garden")
    counts_df = grouping.aggregate_high_cardinality(df, ["garden"], lots=count("*"))

    rows = counts_df.collect()
    assert len(rows) == 101
    assert dict(rows) == {None: 4900, **dict.fromkeys(range(100), 1)}
    assert count_shuffled_rows(counts_df) == 104
