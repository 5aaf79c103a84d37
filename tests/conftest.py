"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from leafleague import build_session
from leafleague.operators import graph, joins
from leafleague.operators.ordering import WINDOW_ROWS_SETTING
from leafleague.sources.scratch import SMALL_INPUT_CONF_KEY
from tests.odd_market import make_edge_case_tables
from tests.support import write_input_files, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # A time zone with daylight saving exposes unintended timestamp conversions.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Directory containing all input tables, with about 30,000 transactions."""
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def larger_data() -> str:
    """Dataset ten times the sample size, for estimates and models that need more data to be accurate."""
    return _data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small input tables containing edge-case rows."""
    return write_input_files(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def no_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory with segments and requests configured, but no transactions or saved data."""
    tables = {
        name: rows if "report" in name else []
        for name, rows in make_edge_case_tables().items()
    }
    return write_input_files(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def output(tmp_path: Path) -> str:
    """Path to an output directory that does not exist yet."""
    return str(tmp_path / "out put")


@pytest.fixture
def run(spark: SparkSession, tmp_path: Path) -> Callable:
    """Return a function that runs a job on the given lots and any tables passed by keyword."""
    return lambda job, *lots, **tables: job(
        spark, write_input_files(tmp_path, sale_transactions=lots, **tables)
    )


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force the query plans used for large inputs, with data spread over many partitions."""
    large_input_conf = {
        SMALL_INPUT_CONF_KEY: "0",
        WINDOW_ROWS_SETTING: "0",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    monkeypatch.setattr(graph, "MIN_LINKS_PER_PARTITION", 1)
    with settings(spark, large_input_conf):
        yield


@pytest.fixture
def too_many_ids(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Force the query plans used when lot ID lists are too large to broadcast."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 8)
    with settings(
        spark, {SMALL_INPUT_CONF_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "1"}
    ):
        yield


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
