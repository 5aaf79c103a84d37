"""SparkSession helpers and default configuration for the library's jobs."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

SPARK_CONF = {
    # One garden or buyer can account for a large share of rows, so always split skewed join partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are aggregated over a few thousand groups; avoid a needless sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Streaming state for running totals grows with the number of gardens, so keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A report pack runs many short stages; cache their generated code for the next batch or edition.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to `spark-submit`."""
    conf = (
        SparkConf()
        .setAppName("leafleague")
        .setAll([*{**SPARK_CONF, **(settings or {})}.items()])
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions, before AQE coalescing."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, func: Callable, arg_tuples: Collection[tuple]
) -> list:
    """Call `func` with each argument tuple in its own thread, so its Spark jobs run concurrently."""
    with ThreadPoolExecutor(len(arg_tuples)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), *args)
            for args in arg_tuples
        ]
        return [future.result() for future in futures]
