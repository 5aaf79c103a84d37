"""Staging of intermediate tables in the shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import contextlib
import functools
import re
import uuid
from collections.abc import Iterator
from contextvars import ContextVar

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leafleague.sources.files import Folder

SMALL_INPUT_CONF_KEY = "spark.leafleague.smallInputBytes"
SMALL_INPUT_BYTES = 16 * 2**20

_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under `spark.checkpoint.dir` that lasts as long as the application."""
    folder = _block_folder.get() or _get_run_folder(spark, _get_shared_folder(spark))
    return f"{folder}/{prefix}-{uuid.uuid4().hex}"


@contextlib.contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data written inside a `with` block when the block exits.

    Required for long-running applications. DataFrames built inside the block are invalid afterwards.
    """
    run_folder = Folder(spark, _get_run_folder(spark, _get_shared_folder(spark)))
    with run_folder.temporary_subfolder("block") as folder:
        token = _block_folder.set(folder)
        try:
            yield
        finally:
            _block_folder.reset(token)


def stage(rows: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Materialise a DataFrame to scratch storage and read it back, optionally with another schema.

    This truncates lineage. It also helps joins: Spark gets accurate size statistics and can split
    skewed partitions on the other side, which it does not do when joining directly to an aggregation.
    """
    path = scratch_path(rows.sparkSession, "staged")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(schema or rows.schema).parquet(path)


def stage_if_large(rows: DataFrame) -> DataFrame:
    """Stage a DataFrame, unless its input is too small for recomputation or skew to matter."""
    return rows if has_small_input(rows) else stage(rows)


def has_small_input(rows: DataFrame) -> bool:
    """Return whether every source table in the DataFrame's plan is small enough for a single task.

    Only file size statistics are used, so no job is triggered. A source of unknown size counts as large.
    """
    threshold_bytes = int(
        rows.sparkSession.conf.get(SMALL_INPUT_CONF_KEY, str(SMALL_INPUT_BYTES))
    )
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return all(
        leaf_nodes.apply(i).stats().sizeInBytes() < threshold_bytes
        for i in range(leaf_nodes.size())
    )


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    # Local mode runs in a single process, so Spark's own temporary directory is sufficient.
    return SparkFiles.getRootDirectory()


@functools.lru_cache(maxsize=8)
def _get_run_folder(spark: SparkSession, shared_folder: str) -> str:
    return Folder(spark, shared_folder).subfolder_until_exit("leafleague")
