"""Corpus table schemas and readers, plus helpers for DataFrames with caller-defined columns."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    inline,
    lit,
    octet_length,
    zeroifnull,
)

from leafleague.sources.files import Folder
from leafleague.sources.tables import SourceLike, as_source

MAX_BROADCAST_BYTES = 64 * 2**20

_ROW_BYTES = 64
_LEAST_TASK_BYTES = 2 * 2**20
_BLOCK_BYTES = 128 * 2**20

# Required columns and their types for each table. Extra columns are allowed.
CORPUS_TABLES = {
    "documents": {"doc_id": "bigint", "text": "string", "source": "string"},
    "labels": {"doc_id": "bigint", "quality": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "redirects": {"url": "string", "target": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}


def load_table(spark: SparkSession, data: SourceLike, table: str) -> DataFrame:
    """Load a corpus table with all its columns.

    Spark reads a single-block file in one task, so a table stored as one such file is repartitioned
    across the available cores.
    """
    source = as_source(data)
    df = source.load(spark, table)
    if (
        source.format == "table"
        or not (file := Folder(spark, source.path(table))).is_file()
    ):
        return df
    size_bytes = file.size_of(".")
    num_partitions = min(
        size_bytes // _LEAST_TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes <= _BLOCK_BYTES
        else df
    )


def read_corpus(
    spark: SparkSession, data: SourceLike, table: str, *columns: str
) -> DataFrame:
    """Read the given corpus columns (by default, all declared ones), cast to their declared types."""
    schema = CORPUS_TABLES[table]
    df = load_table(spark, data, table)
    return df.select(*(F.col(name).cast(schema[name]) for name in columns or schema))


def read_texts(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Read the `doc_id` and `text` of every document."""
    return read_corpus(spark, data, "documents", "doc_id", "text")


def with_struct_fields(
    rows: DataFrame, struct_col: Column, field_names: Collection[str]
) -> DataFrame:
    """Expand a struct's fields into columns, replacing existing columns with the same names.

    Unlike a projection, a generator is not inlined into downstream filters, so `struct_col` is
    evaluated only once.
    """
    other_cols = [
        F.col(_quote_identifier(name)) for name in rows.drop(*field_names).columns
    ]
    return rows.select(*other_cols, inline(array(struct_col)).alias(*field_names))


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Mark a staged table for broadcast if it measures no more than `MAX_BROADCAST_BYTES`.

    A row may have a few numbers, and string columns of any length.
    """
    string_cols = (
        F.col(_quote_identifier(name))
        for name, dtype in rows.dtypes
        if dtype == "string"
    )
    row_bytes = sum(
        (zeroifnull(octet_length(col)) for col in string_cols), lit(_ROW_BYTES)
    )
    size_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(rows) if size_bytes <= MAX_BROADCAST_BYTES else rows


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
