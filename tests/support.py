"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import contextlib
import io
import itertools
import math
import os
import re
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leafleague.sources.schemas import INPUT_TABLES
from leafleague.sources.store import Store

Record = dict[str, Any]

QTY, VALUE = "decimal(28,3)", "decimal(28,2)"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "decimal(18,3)": pa.decimal128(18, 3),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_DUCKDB_TYPES = {"varchar": "string", "timestamp": "timestamp_ntz", "integer": "int"}
_CRASH_MESSAGE = "simulated crash"
_lot_ids = itertools.count(1_000_000)


def lot(
    garden: str | None, weight: Any, value: Any, season: int | None = 2025, **more: Any
) -> Record:
    """Build a transaction that matches the AS EST report filters; `more` overrides fields."""
    return {
        "lot_id": next(_lot_ids),
        "season": season,
        "fin_year": season and f"{season}-{(season + 1) % 100}",
        "sale_no": 14,
        "centre": "KOL",
        "area": "AS",
        "category": "CTC",
        "est_blf": "EST",
        "garden_mdm": garden,
        "grade_mdm": "BP",
        "buyer_mdm": "BUYER",
        "total_weight": None if weight is None else Decimal(str(weight)),
        "sale_value": None if value is None else Decimal(str(value)),
        "sold_at": datetime(2025, 4, 1, 10),
        "loaded_at": datetime(2025, 4, 1, 11),
        **more,
    }


def lot_at_price(
    garden: str | None, weight: Any, price: int, season: int = 2025, **more: Any
) -> Record:
    """Build a transaction like `lot`, deriving its value from a price per kilogram."""
    return lot(garden, weight, Decimal(str(weight)) * price, season, **more)


def make_amendment(
    number: int, transaction: Record, kind: str | None = "upsert", **more: Any
) -> Record:
    """Build an amendment timestamped at the lot's `loaded_at`; `more` overrides fields."""
    return {
        **transaction,
        "amendment_id": number,
        "change_kind": kind,
        "amended_at": transaction["loaded_at"],
        **more,
    }


def segment(number: int = 1, name: str = "AS EST", **more: Any) -> Record:
    """Build a `report_segments` row with the AS EST defaults; `more` overrides fields."""
    return {
        "segment_no": number,
        "segment": name,
        "areas": ["AS"],
        "centres": ["KOL", "GUW"],
        "categories": ["CTC"],
        "est_blfs": ["EST"],
        "cutoff": Decimal(10000),
        "cutoff_label": "10000",
        "width_pad": 2,
        **more,
    }


def make_request(number: int, name: str | None = "asked", **more: Any) -> Record:
    """Build a `report_requests` row for the standard AS EST report; `more` overrides fields."""
    period = {"cur_season": 2025, "prev_season": 2024, "from_week": 14, "to_week": 21}
    return {**segment(), "request_id": number, "report_name": name, **period, **more}


def write_input_files(data_dir: Path, **tables: Iterable[Record]) -> str:
    """Append one Parquet file to each named input table, with a later mtime than existing files."""
    for table, rows in tables.items():
        schema = pa.schema(
            {name: _ARROW_TYPES[dtype] for name, dtype in INPUT_TABLES[table].items()}
        )
        table_dir = data_dir / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        temp_path = table_dir / "_unfinished"
        pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_path)
        mtime = datetime(2026, 1, 1).timestamp() + 60 * file_index
        os.utime(temp_path, (mtime, mtime))
        temp_path.rename(table_dir / f"delivery-{file_index}.parquet")
    return str(data_dir)


def create_df(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """Create a small JVM-backed DataFrame, so that reading it does not start a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only the given columns."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order: doubles to nine significant digits, others exactly."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            itertools.starmap(_values_match, zip(actual_row, expected_row, strict=True))
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_result(df: DataFrame, schema: str, *expected: Sequence) -> None:
    """Assert that a DataFrame has the expected column names, column types and rows."""
    assert df.schema.simpleString() == StructType.fromDDL(schema).simpleString()
    assert_same_rows(collect_sorted(df), expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that a DataFrame matches a DuckDB query on the same tables; return the row count."""
    expected = connect_duckdb(data_dir).execute(sql)
    assert _normalize_column_types(df.dtypes) == _normalize_column_types(
        expected.description
    )
    rows = collect_sorted(df)
    assert_same_rows(rows, expected.fetchall())
    return len(rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, without truncating scan metadata."""
    with (
        settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}),
        contextlib.redirect_stdout(io.StringIO()) as stdout,
    ):
        df.explain()
    return stdout.getvalue()


def count_shuffled_rows(collected_df: DataFrame) -> int:
    """Return the rows shuffled by an already collected DataFrame, to three significant digits."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        collected_df.explain("formatted")
    counts = re.findall(r"ShuffleQueryStage .*rowCount=([^),]+)", stdout.getvalue())
    return round(sum(map(float, counts)))


@contextlib.contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every write in the block, including staged tables."""
    plans = []
    get_writer = ClassicDataFrame.write.fget
    lock = threading.Lock()

    def capture_plan(df: DataFrame) -> Any:
        with lock:
            plans.append(get_physical_plan(df))
        return get_writer(df)

    with mock.patch.object(ClassicDataFrame, "write", property(capture_plan)):
        yield plans


@contextlib.contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session config values and restore them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def crash_before_commit(number: int) -> contextlib.AbstractContextManager:
    """Inject and expect a crash just before a job's n-th commit, after its files are written."""
    commit = Store.commit
    call_counter = itertools.count(1)

    def commit_or_crash(*args: Any, **kwargs: Any) -> None:
        if next(call_counter) == number:
            raise OSError(_CRASH_MESSAGE)
        commit(*args, **kwargs)

    return _expect_commit_crash(commit_or_crash)


def crash_after_commit() -> contextlib.AbstractContextManager:
    """Inject and expect a crash immediately after a job's first commit."""
    commit = Store.commit

    def commit_and_crash(*args: Any, **kwargs: Any) -> None:
        commit(*args, **kwargs)
        raise OSError(_CRASH_MESSAGE)

    return _expect_commit_crash(commit_and_crash)


@contextlib.contextmanager
def _expect_commit_crash(commit: Callable) -> Iterator[None]:
    with (
        mock.patch.object(Store, "commit", commit),
        pytest.raises((OSError, StreamingQueryException), match=_CRASH_MESSAGE),
    ):
        yield


def _normalize_column_types(columns: Iterable[Sequence]) -> list[tuple[str, str]]:
    """Return (name, Spark type) pairs, ignoring decimal precision because sums widen it."""
    dtypes = (
        (name, re.sub(r"\(\d+,", "(_,", str(dtype).lower()))
        for name, dtype, *_ in columns
    )
    return [(name, _DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in dtypes]


def _values_match(ours: Any, theirs: Any) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs


def _sort_rows(rows: Iterable[Sequence]) -> list:
    def sort_key(row: Sequence) -> list:
        rounded = (
            float(f"{value:.7g}") if isinstance(value, float) else value
            for value in row
        )
        return [(value is not None, value) for value in rounded]

    return sorted(rows, key=sort_key)
