"""Atomic commits for a job's output tables.

Spark writes every result to a staging area, and a small commit file then lists the folders that
make up each table::

    <root>/<table>/write=<id>/<partition folders>/part-...    current rows only
    <root>/_commits/<number>.json
    <root>/_drafts/...                 staged, uncommitted writes
    <root>/_superseded/<number>/...    data replaced by that commit

If a job stops before committing, the previous output remains current. The commit file also lists
the folders to move in and out; if a job stops partway through those moves, they are completed the
next time the store is opened. Tables committed together are therefore always consistent. Nothing
is overwritten or deleted. A store supports one writer at a time.
"""

from __future__ import annotations

import collections
import contextlib
import functools
import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from leafleague.session import run_concurrently
from leafleague.sources.files import Folder
from leafleague.sources.schemas import Columns, to_ddl
from leafleague.sources.scratch import has_small_input, scratch_path

_log = logging.getLogger(__name__)

# RFC 4180 CSV options under which any string round-trips unchanged.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

DRAFTS, SUPERSEDED = "_drafts", "_superseded"
MAX_FOLDERS_PER_PART = 8
OPEN_FILES_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 32

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True, eq=False)
class Table:
    """Schema and storage layout of an output table.

    `partition_by` names integer partition columns; each partition can be replaced independently.
    `order_by` sets the sort order of the rows in a partition's files. `gather_by` rebalances on the
    given columns, clustering rows with equal values into evenly sized files. With `few_parts`, a
    task writes to all partitions concurrently instead of first sorting its rows by partition.
    A `Store` always writes Parquet, using the session's codec unless `compression` is set; `format`
    applies only to tables written by a `Publisher`.
    """

    name: str
    columns: Columns
    partition_by: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()
    gather_by: tuple[str, ...] = ()
    format: str = "parquet"
    compression: str | None = None
    few_parts: bool = False

    def part(self, *values: int | None) -> str:
        """Return the partition path for the given partition values."""
        return "/".join(
            f"{column}={_NULL_PARTITION if value is None else value}"
            for column, value in zip(self.partition_by, values, strict=True)
        )

    def typed(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns and cast them to their declared types."""
        return rows.selectExpr(
            *(
                f"CAST({name} AS {data_type})"
                for name, data_type in self.columns.items()
            )
        )


@dataclass(frozen=True)
class TableFiles:
    """A table's data folders, relative to the store's root."""

    table: Table
    folders: tuple[str, ...]

    @property
    def parts(self) -> set[str]:
        """The partitions that have rows in these folders."""
        return {_get_partition_path(folder) for folder in self.folders}

    def within(self, partitions: Collection[str]) -> TableFiles:
        """Return only the folders in the given partitions."""
        return TableFiles(
            self.table,
            tuple(f for f in self.folders if _get_partition_path(f) in partitions),
        )

    def without(self, partitions: Collection[str]) -> TableFiles:
        """Return all folders except those in the given partitions."""
        return self.within(self.parts.difference(partitions))

    def __add__(self, other: TableFiles) -> TableFiles:
        return TableFiles(self.table, self.folders + other.folders)


class Store:
    """A job's output folder, as of its latest commit.

    Without a `root`, the output goes to scratch storage and lasts as long as the application.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self._folder = Folder(spark, root or scratch_path(spark, "output"))
        self.root = self._folder.path
        commit_files = self._folder.find("_commits/*.json")
        self._commit = {"number": 0, "tables": {}, "notes": {}}
        if commit_files:
            self._commit = json.loads(self._folder.read_text(commit_files[-1]))
        self._drafted: set[str] = set()
        self._complete_moves()

    @property
    def notes(self) -> Mapping[str, Any]:
        """Metadata that jobs recorded with their commits, such as the last batch applied."""
        return self._commit["notes"]

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been committed, even if empty."""
        return table.name in self._commit["tables"]

    def files(self, table: Table) -> TableFiles:
        """Return a table's committed folders."""
        return TableFiles(table, self.folders(table.name))

    def folders(self, name: str) -> tuple[str, ...]:
        """Return the named table's committed folders, relative to the root."""
        return tuple(self._commit["tables"].get(name, ()))

    def read(self, source: Table | TableFiles) -> DataFrame:
        """Read a committed table, or specific folders, using the table's declared schema."""
        files = self.files(source) if isinstance(source, Table) else source
        table = files.table
        folders_by_base_dir = {
            self.root: self.folders(table.name),
            f"{self.root}/{DRAFTS}": self._drafted,
        }
        if missing_folders := set(files.folders).difference(
            *folders_by_base_dir.values()
        ):
            raise FileNotFoundError(
                f"{self.root}/{min(missing_folders)} has been superseded."
            )
        scans = [
            self.spark.read.schema(to_ddl(table.columns))
            .option("basePath", f"{base_dir}/{table.name}")
            .parquet(*(f"{base_dir}/{path}" for path in paths))
            .selectExpr(*table.columns)
            for base_dir, available_folders in folders_by_base_dir.items()
            if (paths := _collapse_paths(files.folders, available_folders))
        ]
        return (
            functools.reduce(DataFrame.union, scans)
            if scans
            else create_empty_df(self.spark, table)
        )

    def read_in_order(self, source: Table | TableFiles) -> DataFrame:
        """Like `read`, but sorted by the table's `partition_by` and then `order_by` columns."""
        table = source if isinstance(source, Table) else source.table
        return self.read(source).orderBy(*table.partition_by, *table.order_by)

    def write(self, table: Table, rows: DataFrame) -> TableFiles:
        """Write rows to the staging area. Readers do not see them until they are committed."""
        write_dir = f"{DRAFTS}/{table.name}/write=v{self._commit['number'] + 1}-{uuid.uuid4().hex}"
        writer = _apply_write_layout(rows, table).write.partitionBy(*table.partition_by)
        with (
            _concurrent_partition_writers(rows.sparkSession)
            if table.few_parts
            else contextlib.nullcontext()
        ):
            writer.parquet(f"{self.root}/{write_dir}", compression=table.compression)
        leaf_dirs = self._folder.find(
            "/".join([write_dir, *(f"{c}=*" for c in table.partition_by)])
        )
        folders = tuple(leaf_dir.removeprefix(f"{DRAFTS}/") for leaf_dir in leaf_dirs)
        self._drafted.update(folders)
        return TableFiles(table, folders)

    def write_all(self, tables: Mapping[Table, DataFrame]) -> list[TableFiles]:
        """Write several independent tables concurrently."""
        return run_concurrently(self.spark, self.write, tables.items())

    def commit(
        self,
        *replace: TableFiles,
        append: Iterable[TableFiles] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically commit table replacements, appends and metadata.

        DataFrames that read the staged or replaced folders are invalid afterwards.
        """
        updates = [*replace, *(self.files(files.table) + files for files in append)]
        commit_no = self._commit["number"] + 1
        new_folders = {folder for update in updates for folder in update.folders}
        old_folders = {
            folder for update in updates for folder in self.folders(update.table.name)
        }
        superseded_paths = _collapse_paths(old_folders - new_folders, old_folders)
        staged_paths = _collapse_paths(new_folders, self._drafted)
        commit = {
            "number": commit_no,
            "tables": self._commit["tables"]
            | {update.table.name: update.folders for update in updates},
            "notes": {**self.notes, **(notes or {})},
            "moves": [
                *(
                    (path, f"{SUPERSEDED}/{commit_no}/{path}")
                    for path in superseded_paths
                ),
                *((f"{DRAFTS}/{path}", path) for path in staged_paths),
            ],
        }
        self._folder.add_text(f"_commits/{commit_no:010d}.json", json.dumps(commit))
        self._commit, self._drafted = commit, self._drafted - new_folders
        self._complete_moves()
        table_names = ", ".join(update.table.name for update in updates)
        _log.info("Commit %d in %s: %s.", commit_no, self.root, table_names)

    def unused_folders(self) -> list[str]:
        """List the write directories superseded or abandoned up to the latest commit, oldest first.

        A cleanup job can safely delete them.
        """
        write_dirs = self._folder.find(f"{{{DRAFTS},{SUPERSEDED}/*}}/*/write=v*")
        return [
            f"{self.root}/{write_dir}"
            for write_dir in sorted(write_dirs, key=_parse_commit_number)
            if _parse_commit_number(write_dir) <= self._commit["number"]
        ]

    def write_compacted(self, files: TableFiles) -> TableFiles:
        """Compact each partition to at most `MAX_FOLDERS_PER_PART` folders, ready to commit.

        A partition's newest folders are merged, stopping at the first older folder that exceeds
        their combined size, so large old folders are rarely rewritten.
        """
        folders_by_partition = collections.defaultdict(list)
        for folder in files.folders:
            folders_by_partition[_get_partition_path(folder)].append(folder)
        to_compact = []
        for folders in (
            group
            for group in folders_by_partition.values()
            if len(group) > MAX_FOLDERS_PER_PART
        ):
            sizes = [
                self._folder.size_of(
                    f"{DRAFTS}/{path}" if path in self._drafted else path
                )
                for path in folders
            ]
            start = MAX_FOLDERS_PER_PART - 1
            while start and sizes[start - 1] <= sum(sizes[start:]):
                start -= 1
            to_compact += folders[start:]
        if not to_compact:
            return files
        df = self.read(TableFiles(files.table, tuple(to_compact)))
        unchanged_files = TableFiles(
            files.table, tuple(path for path in files.folders if path not in to_compact)
        )
        return unchanged_files + self.write(
            files.table, df.hint("rebalance", *files.table.partition_by)
        )

    def write_merged(
        self,
        table: Table,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> TableFiles:
        """Merge `rows` into the table and return the resulting files, ready to commit.

        Only partitions with both existing and new rows are read and passed to `merge_fn(existing, new)`.
        """
        existing_files = self.files(table)
        new_files = self.write(table, rows)
        shared_partitions = existing_files.parts & new_files.parts
        files = existing_files.without(shared_partitions) + new_files.without(
            shared_partitions
        )
        if shared_partitions:
            merged_df = merge_fn(
                self.read(existing_files.within(shared_partitions)),
                self.read(new_files.within(shared_partitions)),
            )
            files += self.write(table, merged_df)
        return files

    def _complete_moves(self) -> None:
        moves = self._commit.get("moves", ())
        if moves and self._folder.exists(moves[-1][0]):
            for src, dst in moves:
                self._folder.move(src, dst)


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create an empty DataFrame with the table's schema."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in table.columns.items()
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def committed_paths(spark: SparkSession, path: str) -> list[str] | None:
    """Return the committed data paths if `path` is `<root>/<table>` of a store, otherwise None."""
    root, table_name = Folder(spark, path).path.rsplit("/", 1)
    if not Folder(spark, f"{root}/{DRAFTS}/{table_name}").exists():
        return None
    committed_folders = Store(spark, root).folders(table_name)
    if not committed_folders:
        raise FileNotFoundError(f"No rows have been committed to {path}.")
    return [f"{root}/{folder}" for folder in committed_folders]


def _apply_write_layout(rows: DataFrame, table: Table) -> DataFrame:
    rows = table.typed(rows)
    if table.gather_by:
        return rows.hint("rebalance", *table.gather_by)
    if not table.order_by:
        return rows
    sort_cols = [*table.partition_by, *table.order_by]
    if table.partition_by and has_small_input(rows):
        # Each partition fits in one file, so skip the sampling pass of a global sort.
        return rows.repartition(*table.partition_by).sortWithinPartitions(*sort_cols)
    return rows.orderBy(*sort_cols)


@contextlib.contextmanager
def _concurrent_partition_writers(spark: SparkSession) -> Iterator[None]:
    """Let each task keep one file open per partition, unless the session already sets a limit.

    Spark has no writer option for this. The setting is restored afterwards: beyond the limit, Spark
    sorts a task's remaining rows by partition only, which could break a sorted table's row order.
    """
    previous_limit = spark.conf.get(OPEN_FILES_CONF_KEY)
    if int(previous_limit) > 0:
        yield
        return
    spark.conf.set(OPEN_FILES_CONF_KEY, MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_CONF_KEY, previous_limit)


def _collapse_paths(
    requested: Collection[str], available: Collection[str]
) -> list[str]:
    """Return the requested folders that are available, collapsing fully selected write directories."""
    requested = set(requested)
    partial_write_dirs = {
        _get_write_dir(folder) for folder in available if folder not in requested
    }
    selected = requested.intersection(available)
    return sorted(
        {
            (
                folder
                if _get_write_dir(folder) in partial_write_dirs
                else _get_write_dir(folder)
            )
            for folder in selected
        }
    )


def _get_write_dir(folder: str) -> str:
    return "/".join(folder.split("/")[:2])


def _get_partition_path(folder: str) -> str:
    _table, _write, *partition_dirs = folder.split("/")
    return "/".join(partition_dirs)


def _parse_commit_number(write: str) -> int:
    return int(write.partition("/write=v")[2].partition("-")[0])
