"""Publish reports to stable, named output directories.

Under the publish root, each named directory holds only the current version of one output::

    <root>/<name>/.../part-00000.csv
    <root>/_drafts/...        staged output that is still being written
    <root>/_superseded/...    previous versions; nothing is ever deleted

Reports are split by row number into files of `ROWS_PER_FILE` rows, so the files do not depend on
the query plan and no report has to go through a single task. Concatenated in file name order, the
files of a CSV report form one document with a single header row.
"""

from __future__ import annotations

import collections
import re
import uuid
from collections.abc import Callable, Collection, Mapping
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from leafleague.session import run_concurrently
from leafleague.sources.files import Folder
from leafleague.sources.schemas import to_ddl
from leafleague.sources.scratch import scratch_path
from leafleague.sources.store import (
    CSV_OPTIONS,
    DRAFTS,
    SUPERSEDED,
    Table,
    create_empty_df,
)

ROWS_PER_FILE = 1_000_000

FolderResolver = Callable[[Table, int], str]

_PUBLISHED_MARKER = "_PUBLISHED"
_CSV_TEXT_OPTIONS = {**CSV_OPTIONS, "header": "false", "lineSep": "\n"}
_PAGE_PATH_PATTERN = re.compile(r"/_report=(-?\d+)/_page=(\d+)/")


def sanitize_folder_name(name: str) -> str:
    """Encode a name as one path segment that prevents path traversal and is not hidden from Spark."""
    return re.sub(
        r"^[._]|^$", lambda match: f"%{ord(match[0] or '\0'):02X}", quote(name, safe="")
    )


class Publisher:
    """Stage the tables of one publish run, then move them into place one name at a time.

    Without a `root`, the output goes to scratch storage and lasts as long as the application.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self._spark = spark
        self._folder = Folder(spark, root or scratch_path(spark, "handouts"))
        self.root = self._folder.path
        self._issue = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        self._draft = f"{DRAFTS}/{self._issue}"

    def add(
        self, tables: Mapping[Table, DataFrame], resolve_folder: FolderResolver
    ) -> None:
        """Stage each report's rows, in order, in the folder resolved from its table and number.

        A table's `partition_by` names the report number column. Its `order_by` names the 1-based
        row number column, unless it has one row per report. Reports that share a folder are ordered
        by report number.
        """
        run_concurrently(
            self._spark,
            self._add_table,
            [(*item, resolve_folder) for item in tables.items()],
        )

    def publish(self, names: Collection[str]) -> None:
        """Replace each named output with its staged version, or unpublish it if none is staged.

        Raises FileExistsError, before anything is changed, if a target path exists but was not
        created by a `Publisher`.
        """
        existing_names = [name for name in names if self._folder.exists(name)]
        for name in existing_names:
            if not self._folder.exists(f"{name}/{_PUBLISHED_MARKER}"):
                raise FileExistsError(f"{self.root}/{name} is not a published report.")
        for name in sorted(set(names)):
            staging_dir = f"{self._draft}/{name}"
            if has_rows := self._folder.exists(staging_dir):
                self._folder.add_text(f"{staging_dir}/{_PUBLISHED_MARKER}", self._issue)
            if name in existing_names:
                self._folder.move(name, f"{SUPERSEDED}/{self._issue}/{name}")
            if has_rows:
                self._folder.move(staging_dir, name)

    def names(self) -> list[str]:
        """Return the names of the published outputs."""
        return [
            marker.removesuffix(f"/{_PUBLISHED_MARKER}")
            for marker in self._folder.find(f"*/{_PUBLISHED_MARKER}")
        ]

    def read(self, table: Table, pattern: str) -> DataFrame:
        """Read the folders that match a glob pattern, using the table's declared schema."""
        folders = [f"{self.root}/{folder}" for folder in self._folder.find(pattern)]
        if not folders:
            return create_empty_df(self._spark, table)
        if table.format != "csv":
            return self._spark.read.schema(to_ddl(table.columns)).load(
                folders, table.format
            )
        (row_no_col,) = table.order_by
        string_schema = to_ddl(dict.fromkeys(table.columns, "string"))
        # Set nullValue to a sentinel no field contains, so only unquoted empty fields are read as null.
        reader = self._spark.read.schema(string_schema).options(
            **_CSV_TEXT_OPTIONS, nullValue=self._issue
        )
        return table.typed(reader.csv(folders).filter(col(row_no_col) != row_no_col))

    def _add_table(
        self, table: Table, rows: DataFrame, resolve_folder: FolderResolver
    ) -> None:
        temp_prefix = f"{self._draft}/_{table.name}"
        with self._folder.temporary_subfolder(temp_prefix) as path:
            writer = (
                _paginate(rows, table)
                .write.partitionBy("_report", "_page")
                .mode("append")
            )
            writer.options(**(_CSV_TEXT_OPTIONS if table.format == "csv" else {})).save(
                path, table.format
            )
            part_files = self._folder.find(f"{temp_prefix}-*/_report=*/_page=*/part-*")
            sorted_pages = sorted(
                (*map(int, _PAGE_PATH_PATTERN.search(file).groups()), file)
                for file in part_files
            )
            file_counts = collections.Counter()
            for report_no, _page, file in sorted_pages:
                folder = f"{self._draft}/{resolve_folder(table, report_no)}"
                self._folder.move(
                    file, f"{folder}/part-{file_counts[folder]:05d}.{table.format}"
                )
                file_counts[folder] += 1


def _paginate(rows: DataFrame, table: Table) -> DataFrame:
    (report_col,), (row_no_expr,) = table.partition_by, table.order_by or ("1L",)
    sort_key = expr(f"{row_no_expr} AS _place")
    output_rows = array(struct(sort_key, *table.columns))
    if table.format == "csv":
        string_cols = (col(name).cast("string").alias(name) for name in table.columns)
        header_cols = (lit(name).alias(name) for name in table.columns)
        data_row = struct(sort_key, *string_cols)
        header_row = struct(expr("0L AS _place"), *header_cols)
        output_rows = when(
            expr(row_no_expr) == 1, array(header_row, data_row)
        ).otherwise(array(data_row))
    page = expr(f"({row_no_expr} - 1) DIV {ROWS_PER_FILE} AS _page")
    return (
        table.typed(rows)
        .select(col(report_col).alias("_report"), page, inline(output_rows))
        .repartition("_report", "_page")
        .sortWithinPartitions("_report", "_page", "_place")
        .drop("_place")
    )
