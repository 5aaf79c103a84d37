"""Batch and streaming readers that apply the input tables' declared schemas."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from leafleague.sources.files import Folder
from leafleague.sources.schemas import INPUT_TABLES, Columns, to_ddl
from leafleague.sources.store import CSV_OPTIONS, committed_paths

# Read numbers in text formats as strings to avoid losing precision before the cast to decimal.
_READER_OPTIONS = {"csv": CSV_OPTIONS, "json": {"primitivesAsString": "true"}}
# A reporting view may omit the columns that identify a delivery; reports do not need them.
_OPTIONAL_COLUMNS = ("lot_id", "sold_at", "loaded_at")
_COLUMN_ALIASES = {"value": "salevalue"}


class SchemaError(ValueError):
    """Raised when a source is missing required columns."""


@dataclass(frozen=True)
class Source:
    """Input tables managed by an external system.

    `location` is a folder of `<table>.<format>` files or folders, or a catalog database when
    `format` is `table`. `paths` overrides the location of individual tables; in a batch job, an
    override can point to a table in another job's output. Column matching ignores case and
    underscores, so `GardenMDM` is read as `garden_mdm`.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    paths: Mapping[str, str] = field(default_factory=dict)

    def path(self, table: str) -> str:
        """Return the table's path or catalog identifier."""
        if self.format == "table":
            return self.paths.get(table, f"{self.location}.{table}")
        return self.paths.get(table, f"{self.location}/{table}.{self.format}")

    def has(self, spark: SparkSession, table: str) -> bool:
        """Return whether the table exists. Tables listed in `paths` are assumed to exist."""
        if table in self.paths:
            return True
        if self.format == "table":
            return spark.catalog.tableExists(self.path(table))
        return Folder(spark, self.path(table)).exists()

    def load(self, spark: SparkSession, table: str) -> DataFrame:
        """Load a table with the source's own column names and types."""
        reader = spark.read.options(**self._reader_options())
        path = self.path(table)
        if self.format == "table":
            return reader.table(path)
        if data_paths := committed_paths(spark, path):
            return reader.option("basePath", path).parquet(*data_paths)
        return reader.load(path, self.format)

    def load_stream(
        self,
        spark: SparkSession,
        table: str,
        schema: str | None,
        files_per_batch: int | None,
    ) -> DataFrame:
        """Load a table as a stream of incoming files."""
        # By default, Spark ignores files with a timestamp more than a week older than the newest.
        reader = spark.readStream.option("maxFileAge", "36500d").options(
            **self._reader_options()
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = self.path(table)
        if self.format == "table":
            return reader.table(path)
        if Folder(spark, path).is_file():
            # File streams only accept folders and glob patterns, so turn the file path into a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        return reader.load(path, self.format, schema or self.load(spark, table).schema)

    def _reader_options(self) -> dict[str, str]:
        return {**_READER_OPTIONS.get(self.format, {}), **self.options}


SourceLike = str | Source
"""A job's input: a folder of `<table>.parquet` with the declared schemas, or any `Source`."""


def as_source(data: SourceLike) -> Source:
    """Convert a job's `data` argument to a `Source`."""
    return data if isinstance(data, Source) else Source(data)


def read_table(spark: SparkSession, data: SourceLike, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    columns = INPUT_TABLES[table]
    if isinstance(data, Source):
        return _apply_declared_schema(data.load(spark, table), columns, data)
    return spark.read.schema(to_ddl(columns)).parquet(Source(data).path(table))


def read_transactions(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Read the warehouse view of sold lots."""
    return read_table(spark, data, "sale_transactions")


def read_validated_table(
    spark: SparkSession, data: SourceLike, table: str
) -> DataFrame:
    """Read an input table, validating that the source has every declared column."""
    return conform_to_schema(as_source(data).load(spark, table), INPUT_TABLES[table])


def read_stream(
    spark: SparkSession,
    data: SourceLike,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a stream with its declared schema, oldest files first."""
    columns = INPUT_TABLES[table]
    if isinstance(data, Source):
        return _apply_declared_schema(
            data.load_stream(spark, table, None, files_per_batch), columns, data
        )
    return Source(data).load_stream(spark, table, to_ddl(columns), files_per_batch)


def conform_to_schema(
    df: DataFrame, columns: Columns, optional: Collection[str] = ()
) -> DataFrame:
    """Rename, cast and order columns as declared; raise `SchemaError` if a required one is missing."""
    source_columns = {_normalize_column_name(name): name for name in df.columns}
    column_mapping = {
        name: source_columns.get(_normalize_column_name(name)) for name in columns
    }
    missing = [
        name
        for name, source_name in column_mapping.items()
        if not source_name and name not in optional
    ]
    if missing:
        raise SchemaError(f"The source lacks the columns {', '.join(missing)}.")
    return df.select(
        *(
            col(source_name).cast(columns[name]).alias(name)
            for name, source_name in column_mapping.items()
            if source_name
        )
    )


def _apply_declared_schema(
    df: DataFrame, columns: Columns, source: Source
) -> DataFrame:
    if source.format == "json":
        # JSON omits nulls, so an all-null column is missing from the inferred schema.
        present_or_optional = {
            _normalize_column_name(name) for name in (*df.columns, *_OPTIONAL_COLUMNS)
        }
        df = df.withColumns(
            {
                name: lit(None)
                for name in columns
                if _normalize_column_name(name) not in present_or_optional
            }
        )
    return conform_to_schema(df, columns, optional=_OPTIONAL_COLUMNS)


def _normalize_column_name(name: str) -> str:
    normalized = name.replace("_", "").lower()
    return _COLUMN_ALIASES.get(normalized, normalized)
