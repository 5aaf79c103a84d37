"""Jobs that ingest the auction centres' CSV exports and quarantine invalid lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, monotonically_increasing_id

from leafleague.operators.ordering import RowNumber, with_window_measures
from leafleague.sources.exports import parse_export_lines
from leafleague.sources.schemas import SALE_COLUMNS
from leafleague.sources.scratch import stage
from leafleague.sources.store import Store, Table
from leafleague.sources.tables import SourceLike, as_source, read_table

_LINE_COLUMNS = {"line_id": "bigint", "file_name": "string"}
_OUTCOMES = ("skipped", "accepted", "rejected")

EXPORTED_LOTS_TABLE = Table(
    "exported_lots",
    {**_LINE_COLUMNS, **SALE_COLUMNS},
    partition_by=("season",),
    few_parts=True,
)
QUARANTINE_TABLE = Table(
    "quarantine", {**_LINE_COLUMNS, "reason": "string", "raw_line": "string"}
)
FILE_COUNTS_TABLE = Table(
    "file_counts", {"file_name": "string", **dict.fromkeys(_OUTCOMES, "bigint")}
)


def export_ingest(
    spark: SparkSession, data: SourceLike, *, output: str | None = None
) -> DataFrame:
    """Load new export files into a typed table and quarantine their invalid lines.

    A file's line counts are committed together with its rows and mark it as loaded, so ingesting
    it again is a no-op.
    """
    return _load(Store(spark, output), read_table(spark, data, "sale_export_lines"))


def ingest_export_files(
    spark: SparkSession, data: SourceLike, *, output: str, pattern: str = "*.csv"
) -> DataFrame:
    """Like `export_ingest`, but read the raw export files directly from the `data` directory.

    Each line is one record, and `line_id` is its line number within the file.
    """
    raw_df = spark.read.text(f"{as_source(data).location}/{pattern}").select(
        col("_metadata.file_name"),
        col("_metadata.file_block_start"),
        monotonically_increasing_id().alias("place_in_block"),
        col("value").alias("raw_line"),
    )
    order_cols = ["file_block_start", "place_in_block"]
    lines_df = with_window_measures(
        raw_df, ["file_name"], order_cols, line_id=RowNumber()
    )
    return _load(Store(spark, output), lines_df)


def export_quarantine(
    spark: SparkSession, data: SourceLike, *, output: str | None = None
) -> DataFrame:
    """Validate all export lines without loading them, and return those the centres must resend.

    Results are written to a separate directory under `output`, so no file is marked as loaded.
    """
    store = Store(spark, f"{output}/check" if output else None)
    parsed_df = parse_and_stage(read_table(spark, data, "sale_export_lines"))
    store.commit(*store.write_all(_build_audit_tables(parsed_df)))
    return store.read(QUARANTINE_TABLE)


def parse_and_stage(lines_df: DataFrame, *fields: str) -> DataFrame:
    """Parse lines and stage their outcome and `fields`, plus the reason and raw text if rejected."""
    raw_line_expr = "if(outcome = 'rejected', raw_line, NULL) AS raw_line"
    parsed_df = parse_export_lines(lines_df)
    return stage(
        parsed_df.selectExpr(
            *_LINE_COLUMNS, "outcome", "reason", raw_line_expr, *fields
        )
    )


def _load(store: Store, lines_df: DataFrame) -> DataFrame:
    new_lines_df = lines_df.join(
        store.read(FILE_COUNTS_TABLE), "file_name", "left_anti"
    )
    parsed_df = parse_and_stage(new_lines_df, *SALE_COLUMNS)
    tables = {
        EXPORTED_LOTS_TABLE: parsed_df.filter("outcome = 'accepted'"),
        **_build_audit_tables(parsed_df),
    }
    store.commit(append=store.write_all(tables))
    return store.read(EXPORTED_LOTS_TABLE)


def _build_audit_tables(parsed_df: DataFrame) -> dict[Table, DataFrame]:
    count_exprs = (
        count_if(col("outcome") == outcome).alias(outcome) for outcome in _OUTCOMES
    )
    return {
        QUARANTINE_TABLE: parsed_df.filter("outcome = 'rejected'"),
        FILE_COUNTS_TABLE: parsed_df.groupBy("file_name").agg(*count_exprs),
    }
