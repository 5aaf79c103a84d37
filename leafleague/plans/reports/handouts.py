"""Report exports: header text, formatted sheets and CSV files, published by report name."""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from decimal import Decimal
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from leafleague.functions.seasons import (
    DEFAULT_PERIOD,
    Period,
    sale_week,
    shown_sale_no,
)
from leafleague.operators.layout import (
    build_header_lines,
    compute_report_widths,
    build_sheet_lines,
)
from leafleague.operators.league_table import LEAGUE_COLUMNS, build_league_tables
from leafleague.operators.routing import route_to_segments
from leafleague.plans.reports.publishing import build_report_aggregates
from leafleague.segments import (
    REQUEST_COLUMN_RENAMES,
    STANDARD_CUTOFF,
    Segment,
    with_period,
    published_name,
    read_requested_reports,
    read_standard_report,
    read_standard_reports,
    create_segments_df,
)
from leafleague.sources.schemas import CELL_COLUMNS, CELL_LETTERS, SEGMENT_ID_COLUMNS
from leafleague.sources.scratch import scratch_path, stage
from leafleague.sources.shelf import Publisher, sanitize_folder_name
from leafleague.sources.store import Table, create_empty_df
from leafleague.sources.tables import SourceLike, read_transactions

_REPORT_PARTITION_KEYS = ("segment_no",)
_WIDTH_COLUMNS = {f"width_{letter}": "bigint" for letter in CELL_LETTERS}
_LINE_COLUMNS = {**SEGMENT_ID_COLUMNS, "line_no": "bigint", **CELL_COLUMNS}

SHEETS_TABLE = Table(
    "sheets", _LINE_COLUMNS, _REPORT_PARTITION_KEYS, ("line_no",), format="csv"
)
SHEET_NUMBERS_TABLE = Table(
    "sheet_numbers", LEAGUE_COLUMNS, _REPORT_PARTITION_KEYS, ("row_no",)
)
SHEET_LAYOUT_TABLE = Table(
    "sheet_layout",
    {**SEGMENT_ID_COLUMNS, "last_sale": "bigint", **_WIDTH_COLUMNS},
    _REPORT_PARTITION_KEYS,
)
CSV_REPORTS_TABLE = Table(
    "csv_reports", LEAGUE_COLUMNS, _REPORT_PARTITION_KEYS, ("row_no",), format="csv"
)


def report_header(
    spark: SparkSession, data: SourceLike, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the nine header lines that describe each standard report's source data."""
    routed = route_to_segments(
        read_transactions(spark, data), read_standard_reports(spark, data, period)
    )
    return build_header_lines(routed.withColumn("sale_week", sale_week())).drop(
        "segment_no"
    )


def report_column_widths(
    spark: SparkSession, data: SourceLike, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the column widths needed to fit each standard report's headings and values."""
    reports = read_standard_reports(spark, data, period)
    return compute_report_widths(
        reports,
        build_league_tables(route_to_segments(read_transactions(spark, data), reports)),
    )


def report_csv_roundtrip(
    spark: SparkSession,
    data: SourceLike,
    *,
    output: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Export each segment's league table as CSV, and read the files back as one pack.

    Each report is written to `<output>/csv_reports/report=<name>`, overwriting the previous version.
    """
    reports = read_standard_reports(spark, data, period)
    publisher = Publisher(spark, output)
    folder_names = _get_folder_names(reports)
    league = build_league_tables(
        route_to_segments(read_transactions(spark, data), reports)
    )
    publisher.add(
        {CSV_REPORTS_TABLE: league},
        lambda table, segment_no: f"{table.name}/report={folder_names[segment_no]}",
    )
    publisher.publish([CSV_REPORTS_TABLE.name])
    return _read_all_partitions(publisher, CSV_REPORTS_TABLE)


def report_sheets(
    spark: SparkSession,
    data: SourceLike,
    *,
    output: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Export each segment as a formatted text sheet, along with its numeric data and column widths.

    Each sheet is written to `<output>/sheets/report=<name>`, overwriting the previous version.
    """
    reports = read_standard_reports(spark, data, period)
    folder_names = _get_folder_names(reports)
    return _replace_sheets(
        data, reports, output, lambda segment_no: f"report={folder_names[segment_no]}"
    )


def requested_sheets(
    spark: SparkSession, data: SourceLike, *, output: str | None = None
) -> DataFrame:
    """Export a formatted sheet for each request, using its own seasons, sale window and cut-off.

    Each sheet is written to `<output>/sheets/request_id=<id>`, overwriting the previous version.
    """
    reports = read_requested_reports(spark, data)
    sheets = _replace_sheets(
        data, reports, output, lambda request_id: f"request_id={request_id}"
    )
    return sheets.withColumnsRenamed(REQUEST_COLUMN_RENAMES)


def standard_sheet(
    spark: SparkSession,
    data: SourceLike,
    *,
    name: str,
    output: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish one standard report's formatted sheet under its name, leaving other reports unchanged."""
    return _publish_report(
        data, read_standard_report(spark, data, name, period), name, output
    )


def custom_sheet(
    spark: SparkSession,
    data: SourceLike,
    *,
    name: str,
    areas: Sequence[str],
    centres: Sequence[str],
    categories: Sequence[str],
    est_blfs: Sequence[str],
    cutoff: Decimal = STANDARD_CUTOFF,
    output: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish a formatted sheet for the given code filters, seasons, sale window and cut-off."""
    segment = Segment(name, areas, centres, categories, est_blfs, cutoff)
    return _publish_report(
        data, with_period(create_segments_df(spark, [segment]), period), name, output
    )


def publish_reports(
    spark: SparkSession,
    data: SourceLike,
    *,
    output: str,
    last_sale: int,
    period: Period = DEFAULT_PERIOD,
) -> None:
    """Publish the formatted reports up to `last_sale`, both individually and as that sale's pack.

    Each folder, e.g. `<output>/AS_EST` or `<output>/pack_to_sale_22`, contains the text sheets,
    numeric data and column widths. Existing contents are overwritten even if the new result is
    empty. Other packs are left unchanged.
    """
    reports = read_standard_reports(spark, data, period.up_to_sale(last_sale))
    folder_names = _get_folder_names(reports)
    pack_folder = f"pack_to_sale_{last_sale}"
    publisher = Publisher(spark, output)
    report_tables = _build_report_tables(data, reports)
    _stage_named_tables(publisher, report_tables, folder_names.get)
    _stage_named_tables(publisher, report_tables, lambda _segment_no: pack_folder)
    publisher.publish([*folder_names.values(), pack_folder])


def list_published(spark: SparkSession, output: str) -> DataFrame:
    """List the edition, row counts and column widths for each published name and segment in `output`."""
    publisher = Publisher(spark, output)

    def read_all_published(table: Table) -> DataFrame:
        dfs_by_name = {
            name: publisher.read(table, f"{name}/{table.name}")
            for name in publisher.names()
        }
        labelled_dfs = (
            df.select(lit(unquote(name)).alias("published_name"), "*")
            for name, df in (dfs_by_name or {"": create_empty_df(spark, table)}).items()
        )
        return functools.reduce(DataFrame.union, labelled_dfs)

    counts = (
        read_all_published(SHEET_NUMBERS_TABLE)
        .groupBy("published_name", "segment_no")
        .agg(count("*").alias("row_count"), count("cur_rank").alias("ranked_rows"))
    )
    return (
        read_all_published(SHEET_LAYOUT_TABLE)
        .join(counts, ["published_name", "segment_no"])
        .select(
            "published_name",
            *SEGMENT_ID_COLUMNS,
            "last_sale",
            "row_count",
            "ranked_rows",
            *_WIDTH_COLUMNS,
        )
    )


def published_reports(
    spark: SparkSession,
    data: SourceLike,
    *,
    output: str | None = None,
    last_sales: Sequence[int] = (21, 22, 22),
) -> DataFrame:
    """Publish the formatted reports for several editions in sequence, and list the resulting output."""
    output = output or scratch_path(spark, "published")
    for last_sale in last_sales:
        publish_reports(spark, data, output=output, last_sale=last_sale)
    return list_published(spark, output)


def _build_report_tables(
    data: SourceLike, reports: DataFrame
) -> dict[Table, DataFrame]:
    """Build the sheet, numeric and layout tables for all non-empty reports from a single scan."""
    aggregates = build_report_aggregates(
        read_transactions(reports.sparkSession, data), reports
    )
    league = stage(build_league_tables(aggregates))
    non_empty_reports = reports.join(
        league.filter("row_no = 1"), "segment_no", "left_semi"
    )
    widths = (
        compute_report_widths(non_empty_reports, league)
        .groupBy("segment_no")
        .agg(
            *(
                expr(f"max(if(column_letter = '{w[-1]}', width, 0)) AS {w}")
                for w in _WIDTH_COLUMNS
            )
        )
    )
    last_sale = shown_sale_no(col("to_week"))
    return {
        SHEETS_TABLE: build_sheet_lines(
            non_empty_reports, league, build_header_lines(aggregates)
        ),
        SHEET_NUMBERS_TABLE: league,
        SHEET_LAYOUT_TABLE: reports.join(widths, "segment_no").withColumn(
            "last_sale", last_sale
        ),
    }


def _replace_sheets(
    data: SourceLike,
    reports: DataFrame,
    output: str | None,
    get_folder: Callable[[int], str],
) -> DataFrame:
    publisher = Publisher(reports.sparkSession, output)
    report_tables = _build_report_tables(data, reports)
    publisher.add(
        report_tables,
        lambda table, segment_no: f"{table.name}/{get_folder(segment_no)}",
    )
    publisher.publish([table.name for table in report_tables])
    return _read_all_partitions(publisher, SHEETS_TABLE)


def _publish_report(
    data: SourceLike, report: DataFrame, name: str, output: str | None
) -> DataFrame:
    publisher = Publisher(report.sparkSession, output)
    folder = sanitize_folder_name(published_name(name))
    _stage_named_tables(
        publisher, _build_report_tables(data, report), lambda _segment_no: folder
    )
    publisher.publish([folder])
    return publisher.read(SHEETS_TABLE, f"{folder}/{SHEETS_TABLE.name}").orderBy(
        "line_no"
    )


def _stage_named_tables(
    publisher: Publisher,
    tables: dict[Table, DataFrame],
    get_folder: Callable[[int], str],
) -> None:
    publisher.add(
        tables, lambda table, segment_no: f"{get_folder(segment_no)}/{table.name}"
    )


def _read_all_partitions(publisher: Publisher, table: Table) -> DataFrame:
    return publisher.read(table, f"{table.name}/*=*").orderBy(
        *table.partition_by, *table.order_by
    )


def _get_folder_names(reports: DataFrame) -> dict[int, str]:
    """Map each segment number to its folder name, collecting only one row per output folder."""
    segment_rows = reports.select(*SEGMENT_ID_COLUMNS).collect()
    return {
        segment_no: sanitize_folder_name(published_name(name))
        for segment_no, name in segment_rows
    }
