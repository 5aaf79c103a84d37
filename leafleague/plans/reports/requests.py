"""User-requested reports, each with its own code filters, seasons, sale window and cut-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leafleague.functions.seasons import sale_week
from leafleague.operators.ordering import RowNumber, with_window_measures
from leafleague.operators.routing import route_to_segments
from leafleague.operators.selection import filter_valid_year
from leafleague.plans.reports.publishing import (
    PackRun,
    publish_pack,
    build_report_aggregates,
)
from leafleague.segments import REQUEST_COLUMN_RENAMES, read_requested_reports
from leafleague.sources.store import Store
from leafleague.sources.tables import SourceLike, read_transactions


def requested_reports(
    spark: SparkSession, data: SourceLike, *, output: str | None = None
) -> DataFrame:
    """Publish the league table and header of every request, from a single scan."""
    run = _publish_requests(spark, data, output, strict=False)
    return run.rows.drop("run_no").withColumnsRenamed(REQUEST_COLUMN_RENAMES)


def pack_skip_failed(
    spark: SparkSession, data: SourceLike, *, output: str | None = None
) -> DataFrame:
    """Publish only the requests that pass strict validation, and return the status of every request."""
    run_log = _publish_requests(
        spark, data, output, strict=True
    ).log.withColumnsRenamed(REQUEST_COLUMN_RENAMES)
    return with_window_measures(
        run_log, ["status"], ["request_id"], place=RowNumber()
    ).selectExpr(
        "request_id",
        "status",
        "selected_rows",
        "bad_year_rows",
        "if(status = 'ok', place, NULL) AS pack_pos",
    )


def segment_routing(spark: SparkSession, data: SourceLike) -> DataFrame:
    """List the transactions in each requested report. A transaction appears once per matching report."""
    transactions = filter_valid_year(read_transactions(spark, data))
    routed = route_to_segments(transactions, read_requested_reports(spark, data))
    return routed.withColumnsRenamed(REQUEST_COLUMN_RENAMES).select(
        "request_id",
        "lot_id",
        "season",
        sale_week().alias("sale_week"),
        "garden_mdm",
        "total_weight",
        "sale_value",
    )


def _publish_requests(
    spark: SparkSession, data: SourceLike, output: str | None, *, strict: bool
) -> PackRun:
    reports = read_requested_reports(spark, data)
    aggregates = build_report_aggregates(read_transactions(spark, data), reports)
    return publish_pack(Store(spark, output), aggregates, reports, strict=strict)
