"""Jobs that build and publish the league table for a single segment."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from typing import TypedDict, Unpack
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from leafleague import segments
from leafleague.functions.seasons import DEFAULT_PERIOD, Period
from leafleague.plans.reports.publishing import (
    publish_partitions,
    build_report_aggregates,
)
from leafleague.segments import (
    STANDARD_CUTOFF,
    Segment,
    with_period,
    create_segments_df,
)
from leafleague.sources.store import Store
from leafleague.sources.tables import SourceLike, read_transactions


class ReportOptions(TypedDict, total=False):
    """Keyword arguments accepted by `segment_report`."""

    output: str
    period: Period
    strict: bool


def segment_report(
    spark: SparkSession,
    data: SourceLike,
    segment: Segment,
    *,
    output: str | None = None,
    period: Period = DEFAULT_PERIOD,
    strict: bool = False,
) -> DataFrame:
    """Build a segment's league table and publish it with its header, replacing the previous one.

    With `strict`, an unparseable financial year or a season with no sales raises
    `ReportValidationError` and leaves the previous report unchanged.
    """
    reports_df = with_period(create_segments_df(spark, [segment]), period)
    store = Store(spark, report_folder(output, segment) if output else None)
    aggregates = build_report_aggregates(read_transactions(spark, data), reports_df)
    run = publish_partitions(store, aggregates, reports_df, strict=strict)
    if strict:
        run.raise_if_failed()
    return run.rows.drop("segment_no", "run_no")


def report_folder(output: str, segment: Segment) -> str:
    """Return the `segment=<name>` directory under `output` for a segment's report."""
    return f"{output}/segment={quote(segment.name, safe=' ')}"


def report_as_est(
    spark: SparkSession, data: SourceLike, **options: Unpack[ReportOptions]
) -> DataFrame:
    """Publish the league table for AS estates selling CTC."""
    return segment_report(spark, data, segments.AS_EST, **options)


def report_as_blf(
    spark: SparkSession, data: SourceLike, **options: Unpack[ReportOptions]
) -> DataFrame:
    """Publish the league table for AS bought-leaf factories selling CTC."""
    return segment_report(spark, data, segments.AS_BLF, **options)


def report_do_est(
    spark: SparkSession, data: SourceLike, **options: Unpack[ReportOptions]
) -> DataFrame:
    """Publish the league table for DO and TR estates selling CTC."""
    return segment_report(spark, data, segments.DO_EST, **options)


def report_do_blf(
    spark: SparkSession, data: SourceLike, **options: Unpack[ReportOptions]
) -> DataFrame:
    """Publish the league table for DO and TR bought-leaf factories selling CTC."""
    return segment_report(spark, data, segments.DO_BLF, **options)


def report_ca_tp(
    spark: SparkSession, data: SourceLike, **options: Unpack[ReportOptions]
) -> DataFrame:
    """Publish the league table for all CA and TP producers of CTC, ranking any positive quantity."""
    return segment_report(spark, data, segments.CA_TP, **options)


def report_as_orth(
    spark: SparkSession, data: SourceLike, **options: Unpack[ReportOptions]
) -> DataFrame:
    """Publish the league table for all AS producers of orthodox tea."""
    return segment_report(spark, data, segments.AS_ORTH, **options)


def custom_report(
    spark: SparkSession,
    data: SourceLike,
    *,
    name: str,
    areas: Sequence[str],
    centres: Sequence[str],
    categories: Sequence[str],
    est_blfs: Sequence[str],
    cutoff: Decimal = STANDARD_CUTOFF,
    **options: Unpack[ReportOptions],
) -> DataFrame:
    """Publish a league table with custom code filters, seasons, sale week range and cutoff."""
    segment = Segment(name, areas, centres, categories, est_blfs, cutoff)
    return segment_report(spark, data, segment, **options)
