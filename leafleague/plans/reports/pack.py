"""The weekly pack of all standard reports: publishing, resuming, editions and restatements."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from leafleague.functions.seasons import DEFAULT_PERIOD, Period
from leafleague.operators.amendments import apply_amendments
from leafleague.operators.deliveries import get_latest_deliveries_in_period
from leafleague.operators.league_table import LEAGUE_COLUMNS
from leafleague.operators.names import (
    count_spellings,
    find_variants,
    with_canonical_names,
)
from leafleague.operators.tally import REPORTED_COLUMNS
from leafleague.plans.reports.publishing import (
    ROWS,
    last_run_no,
    publish_pack,
    publish_partitions,
    build_report_aggregates,
    find_unsaved_segments,
)
from leafleague.segments import AS_EST, read_standard_report, read_standard_reports
from leafleague.sources.files import Folder
from leafleague.sources.scratch import scratch_path, stage
from leafleague.sources.store import Store
from leafleague.sources.tables import SourceLike, read_table, read_transactions


def report_pack(
    spark: SparkSession,
    data: SourceLike,
    *,
    output: str | None = None,
    period: Period = DEFAULT_PERIOD,
    strict: bool = False,
) -> DataFrame:
    """Publish every standard segment's league table as one pack, from a single scan.

    With `strict`, a segment with an unparseable financial year or an empty season is logged and
    skipped, and the others are still published. No pack is published if no segment has rows.
    """
    reports = read_standard_reports(spark, data, period)
    aggregates = build_report_aggregates(read_transactions(spark, data), reports)
    return publish_pack(
        Store(spark, output), aggregates, reports, strict=strict
    ).rows.drop("run_no")


def cleaned_report_pack(
    spark: SparkSession,
    data: SourceLike,
    *,
    output: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish the pack after correcting known data quality issues in the source.

    Deduplicates lots to their latest delivery, applies broker amendments, and normalises each
    garden's name to its most frequent spelling among the period's remaining lots.
    """
    deduplicated = get_latest_deliveries_in_period(
        read_transactions(spark, data), period
    )
    amended = apply_amendments(deduplicated, read_table(spark, data, "lot_amendments"))
    lots = stage(amended.filter(period.covers()).select(*REPORTED_COLUMNS))
    cleaned = with_canonical_names(lots, find_variants(count_spellings(lots)))
    reports = read_standard_reports(spark, data, period)
    run = publish_pack(
        Store(spark, output), build_report_aggregates(cleaned, reports), reports
    )
    return run.rows.drop("run_no")


def resume_pack(
    spark: SparkSession,
    data: SourceLike,
    *,
    output: str,
    period: Period = DEFAULT_PERIOD,
    segments_per_run: int | None = 3,
    max_runs: int | None = None,
) -> DataFrame:
    """Build the pack in batches of segments, resuming from where a previous attempt stopped.

    Each run commits its segments together with their log entries, so the run log serves as the
    checkpoint. If `segments_per_run` is None, one run processes all pending segments. `max_runs`
    stops the job early, for example to fit a maintenance window.
    """
    store = Store(spark, output)
    reports = read_standard_reports(spark, data, period)
    pending = find_unsaved_segments(store, reports)
    batch_size = segments_per_run or max(len(pending), 1)
    for start in range(0, len(pending), batch_size)[:max_runs]:
        batch = reports.filter(
            col("segment_no").isin(pending[start : start + batch_size])
        )
        publish_partitions(
            store, build_report_aggregates(read_transactions(spark, data), batch), batch
        )
    return store.read_in_order(ROWS)


def pack_restart(
    spark: SparkSession, data: SourceLike, *, stop_after: int = 3
) -> DataFrame:
    """Simulate a recovery: stop a new pack after `stop_after` segments, resume it, and read it back."""
    output = scratch_path(spark, "pack")
    resume_pack(spark, data, output=output, segments_per_run=stop_after, max_runs=1)
    return resume_pack(spark, data, output=output, segments_per_run=None)


def publish_edition(
    spark: SparkSession,
    data: SourceLike,
    *,
    output: str,
    last_sale: int,
    period: Period = DEFAULT_PERIOD,
    strict: bool = False,
) -> DataFrame:
    """Publish the pack up to `last_sale` as that sale's edition, leaving other editions unchanged.

    `last_sale` overrides the period's last week. The previous version of the edition is
    overwritten even if the new one is empty.
    """
    reports = read_standard_reports(spark, data, period.up_to_sale(last_sale))
    aggregates = build_report_aggregates(read_transactions(spark, data), reports)
    edition_store = Store(spark, f"{output}/last_sale={last_sale}")
    run = publish_pack(
        edition_store, aggregates, reports, strict=strict, even_if_empty=True
    )
    return run.rows.drop("run_no")


def read_editions(spark: SparkSession, output: str) -> DataFrame:
    """Read all published editions into one DataFrame, with `last_sale` identifying the edition."""

    def read_edition(folder: str) -> DataFrame:
        last_sale = lit(int(folder.removeprefix("last_sale="))).cast("long")
        rows = Store(spark, f"{output}/{folder}").read(ROWS)
        return rows.select(last_sale.alias("last_sale"), *LEAGUE_COLUMNS)

    folders = Folder(spark, output).find("last_sale=*")
    if not folders:
        raise FileNotFoundError(f"No edition has been published in {output}.")
    editions = functools.reduce(DataFrame.unionByName, map(read_edition, folders))
    return editions.orderBy("last_sale", "segment_no", "row_no")


def pack_weekly_refresh(
    spark: SparkSession,
    data: SourceLike,
    *,
    output: str | None = None,
    last_sales: Sequence[int] = (21, 22, 22),
) -> DataFrame:
    """Publish several editions in sequence and read them all back. Repeated editions are overwritten."""
    output = output or scratch_path(spark, "editions")
    for last_sale in last_sales:
        publish_edition(spark, data, output=output, last_sale=last_sale)
    return read_editions(spark, output)


def rerun_segment(
    spark: SparkSession,
    data: SourceLike,
    *,
    output: str,
    name: str,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Rebuild one segment of a stored pack from the amended transactions.

    Returns the whole pack, with the rebuilt rows flagged as `restated`.
    """
    store = Store(spark, output)
    reports = read_standard_report(spark, data, name, period)
    amendments = read_table(spark, data, "lot_amendments")
    amended = apply_amendments(read_transactions(spark, data), amendments)
    publish_partitions(store, build_report_aggregates(amended, reports), reports)
    is_restated = col("run_no") == last_run_no(store)
    return store.read_in_order(ROWS).select(
        *LEAGUE_COLUMNS, is_restated.alias("restated")
    )


def pack_replace_segment(
    spark: SparkSession,
    data: SourceLike,
    *,
    output: str | None = None,
    name: str = AS_EST.name,
) -> DataFrame:
    """Publish the pack from the original transactions, then restate one segment with broker amendments."""
    output = output or scratch_path(spark, "pack")
    report_pack(spark, data, output=output)
    return rerun_segment(spark, data, output=output, name=name)
