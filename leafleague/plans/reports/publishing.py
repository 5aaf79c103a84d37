"""Publish report aggregates as a pack: league rows and header lines per segment, plus a run log."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by

from leafleague.operators.layout import build_header_lines
from leafleague.operators.league_table import LEAGUE_COLUMNS, build_league_tables
from leafleague.operators.tally import (
    validate_reports,
    tally_transactions,
    with_report_settings,
)
from leafleague.sources.schemas import PERIOD_COLUMNS, SEGMENT_ID_COLUMNS
from leafleague.sources.scratch import stage
from leafleague.sources.store import TableFiles, Store, Table

_log = logging.getLogger(__name__)

ROWS = Table(
    "league_rows",
    {**LEAGUE_COLUMNS, "run_no": "bigint"},
    partition_by=("segment_no",),
    order_by=("row_no",),
)
HEADER_LINES_TABLE = Table(
    "header_lines",
    {**SEGMENT_ID_COLUMNS, "line_no": "bigint", "line": "string"},
    partition_by=("segment_no",),
)
RUN_LOG_TABLE = Table(
    "run_log",
    {
        "run_no": "bigint",
        **SEGMENT_ID_COLUMNS,
        **PERIOD_COLUMNS,
        "status": "string",
        "reason": "string",
        "selected_rows": "bigint",
        "bad_year_rows": "bigint",
    },
)


class ReportValidationError(RuntimeError):
    """Raised when a report fails strict validation."""


@dataclass(frozen=True)
class PackRun:
    """The result of one run: the published league rows and a log of each report's status."""

    rows: DataFrame
    log: DataFrame

    def raise_if_failed(self) -> None:
        """Raise `ReportValidationError` with the failure reason if any report failed."""
        failure = self.log.filter("status != 'ok'").first()
        if failure:
            raise ReportValidationError(f"{failure.segment}: {failure.reason}")


def build_report_aggregates(transactions: DataFrame, reports: DataFrame) -> DataFrame:
    """Scan the transactions once and materialise the aggregates needed to build the reports."""
    return stage(
        with_report_settings(tally_transactions(transactions, reports), reports)
    )


def publish_pack(
    store: Store,
    aggregates: DataFrame,
    reports: DataFrame,
    *,
    strict: bool = False,
    even_if_empty: bool = False,
) -> PackRun:
    """Overwrite the stored pack with the reports that pass validation, and log each report's status.

    If no report has rows, only the log is committed, unless `even_if_empty` is set and at least one
    report passed. When only the log is committed, any previous pack is retained under its own run
    number and is not included in the returned rows.
    """
    row_files, header_files, log_files = write_run(
        store, aggregates, reports, strict=strict
    )
    pack_files = [row_files, header_files]
    if not (
        row_files.folders
        or even_if_empty
        and store.read(log_files).filter("status = 'ok'").count()
    ):
        _log.warning("No report has rows, so no pack is published in %s.", store.root)
        pack_files = []
    store.commit(*pack_files, append=[log_files], notes=next_run_metadata(store))
    return PackRun(store.read_in_order(row_files), store.read(log_files))


def publish_partitions(
    store: Store, aggregates: DataFrame, reports: DataFrame, *, strict: bool = False
) -> PackRun:
    """Overwrite only the partitions of reports that pass validation, even if their new data is empty."""
    row_files, header_files, log_files = write_run(
        store, aggregates, reports, strict=strict
    )
    # Safe to collect: one row per report, and the commit has to list each report's folder anyway.
    valid_reports = (
        store.read(log_files).filter("status = 'ok'").select("segment_no").collect()
    )
    partitions = {ROWS.part(report.segment_no) for report in valid_reports}
    pack_files = [
        store.files(new_files.table).without(partitions) + new_files
        for new_files in (row_files, header_files)
    ]
    store.commit(*pack_files, append=[log_files], notes=next_run_metadata(store))
    return PackRun(store.read_in_order(row_files), store.read(log_files))


def write_run(
    store: Store, aggregates: DataFrame, reports: DataFrame, *, strict: bool = False
) -> list[TableFiles]:
    """Write the next run's league rows, header lines and log without committing them."""
    validation_results = validate_reports(aggregates, reports, strict=strict)
    if strict:
        validation_results = stage(validation_results)
        if failed_count := validation_results.filter("status != 'ok'").count():
            _log.warning(
                "Reports left out: %d. The run log in %s says why.",
                failed_count,
                store.root,
            )
        aggregates = aggregates.join(
            validation_results.filter("status = 'ok'"), "segment_no", "left_semi"
        )
    run_no = lit(last_run_no(store) + 1)
    return store.write_all(
        {
            ROWS: build_league_tables(aggregates).withColumn("run_no", run_no),
            HEADER_LINES_TABLE: build_header_lines(aggregates),
            RUN_LOG_TABLE: validation_results.withColumn("run_no", run_no),
        }
    )


def find_unsaved_segments(store: Store, reports: DataFrame) -> list[int]:
    """Return the segment numbers whose latest successful run is missing or covers a different period."""
    last_saved = (
        store.read(RUN_LOG_TABLE)
        .filter("status = 'ok'")
        .groupBy("segment_no")
        .agg(*(max_by(column, "run_no").alias(column) for column in PERIOD_COLUMNS))
    )
    unsaved = reports.join(last_saved, last_saved.columns, "left_anti").select(
        "segment_no"
    )
    return sorted(report.segment_no for report in unsaved.collect())


def next_run_metadata(store: Store) -> dict[str, int]:
    """Return the metadata that a run's commit must include to increment the run number."""
    return {"run_no": last_run_no(store) + 1}


def last_run_no(store: Store) -> int:
    """Return the number of the last run committed to the store, or 0 if there is none."""
    return store.notes.get("run_no", 0)
