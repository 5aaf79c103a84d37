"""Weekly close: an end-to-end run from raw sources to the published pack, with per-step reconciliation."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from leafleague.functions.amounts import QTY, safe_divide, sum_quantity, sum_value
from leafleague.functions.seasons import DEFAULT_PERIOD, Period
from leafleague.operators.amendments import apply_amendments, is_known_kind
from leafleague.operators.deliveries import get_latest_deliveries
from leafleague.operators.routing import route_to_segments
from leafleague.operators.selection import filter_valid_year
from leafleague.operators.standings import (
    aggregate_lots,
    qualifying_price,
    with_dense_rank,
)
from leafleague.plans.reports.publishing import (
    next_run_metadata,
    build_report_aggregates,
    write_run,
)
from leafleague.plans.warehouse.ingest import QUARANTINE_TABLE, parse_and_stage
from leafleague.segments import read_standard_reports
from leafleague.sources.schemas import (
    AMENDMENT_COLUMNS,
    SALE_COLUMNS,
    TRANSACTION_COLUMNS,
)
from leafleague.sources.scratch import stage
from leafleague.sources.store import Store, Table
from leafleague.sources.tables import SourceLike, read_validated_table

CLOSED_LOTS_TABLE = Table(
    "closed_lots",
    {**TRANSACTION_COLUMNS, "amendment_id": "bigint", "line_id": "bigint"},
    partition_by=("season",),
    few_parts=True,
)
REJECTED_AMENDMENTS_TABLE = Table(
    "refused_amendments", {**AMENDMENT_COLUMNS, "reason": "string"}
)

_GARDEN_KEYS = ["segment_no", "season", "garden_mdm"]


class ReconciliationError(RuntimeError):
    """Raised when the written closed lots table does not match the totals computed from the steps."""


def weekly_close(
    spark: SparkSession,
    data: SourceLike,
    *,
    output: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Deduplicate deliveries, apply amendments, append the centres' exports, and publish the pack.

    Returns each reported garden's warehouse quantity, the change from each step, and its closing
    totals. The closed lots table, the rejected records and the pack are committed together, and only
    after the written table has been reconciled against those totals.
    """
    store = Store(spark, output)
    reports = read_standard_reports(spark, data, period)
    amendments = read_validated_table(spark, data, "lot_amendments")
    parsed_lines = parse_and_stage(
        read_validated_table(spark, data, "sale_export_lines"), *SALE_COLUMNS
    )

    delivered = read_validated_table(spark, data, "sale_transactions")
    deduplicated = get_latest_deliveries(delivered)
    amended = apply_amendments(deduplicated, amendments)
    exported = parsed_lines.filter("outcome = 'accepted'").select(
        "line_id", *SALE_COLUMNS
    )

    rejected_amendments = amendments.filter(~is_known_kind()).withColumn(
        "reason", lit("unknown_kind")
    )
    closed_files, *rejected_files = store.write_all(
        {
            CLOSED_LOTS_TABLE: amended.unionByName(exported, allowMissingColumns=True),
            QUARANTINE_TABLE: parsed_lines.filter("outcome = 'rejected'"),
            REJECTED_AMENDMENTS_TABLE: rejected_amendments,
        }
    )
    step_totals = _compute_step_totals(
        reports,
        delivered=delivered,
        single=deduplicated,
        amended=amended,
        exported=exported,
    )
    aggregates = build_report_aggregates(store.read(closed_files), reports)
    _reconcile_totals(step_totals, aggregates)
    row_files, header_files, log_files = write_run(store, aggregates, reports)
    store.commit(
        closed_files,
        *rejected_files,
        row_files,
        header_files,
        append=[log_files],
        notes=next_run_metadata(store),
    )

    rank_price = qualifying_price(
        col("cutoff"), "closed_qty", safe_divide("closed_value", "closed_qty")
    )
    return with_dense_rank(
        step_totals, ["segment_no", "season"], rank_price, "closed_rank"
    ).drop("cutoff")


def _compute_step_totals(reports: DataFrame, **lots_by_step: DataFrame) -> DataFrame:
    """Compute each garden's totals and quantity changes from the lots output by each step."""
    routed = (
        route_to_segments(filter_valid_year(lots, "garden_mdm"), reports).select(
            *_GARDEN_KEYS,
            "cutoff",
            "total_weight",
            "sale_value",
            lit(step).alias("step"),
        )
        for step, lots in lots_by_step.items()
    )

    def col_for_steps(column: str, *step_names: str) -> Column:
        return when(col("step").isin(*step_names), col(column))

    def sum_step_qty(*step_names: str) -> Column:
        return sum_quantity(col_for_steps("total_weight", *step_names))

    return stage(
        functools.reduce(DataFrame.union, routed)
        .groupBy(*_GARDEN_KEYS, "cutoff")
        .agg(
            sum_step_qty("delivered").alias("warehouse_qty"),
            (sum_step_qty("single") - sum_step_qty("delivered"))
            .cast(QTY)
            .alias("redelivery_change"),
            (sum_step_qty("amended") - sum_step_qty("single"))
            .cast(QTY)
            .alias("amendment_change"),
            sum_step_qty("exported").alias("export_change"),
            sum_step_qty("amended", "exported").alias("closed_qty"),
            sum_value(col_for_steps("sale_value", "amended", "exported")).alias(
                "closed_value"
            ),
        )
    )


def _reconcile_totals(step_totals: DataFrame, aggregates: DataFrame) -> None:
    actual = filter_valid_year(aggregates, "garden_mdm").select(
        *_GARDEN_KEYS, "total_weight", "sale_value"
    )
    negated_expected = step_totals.selectExpr(
        *_GARDEN_KEYS, "-closed_qty", "-closed_value"
    )
    mismatches = aggregate_lots(actual.union(negated_expected), _GARDEN_KEYS).filter(
        "total_weight != 0 OR sale_value != 0"
    )
    if mismatch := mismatches.first():
        raise ReconciliationError(
            f"The closed table is off by {mismatch}. Did a source change during the run?"
        )
