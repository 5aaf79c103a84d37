"""SCD Type 2 history of lots, for tracing a value back to its source delivery or amendment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from leafleague.operators.amendments import is_known_kind
from leafleague.operators.deliveries import precedence_order, split_duplicate_lots
from leafleague.operators.ordering import (
    SizedGroups,
    RowNumber,
    RunningSum,
    with_window_measures,
)
from leafleague.plans.warehouse.transactions import SKIPPED_AMENDMENTS_TABLE
from leafleague.sources.schemas import LOT_COLUMNS
from leafleague.sources.scratch import stage, stage_if_large
from leafleague.sources.store import Store, Table
from leafleague.sources.tables import SourceLike, as_source, read_validated_table

_TRACKED_COLUMNS = [name for name in LOT_COLUMNS if name != "lot_id"]

LOT_HISTORY_TABLE = Table(
    "lot_history",
    {
        "lot_id": "bigint",
        "version_no": "bigint",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "amendment_id": "bigint",
        **LOT_COLUMNS,
    },
    partition_by=("season",),
    few_parts=True,
)


def lot_history(
    spark: SparkSession, data: SourceLike, *, output: str | None = None
) -> DataFrame:
    """Publish every version of each lot with its validity interval.

    A delivery or upsert opens a version if it changes a tracked column, and a cancel closes one.
    Once a lot has been amended, later deliveries are stale and ignored. The table is rebuilt from all
    events, so reruns are idempotent. Amendments with an unknown `change_kind` go to a separate table.
    """
    store = Store(spark, output)
    amendments_df = read_validated_table(spark, data, "lot_amendments")
    history_df = build_lot_versions(
        read_validated_table(spark, data, "sale_transactions"), amendments_df
    )
    tables = {
        LOT_HISTORY_TABLE: history_df,
        SKIPPED_AMENDMENTS_TABLE: amendments_df.filter(~is_known_kind()),
    }
    store.commit(*store.write_all(tables))
    return store.read(LOT_HISTORY_TABLE)


def lots_as_of(spark: SparkSession, data: SourceLike, *, moment: str) -> DataFrame:
    """Return the lot versions valid at an ISO date or timestamp; `data` is the `lot_history` output."""
    store = Store(spark, as_source(data).location)
    if not store.has(LOT_HISTORY_TABLE):
        raise FileNotFoundError(f"No lot history has been published in {store.root}.")
    as_of_ts = lit(moment).cast("timestamp_ntz")
    not_expired = col("valid_to").isNull() | (col("valid_to") > as_of_ts)
    return store.read(LOT_HISTORY_TABLE).filter(
        (col("valid_from") <= as_of_ts) & not_expired
    )


def build_lot_versions(
    transactions_df: DataFrame, amendments_df: DataFrame
) -> DataFrame:
    """Build the history table's rows. Most lots have a single event and are never shuffled."""
    events_df = transactions_df.withColumnRenamed(
        "loaded_at", "valid_from"
    ).unionByName(
        amendments_df.filter(is_known_kind()).withColumnRenamed(
            "amended_at", "valid_from"
        ),
        allowMissingColumns=True,
    )
    single_df, multi_df = split_duplicate_lots(
        events_df.withColumn("ends", expr("change_kind <=> 'cancel'"))
    )
    single_versions_df = single_df.filter("NOT ends").withColumn("version_no", lit(1))
    versions_df = _build_versions(_deduplicate_events(multi_df))
    return versions_df.unionByName(single_versions_df, allowMissingColumns=True)


def _deduplicate_events(events_df: DataFrame) -> DataFrame:
    """Keep one event per lot and timestamp, with its tracked columns in `terms` (null for a cancel)."""
    first_amendments_df = (
        events_df.filter("amendment_id IS NOT NULL")
        .groupBy("lot_id")
        .agg(F.min("valid_from").alias("first_amended"))
    )
    # Spark applies the row_number limit in each task before the shuffle, so a hot key causes no skew.
    dedup_window = Window.partitionBy("lot_id", "valid_from").orderBy(
        desc("amendment_id"), *precedence_order(_TRACKED_COLUMNS)
    )
    return (
        events_df.join(stage_if_large(first_amendments_df), "lot_id", "left")
        .filter("amendment_id IS NOT NULL OR (valid_from >= first_amended) IS NOT TRUE")
        .withColumn("place", row_number().over(dedup_window))
        .filter("place = 1")
        .withColumn("terms", when(~col("ends"), struct(*_TRACKED_COLUMNS)))
        .select("lot_id", "valid_from", "amendment_id", "terms")
    )


def _build_versions(events_df: DataFrame) -> DataFrame:
    """Build a version for each event that sets new `terms`, valid until the lot's next change."""
    lot_groups = SizedGroups.of(events_df, ["lot_id"])
    changes_df = (
        _detect_changes_by_window(lot_groups)
        if lot_groups.are_small
        else _detect_changes_by_self_join(lot_groups)
    )
    return changes_df.filter("terms IS NOT NULL").select(
        "lot_id", "version_no", "valid_from", "valid_to", "amendment_id", "terms.*"
    )


def _detect_changes_by_window(lot_groups: SizedGroups) -> DataFrame:
    """Detect changes with window functions in one shuffle. Each lot's events must fit in one task."""
    lot_window = Window.partitionBy("lot_id").orderBy("valid_from")
    return (
        lot_groups.rows.withColumn("terms_before", lag("terms").over(lot_window))
        .filter("NOT terms <=> terms_before")
        .withColumn("version_no", count("terms").over(lot_window))
        .withColumn("valid_to", lead("valid_from").over(lot_window))
    )


def _detect_changes_by_self_join(lot_groups: SizedGroups) -> DataFrame:
    """Detect changes by self-joining on adjacent row numbers, so a lot's events can span tasks."""
    events_df = stage(lot_groups.adding(["valid_from"], step=RowNumber()).rows)
    previous_df = events_df.selectExpr(
        "lot_id", "step + 1 AS step", "terms AS terms_before"
    )
    changes_df = events_df.join(previous_df, ["lot_id", "step"], "left").filter(
        "NOT terms <=> terms_before"
    )
    version_count = RunningSum(isnotnull("terms").cast("int"))
    changes_df = changes_df.drop("terms_before", "step")
    changes_df = stage(
        with_window_measures(
            changes_df,
            ["lot_id"],
            ["valid_from"],
            step=RowNumber(),
            version_no=version_count,
        )
    )
    next_df = changes_df.selectExpr(
        "lot_id", "step - 1 AS step", "valid_from AS valid_to"
    )
    return changes_df.join(next_df, ["lot_id", "step"], "left")
