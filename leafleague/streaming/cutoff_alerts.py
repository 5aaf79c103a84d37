"""Streaming alerts for when a garden reaches the cut-off to qualify for a rank."""

from __future__ import annotations

import functools
import logging
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from leafleague.functions.amounts import QTY, sum_quantity
from leafleague.functions.seasons import in_week_range
from leafleague.operators.ordering import RunningSum, with_window_measures
from leafleague.operators.routing import route_to_segments
from leafleague.operators.selection import filter_valid_year
from leafleague.segments import read_segments
from leafleague.sources.schemas import SEGMENT_ID_COLUMNS
from leafleague.sources.scratch import stage
from leafleague.sources.store import Store, Table
from leafleague.sources.tables import SourceLike
from leafleague.streaming.feed import BatchChanges, StreamRunner, StreamOptions

_log = logging.getLogger(__name__)

_GARDEN_KEY_COLUMNS = {**SEGMENT_ID_COLUMNS, "season": "bigint", "garden_mdm": "string"}

ANNOUNCEMENTS_TABLE = Table(
    "announcements",
    {
        **_GARDEN_KEY_COLUMNS,
        "reached_at": "timestamp_ntz",
        "qty_then": QTY,
        "rows_then": "bigint",
    },
    partition_by=("season",),
)
BELOW_CUTOFF_TABLE = Table(
    "still_short",
    {**_GARDEN_KEY_COLUMNS, "qty": QTY, "row_count": "bigint"},
    partition_by=("season",),
)
LOADS_TABLE = Table(
    "loads",
    {
        **BELOW_CUTOFF_TABLE.columns,
        "cutoff": "decimal(18,3)",
        "loaded_at": "timestamp_ntz",
    },
    partition_by=("season",),
)


def stream_cutoff_reached(
    spark: SparkSession, data: SourceLike, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Emit one alert when a garden's season-to-date quantity first reaches its segment's cut-off.

    A later reversal neither retracts nor repeats an alert. Batches are expected in `loaded_at`
    order. If a batch has late rows, at or before the latest `loaded_at` already processed, the
    affected gardens are recomputed from their stored loads and their alerts are restated in the
    same commit. The table therefore always equals the result of processing all rows in one batch.
    """
    runner = StreamRunner(spark, data, **options)
    transactions_df = filter_valid_year(runner.arriving(), "garden_mdm").filter(
        in_week_range()
    )
    routed_df = route_to_segments(
        transactions_df, runner.pin(read_segments(spark, data))
    )
    runner.run(
        routed_df.selectExpr(
            *_GARDEN_KEY_COLUMNS,
            "cutoff",
            "loaded_at",
            "total_weight AS qty",
            "1 AS row_count",
        ),
        functools.partial(_process_batch, runner.store),
    )
    return runner.store.read(ANNOUNCEMENTS_TABLE).drop("segment_no")


def _process_batch(store: Store, batch: DataFrame) -> BatchChanges:
    batch_files = store.write(LOADS_TABLE, _aggregate_loads(batch))
    if not batch_files.folders:
        return BatchChanges()
    loads_df = store.read(batch_files)
    season_partitions = batch_files.parts
    below_cutoff_files, alert_files = store.files(BELOW_CUTOFF_TABLE), store.files(
        ANNOUNCEMENTS_TABLE
    )
    totals_df, alerts_df = (
        store.read(files.within(season_partitions))
        for files in (below_cutoff_files, alert_files)
    )

    min_loaded_at, max_loaded_at = loads_df.selectExpr(
        "string(min(loaded_at))", "string(max(loaded_at))"
    ).first()
    high_water_mark = store.notes.get("last_load", "")
    if min_loaded_at <= high_water_mark:
        _log.warning(
            "Rows loaded at %s came after those of %s.", min_loaded_at, high_water_mark
        )
        is_late = col("loaded_at") <= lit(high_water_mark).cast("timestamp_ntz")
        late_keys_df = stage(
            loads_df.filter(is_late).select(*_GARDEN_KEY_COLUMNS).distinct()
        )
        history_df = store.read(store.files(LOADS_TABLE).within(season_partitions))
        loads_df = _aggregate_loads(
            loads_df.unionByName(
                history_df.join(late_keys_df, list(_GARDEN_KEY_COLUMNS), "left_semi")
            )
        )
        totals_df = totals_df.join(late_keys_df, list(_GARDEN_KEY_COLUMNS), "left_anti")
        alerts_df = alerts_df.join(late_keys_df, list(_GARDEN_KEY_COLUMNS), "left_anti")
        alert_files = alert_files.without(season_partitions) + store.write(
            ANNOUNCEMENTS_TABLE, alerts_df
        )

    progress_df = stage(
        _compute_cutoff_progress(
            totals_df, loads_df.join(alerts_df, list(_GARDEN_KEY_COLUMNS), "left_anti")
        )
    )
    new_alert_files, new_below_cutoff_files = store.write_all(
        {
            ANNOUNCEMENTS_TABLE: progress_df.filter("reached IS NOT NULL").select(
                *_GARDEN_KEY_COLUMNS, "reached.*"
            ),
            BELOW_CUTOFF_TABLE: progress_df.filter("reached IS NULL"),
        }
    )
    return BatchChanges(
        replace=[
            below_cutoff_files.without(season_partitions) + new_below_cutoff_files,
            store.write_compacted(alert_files + new_alert_files),
        ],
        append=[batch_files],
        notes={"last_load": max(max_loaded_at, high_water_mark)},
    )


def _aggregate_loads(loads_df: DataFrame) -> DataFrame:
    """Aggregate to one row per garden key and load time."""
    return loads_df.groupBy(*_GARDEN_KEY_COLUMNS, "cutoff", "loaded_at").agg(
        sum_quantity("qty").alias("qty"), F.sum("row_count").alias("row_count")
    )


def _compute_cutoff_progress(
    previous_totals_df: DataFrame, loads_df: DataFrame
) -> DataFrame:
    """Return each garden's updated totals and the first load, if any, that `reached` the cut-off."""
    # Previous totals have a null load time and cut-off, so they sort first and never trigger an alert.
    running_totals_df = with_window_measures(
        loads_df.unionByName(previous_totals_df, allowMissingColumns=True),
        ["garden_mdm", "segment_no", "season"],
        ["loaded_at"],
        qty_then=RunningSum(col("qty")),
        rows_then=RunningSum(col("row_count")),
    )
    alert_struct = "struct(loaded_at AS reached_at, qty_then, rows_then)"
    return running_totals_df.groupBy(*_GARDEN_KEY_COLUMNS).agg(
        F.sum("qty").alias("qty"),
        F.sum("row_count").alias("row_count"),
        expr(f"min({alert_struct}) FILTER (WHERE qty_then >= cutoff) AS reached"),
    )
