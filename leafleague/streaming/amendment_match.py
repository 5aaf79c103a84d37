"""Streaming interval join of amendments to lots, based on load time."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, floor, sequence, unix_date

from leafleague.operators.amendments import is_known_kind
from leafleague.sources.scratch import stage_if_large
from leafleague.sources.store import Table
from leafleague.sources.tables import SourceLike
from leafleague.streaming.feed import BatchChanges, StreamRunner, StreamOptions

DAYS_BEFORE_LOAD = 1
DAYS_AFTER_LOAD = 14

_LOT, _AMENDMENT = 0, 1

ARRIVALS_TABLE = Table(
    "arrivals",
    {
        "side": "int",
        "lot_id": "bigint",
        "happened_at": "timestamp_ntz",
        "sale_value": "decimal(18,2)",
        "garden_mdm": "string",
        "amendment_id": "bigint",
        "change_kind": "string",
        "span": "bigint",
    },
    partition_by=("span",),
    gather_by=("span",),
)
MATCHES_TABLE = Table(
    "matches",
    {
        "amendment_id": "bigint",
        "lot_id": "bigint",
        "change_kind": "string",
        "garden_mdm": "string",
        "loaded_at": "timestamp_ntz",
        "amended_at": "timestamp_ntz",
        "old_value": "decimal(18,2)",
        "new_value": "decimal(18,2)",
    },
)


def stream_amendment_match(
    spark: SparkSession, data: SourceLike, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Join lot rows to their amendments made from one day before to two weeks after the load.

    Either side can arrive arbitrarily late, so a stream-stream join could never evict its state.
    Instead, all events are stored partitioned by time bucket (`span`), and each batch reads only
    its own and the adjacent buckets.
    """
    runner = StreamRunner(spark, data, **options)
    store = runner.store
    lots_df = runner.arriving().selectExpr(
        f"{_LOT} AS side",
        "lot_id",
        "loaded_at AS happened_at",
        "sale_value",
        "garden_mdm",
    )
    amendments_df = (
        runner.arriving("lot_amendments")
        .filter(is_known_kind())
        .selectExpr(
            f"{_AMENDMENT} AS side",
            "lot_id",
            "amended_at AS happened_at",
            "if(change_kind = 'upsert', sale_value, NULL) AS sale_value",
            "amendment_id",
            "change_kind",
        )
    )

    def match_batch(batch_df: DataFrame) -> BatchChanges:
        batch_files = store.write(
            ARRIVALS_TABLE,
            batch_df.withColumn("span", _time_bucket(col("happened_at"))),
        )
        existing_files = store.files(ARRIVALS_TABLE).within(
            _adjacent_partitions(batch_files.parts)
        )
        matches_df = _find_new_matches(
            store.read(existing_files), store.read(batch_files)
        )
        return BatchChanges(
            append=[batch_files, store.write(MATCHES_TABLE, matches_df)]
        )

    runner.run(
        lots_df.unionByName(amendments_df, allowMissingColumns=True), match_batch
    )
    return store.read(MATCHES_TABLE)


def _time_bucket(timestamp: Column) -> Column:
    """Return the time bucket number, sized so that matching rows fall in the same or adjacent buckets."""
    return floor(
        unix_date(timestamp.cast("date")) / (DAYS_BEFORE_LOAD + DAYS_AFTER_LOAD)
    )


def _adjacent_partitions(partitions: set[str]) -> set[str]:
    buckets = (
        int(partition.removeprefix("span="))
        for partition in partitions - {ARRIVALS_TABLE.part(None)}
    )
    return {
        ARRIVALS_TABLE.part(bucket + offset)
        for bucket in buckets
        for offset in (-1, 0, 1)
    }


def _find_new_matches(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    existing_amendments_df = stage_if_large(_select_amendments(existing_df))
    new_amendments_df = stage_if_large(
        _select_amendments(new_df).join(
            existing_amendments_df, "amendment_id", "left_anti"
        )
    )
    return _join_lots_to_amendments(
        _select_lots(new_df.union(existing_df)), new_amendments_df
    ).union(_join_lots_to_amendments(_select_lots(new_df), existing_amendments_df))


def _join_lots_to_amendments(lots_df: DataFrame, amendments_df: DataFrame) -> DataFrame:
    """Join on lot ID and time bucket, so a frequently amended lot is only compared with nearby rows."""
    loaded_at = col("loaded_at")
    earliest = expr(f"amended_at - INTERVAL {DAYS_AFTER_LOAD} DAYS")
    latest = expr(f"amended_at + INTERVAL {DAYS_BEFORE_LOAD} DAYS")
    buckets = explode(sequence(_time_bucket(earliest), _time_bucket(latest)))
    return (
        lots_df.withColumn("span", _time_bucket(loaded_at))
        .join(amendments_df.withColumn("span", buckets), ["lot_id", "span"])
        .filter(loaded_at.between(earliest, latest))
    )


def _select_lots(events_df: DataFrame) -> DataFrame:
    return events_df.filter(f"side = {_LOT}").selectExpr(
        "lot_id", "garden_mdm", "happened_at AS loaded_at", "sale_value AS old_value"
    )


def _select_amendments(events_df: DataFrame) -> DataFrame:
    aliased_cols = ["happened_at AS amended_at", "sale_value AS new_value"]
    amendments_df = events_df.filter(f"side = {_AMENDMENT}")
    return amendments_df.selectExpr(
        "amendment_id", "lot_id", "change_kind", *aliased_cols
    ).distinct()
