"""Streaming deduplication of redelivered lots."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from leafleague.operators.deliveries import drop_exact_duplicates
from leafleague.operators.joins import null_safe_join
from leafleague.sources.schemas import LOT_COLUMNS
from leafleague.sources.store import Table
from leafleague.sources.tables import SourceLike
from leafleague.streaming.feed import BatchChanges, StreamRunner, StreamOptions

_SALE_KEYS = ("season", "sale_no")

CLEAN_LOTS_TABLE = Table(
    "clean_lots", LOT_COLUMNS, partition_by=_SALE_KEYS, gather_by=_SALE_KEYS
)


def stream_dedup_lots(
    spark: SparkSession, data: SourceLike, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Append incoming transactions to the clean table, deduplicating on all columns but `loaded_at`.

    Duplicates can arrive arbitrarily late, so streaming state would have to hold every lot forever.
    The clean table already does, so each batch is anti-joined against the sale partitions it touches.
    """
    runner = StreamRunner(spark, data, **options)
    store = runner.store

    def deduplicate_batch(batch_df: DataFrame) -> BatchChanges:
        batch_files = store.write(CLEAN_LOTS_TABLE, drop_exact_duplicates(batch_df))
        existing_files = store.files(CLEAN_LOTS_TABLE)
        shared_partitions = batch_files.parts & existing_files.parts
        files_to_append = batch_files.without(shared_partitions)
        if shared_partitions:
            new_df, existing_df = (
                store.read(files.within(shared_partitions))
                for files in (batch_files, existing_files)
            )
            deduplicated_df = null_safe_join(
                new_df, existing_df, list(LOT_COLUMNS), "left_anti"
            )
            files_to_append += store.write(CLEAN_LOTS_TABLE, deduplicated_df)
        return BatchChanges(append=[files_to_append])

    runner.run(runner.arriving().select(*LOT_COLUMNS), deduplicate_batch)
    return store.read(CLEAN_LOTS_TABLE)
