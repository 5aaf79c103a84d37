"""Write a stream to a store with exactly-once semantics.

Rows can arrive months late and must still be processed, so no job sets a watermark. Jobs that need
per-lot state keep it in stored tables, and each batch reads only the partitions it can match.
Small appends are compacted incrementally, so a batch's cost does not grow with the batch count.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, TypedDict

from pyspark.sql import DataFrame, SparkSession

from leafleague.sources.scratch import short_lived_scratch
from leafleague.sources.store import TableFiles, Store
from leafleague.sources.tables import SourceLike, read_stream


class StreamOptions(TypedDict, total=False):
    """Options that every streaming job forwards to its `StreamRunner`."""

    output: str
    files_per_batch: int
    every: str


@dataclass(frozen=True)
class BatchChanges:
    """Table replacements, appends and metadata to commit for one micro-batch."""

    replace: Sequence[TableFiles] = ()
    append: Sequence[TableFiles] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)


class StreamRunner:
    """Manage a streaming job's source, output store and trigger.

    By default the job processes all available data and stops; restarted with the same `output`, it
    resumes from its checkpoint. With a trigger interval in `every`, such as `"5 minutes"`, it runs
    until it is stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        data: SourceLike,
        *,
        output: str | None = None,
        files_per_batch: int | None = None,
        every: str | None = None,
    ) -> None:
        self.store = Store(spark, output)
        self._data = data
        self._files_per_batch = files_per_batch
        self._trigger = {"processingTime": every} if every else {"availableNow": True}
        self._pinned: dict[str, int | None] = {}

    def arriving(self, table: str = "sale_transactions") -> DataFrame:
        """Read an input table as a stream."""
        return read_stream(self.store.spark, self._data, table, self._files_per_batch)

    def pin(self, segments_df: DataFrame) -> DataFrame:
        """Fingerprint and return the segments; raise if the output was built with different ones.

        Earlier batches are never reprocessed, so they could not reflect a new segment list or period.
        """
        (fingerprint,) = segments_df.selectExpr(
            "bit_xor(xxhash64(to_json(struct(*))))"
        ).first()
        if self.store.notes.get("segments", fingerprint) != fingerprint:
            raise ValueError(
                f"{self.store.root} is for other segments or weeks; use a new output."
            )
        self._pinned = {"segments": fingerprint}
        return segments_df

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame], BatchChanges],
        mode: str = "append",
    ) -> None:
        """Run the query, committing each batch's changes with its ID and skipping replayed batches."""

        def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= self.store.notes.get("last_batch", -1):
                # Spark's state store only advances if the replayed batch is computed.
                batch_df.write.format("noop").mode("append").save()
                return
            with short_lived_scratch(self.store.spark):
                changes = process_batch(batch_df)
                combined_files = (
                    self.store.files(new_files.table) + new_files
                    for new_files in changes.append
                )
                compacted_files = [
                    self.store.write_compacted(files) for files in combined_files
                ]
            metadata = {**changes.notes, **self._pinned, "last_batch": batch_id}
            self.store.commit(*changes.replace, *compacted_files, notes=metadata)

        query = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(process_batch_once)
            .option("checkpointLocation", f"{self.store.root}/_checkpoint")
            .trigger(**self._trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
