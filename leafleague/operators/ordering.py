"""Skew-resistant ranks, row numbers and running sums within groups of any size.

A window function processes each group in one task, and a single league can hold most of the
market's gardens. `with_window_measures` therefore uses a plain window only after checking that no
group is large. Otherwise it range-partitions the rows into *slices*, computes every measure within
each slice, and adds an offset from the group's other slices. Both paths give the same results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    dense_rank,
    lead,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from leafleague.operators.joins import null_safe_join
from leafleague.session import get_shuffle_partitions
from leafleague.sources.scratch import has_small_input, stage

WINDOW_ROWS_SETTING = "spark.leafleague.maxWindowRows"
MAX_WINDOW_ROWS = 100_000

SortOrder = Sequence[Column | str]


class WindowMeasure(Protocol):
    """A window function that can be computed per slice and finalized by adding an offset."""

    def local(self, window: WindowSpec, order: SortOrder) -> Column:
        """Compute the measure within a single window partition."""

    def summary(self, local_value: Column) -> Column:
        """Aggregate a slice into the summary needed to compute the other slices' offsets."""

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Return the offset for a slice's local values, given the ordered slices of its group."""


class RowNumber:
    """One-based row number within the group."""

    def local(self, window: WindowSpec, order: SortOrder) -> Column:
        return row_number().over(window.orderBy(*order)).cast("long")

    def summary(self, local_value: Column) -> Column:
        return F.max(local_value)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return _sum_preceding(summary, slice_window)


@dataclass(frozen=True, eq=False)
class DenseRank:
    """Dense rank by descending `score`. A null score gets a null rank and does not consume one.

    The order passed to `with_window_measures` must start with the score, descending.
    """

    score: Column

    def local(self, window: WindowSpec, order: SortOrder) -> Column:
        rank = dense_rank().over(window.orderBy(self.score.desc()))
        return when(self.score.isNotNull(), rank.cast("long"))

    def summary(self, local_value: Column) -> Column:
        return struct(
            F.max(local_value).alias("ranks"),
            F.max(self.score).alias("best"),
            F.min(self.score).alias("worst"),
        )

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        # A tie that spans a slice boundary must not be counted in both slices.
        tie_continues = summary["worst"] == lead(summary["best"]).over(slice_window)
        return _sum_preceding(
            summary["ranks"] - when(tie_continues, 1).otherwise(0), slice_window
        )


@dataclass(frozen=True, eq=False)
class RunningSum:
    """Cumulative sum of an exact numeric `amount` within the group, including the current row."""

    amount: Column

    def local(self, window: WindowSpec, order: SortOrder) -> Column:
        frame = window.orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return zeroifnull(F.sum(self.amount).over(frame))

    def summary(self, local_value: Column) -> Column:
        return F.sum(self.amount)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return _sum_preceding(summary, slice_window)


@dataclass(frozen=True, eq=False)
class GroupSum:
    """Sum of an exact numeric `amount` over the whole group."""

    amount: Column

    def local(self, window: WindowSpec, order: SortOrder) -> Column:
        return zeroifnull(F.sum(self.amount).over(window))

    def summary(self, local_value: Column) -> Column:
        return F.max(local_value)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        all_slices = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(summary).over(all_slices) - summary


def with_window_measures(
    rows: DataFrame, groups: Sequence[str], order: SortOrder, **measures: WindowMeasure
) -> DataFrame:
    """Add one column per measure, computed within each group in the given order.

    `order` must be unique within a group. This makes the result deterministic, and lets a long run
    of tied scores be distributed over many slices. Null is treated as a regular key value.
    """
    return SizedGroups.of(rows, groups).adding(order, **measures).rows


@dataclass(frozen=True, eq=False)
class SizedGroups:
    """Grouped rows whose group sizes are checked once and reused across multiple sort orders."""

    rows: DataFrame
    keys: Sequence[str]
    are_small: bool

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> SizedGroups:
        """Wrap `rows`, checking whether every group is small enough for a plain window."""
        if has_small_input(rows):
            return cls(rows, keys, are_small=True)
        rows = stage(rows)
        limit = int(
            rows.sparkSession.conf.get(WINDOW_ROWS_SETTING, str(MAX_WINDOW_ROWS))
        )
        return cls(
            rows, keys, rows.groupBy(*keys).count().filter(f"count > {limit}").isEmpty()
        )

    def adding(self, order: SortOrder, **measures: WindowMeasure) -> SizedGroups:
        """Return a copy with one additional column per measure. See `with_window_measures`."""
        compute = _apply_local_windows if self.are_small else _compute_across_slices
        return replace(self, rows=compute(self.rows, self.keys, order, measures))


def _compute_across_slices(
    rows: DataFrame,
    groups: Sequence[str],
    order: SortOrder,
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    keys = [*groups, "_slice"]
    # Every job resamples the range bounds; staging makes both consumers see the same slices.
    partials = stage(
        _apply_local_windows(
            _range_partition(rows, [*groups, *order]), keys, order, measures
        )
    )

    window = Window.partitionBy(*groups)
    offsets = (
        partials.groupBy(*keys)
        .agg(
            *(
                measure.summary(col(name)).alias(name)
                for name, measure in measures.items()
            )
        )
        .select(
            *keys,
            count("*").over(window).alias("_slices"),
            *(
                measure.carry(col(name), window.orderBy("_slice")).alias(
                    f"_carry_{name}"
                )
                for name, measure in measures.items()
            ),
        )
        .filter("_slices > 1")
    )
    final_columns = {
        name: (col(name) + zeroifnull(f"_carry_{name}")).cast(
            partials.schema[name].dataType
        )
        for name in measures
    }
    # Only a slice's first and last groups can span slices, so the broadcast holds at most two rows
    # per partition.
    return (
        null_safe_join(partials, broadcast(offsets), keys, "left")
        .withColumns(final_columns)
        .select(*rows.columns, *measures)
    )


def _range_partition(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition rows into evenly sized slices, numbered and partitioned by `_slice`."""
    sliced = rows.repartitionByRange(*order).withColumn("_slice", spark_partition_id())
    # Hash partitioning by slice ID, as a window would do, could assign several slices to one task.
    return sliced.repartitionById(get_shuffle_partitions(rows.sparkSession), "_slice")


def _apply_local_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    window = Window.partitionBy(*keys)
    return rows.withColumns(
        {name: measure.local(window, order) for name, measure in measures.items()}
    )


def _sum_preceding(amount: Column, slice_window: WindowSpec) -> Column:
    return F.sum(amount).over(slice_window.rowsBetween(Window.unboundedPreceding, -1))
