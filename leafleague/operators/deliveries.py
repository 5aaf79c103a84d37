"""Deduplicate lots that were loaded into the warehouse more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, row_number, struct, zeroifnull

from leafleague.functions.seasons import Period
from leafleague.operators.joins import split_by_ids
from leafleague.sources.scratch import has_small_input, stage, stage_if_large

_PRECEDENCE_COLUMNS = ("loaded_at", "total_weight", "sale_value")


def split_duplicate_lots(transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split transactions into rows with a unique `lot_id` and rows with a duplicated one.

    Duplicates are detected from the ID alone, so only those few rows need a full comparison.
    """
    duplicate_ids = stage(
        transactions.groupBy("lot_id").count().filter("count > 1").select("lot_id")
    )
    return split_by_ids(transactions, duplicate_ids, keep=stage_if_large)


def precedence_order(columns: Sequence[str]) -> list[Column]:
    """Return the sort order for deduplicating a lot's rows: `columns` descending, nulls last.

    Load time, weight and value take priority; the remaining columns break ties.
    """
    priority_columns = [name for name in _PRECEDENCE_COLUMNS if name in columns]
    return [desc(name) for name in dict.fromkeys([*priority_columns, *columns])]


def get_latest_deliveries(transactions: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each lot, breaking ties by `precedence_order`."""
    unique, duplicates = split_duplicate_lots(transactions)
    latest_first = Window.partitionBy("lot_id").orderBy(
        *precedence_order(transactions.columns)
    )
    # Spark applies the row-number limit in each task before the shuffle, so hot keys cause no skew.
    latest = duplicates.withColumn("recency", row_number().over(latest_first)).filter(
        "recency = 1"
    )
    return unique.unionByName(latest.drop("recency"))


def get_latest_deliveries_in_period(
    transactions: DataFrame, period: Period
) -> DataFrame:
    """Return the latest deliveries that fall in `period`, reading only in-period rows in full.

    A delivery outside the period can still supersede one inside it. Their order is decided by
    `sale_no` or an earlier sort column, so the later columns can be pruned from out-of-period rows.
    """
    in_period = transactions.filter(period.covers())
    out_of_period = transactions.filter(~period.covers().eqNullSafe(True))
    conflicts = out_of_period.select(
        "lot_id", *_PRECEDENCE_COLUMNS, "season", "fin_year", "sale_no"
    ).join(stage_if_large(in_period.select("lot_id").distinct()), "lot_id", "left_semi")
    candidates = in_period.unionByName(stage(conflicts), allowMissingColumns=True)
    return get_latest_deliveries(candidates).filter(period.covers())


def drop_exact_duplicates(lots: DataFrame) -> DataFrame:
    """Deduplicate rows that are equal in every column.

    Exact duplicates share a lot ID, so on large input only rows with a duplicated ID are compared.
    """
    # Spark hashes and compares one struct markedly faster than twenty separate columns.
    # Null IDs are mapped to 0, since a null join key would match nothing in the split.
    packed = lots.select(zeroifnull("lot_id").alias("lot_id"), struct("*").alias("lot"))
    if has_small_input(lots):
        return packed.distinct().select("lot.*")
    unique, duplicates = split_duplicate_lots(packed)
    return unique.select("lot.*").union(duplicates.distinct().select("lot.*"))
