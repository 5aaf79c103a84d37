"""Pivot helpers for comparing measures across seasons or other versions of the same data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def pivot_sides(
    df: DataFrame,
    keys: Sequence[str],
    side_predicates: Mapping[str, Column],
    measures: Sequence[str],
    naming: str = "{side}_{measure}",
) -> DataFrame:
    """Pivot rows that are unique per key and side into one row per key.

    `side_predicates` maps each side's name to the predicate that selects its rows. A side with no
    matching row yields nulls.
    """
    return df.groupBy(*keys).agg(
        *(
            F.max(when(predicate, col(measure))).alias(
                naming.format(side=side, measure=measure)
            )
            for side, predicate in side_predicates.items()
            for measure in measures
        )
    )
