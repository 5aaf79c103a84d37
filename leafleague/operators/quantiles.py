"""Exact weighted quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from leafleague.operators.ordering import GroupSum, RunningSum, with_window_measures


def exact_quantiles(
    df: DataFrame,
    group_keys: Sequence[str],
    value_col: str,
    weight: Column,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's total `weight` and its weighted quantiles of `value_col`.

    A quantile is the smallest value whose cumulative weight reaches that fraction of the total.
    Equal values are aggregated before the shuffle, and cross-multiplication avoids division.
    """
    distinct_values = df.groupBy(*group_keys, value_col).agg(
        F.sum(weight).alias("weight")
    )
    value_weight = col("weight")
    cumulative = with_window_measures(
        distinct_values,
        group_keys,
        [value_col],
        so_far=RunningSum(value_weight),
        whole=GroupSum(value_weight),
    )

    def compute_quantile(fraction: Fraction) -> Column:
        is_reached = (
            col("so_far") * fraction.denominator >= col("whole") * fraction.numerator
        )
        return F.min(when(is_reached, col(value_col)))

    return cumulative.groupBy(*group_keys).agg(
        F.sum("weight").alias("weight"),
        *(
            compute_quantile(fraction).alias(name)
            for name, fraction in quantiles.items()
        ),
    )
