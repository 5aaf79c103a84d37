"""Join transactions to all matching segments in a single pass over the data."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import broadcast, col, expr, lit

from leafleague.functions.seasons import in_week_range, sale_week

CODE_LIST_COLUMNS = {
    "area": "areas",
    "centre": "centres",
    "category": "categories",
    "est_blf": "est_blfs",
}
CODE_COLUMNS = list(CODE_LIST_COLUMNS)

MAX_BROADCAST_SEGMENTS = 2_000
MAX_BROADCAST_KEYS = 500_000


def route_to_segments(transactions: DataFrame, segments: DataFrame) -> DataFrame:
    """Return one row per transaction and matching segment, with the segment's columns added.

    Segments that define a period match only transactions within it. When the segments are small
    enough (the usual case), they are broadcast and the scan is pre-filtered to the values they
    reference. Otherwise a sort-merge join is used, in which Spark splits skewed partitions.
    """
    segment_keys = explode_segment_keys(segments)
    segment_rows = segments.take(MAX_BROADCAST_SEGMENTS + 1)
    if (
        len(segment_rows) <= MAX_BROADCAST_SEGMENTS
        and _count_segment_keys(segment_rows) <= MAX_BROADCAST_KEYS
    ):
        routed = transactions.filter(_any_segment_predicate(segment_rows)).join(
            broadcast(segment_keys), CODE_COLUMNS
        )
    else:
        routed = transactions.join(segment_keys.hint("merge"), CODE_COLUMNS)
    if "from_week" not in segments.columns:
        return routed
    in_period = sale_week().between(col("from_week"), col("to_week"))
    return routed.filter(expr("season IN (cur_season, prev_season)") & in_period)


def explode_segment_keys(segments: DataFrame) -> DataFrame:
    """Explode each segment into one row per distinct code combination, for use in an equi-join."""
    passthrough_cols = (
        name for name in segments.columns if name not in CODE_LIST_COLUMNS.values()
    )
    explode_exprs = (
        f"explode(array_distinct({list_col})) AS {code_col}"
        for code_col, list_col in CODE_LIST_COLUMNS.items()
    )
    return segments.selectExpr(*passthrough_cols, *explode_exprs)


def _count_segment_keys(segments: list[Row]) -> int:
    return sum(
        math.prod(
            len(segment[list_col] or ()) for list_col in CODE_LIST_COLUMNS.values()
        )
        for segment in segments
    )


def _any_segment_predicate(segments: list[Row]) -> Column:
    predicate = lit(True)
    for code_col, list_col in CODE_LIST_COLUMNS.items():
        codes = {value for segment in segments for value in segment[list_col] or ()}
        predicate &= col(code_col).isin(sorted(codes - {None}))
    if segments and "from_week" in segments[0]:
        seasons = {
            season
            for segment in segments
            for season in (segment.cur_season, segment.prev_season)
        }
        predicate &= col("season").isin(sorted(seasons)) & in_week_range(
            min(segment.from_week for segment in segments),
            max(segment.to_week for segment in segments),
        )
    return predicate
