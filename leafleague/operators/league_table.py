"""Build the league table: gardens ranked by price, current vs. previous season, with a grand total.

The order of the steps affects the results. Ranks use unrounded prices, differences use rounded
metrics, and inactive gardens are filtered out only after ranking, so they may consume a rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnull, lit

from leafleague.functions.amounts import safe_divide, round_to_hundredths
from leafleague.operators.ordering import DenseRank, SizedGroups, RunningSum
from leafleague.operators.selection import filter_valid_year
from leafleague.operators.standings import priced_value, qualifying_price
from leafleague.sources.schemas import SEGMENT_ID_COLUMNS

TOTAL_LABEL = "Grand Total"
LEAGUE_COLUMNS = {
    **SEGMENT_ID_COLUMNS,
    "row_no": "bigint",
    "garden": "string",
    "is_total": "boolean",
    "cur_sold_qty": "double",
    "cur_avg_price": "double",
    "cur_rank": "bigint",
    "prev_sold_qty": "double",
    "prev_avg_price": "double",
    "prev_rank": "bigint",
    "diff_qty": "double",
    "diff_price": "double",
}

_SEASON_PREFIXES = ("cur", "prev")


def build_league_tables(routed: DataFrame) -> DataFrame:
    """Build each report's league table from its routed transactions or pre-aggregated totals."""
    return rank_and_number(
        compute_display_metrics(with_total_row(aggregate_by_garden(routed)))
    )


def aggregate_by_garden(routed: DataFrame) -> DataFrame:
    """Sum each garden's exact quantity and value for both seasons; null for a season with no rows.

    Conditional aggregation into per-season columns avoids a join or a pivot.
    """
    sums = (
        f"sum(zeroifnull({column})) FILTER (WHERE season = {prefix}_season) AS {prefix}_{name}"
        for prefix in _SEASON_PREFIXES
        for name, column in {"qty": "total_weight", "value": "sale_value"}.items()
    )
    rows = filter_valid_year(routed, "garden_mdm")
    return rows.groupBy(
        F.expr("garden_mdm AS garden"), *SEGMENT_ID_COLUMNS, "cutoff"
    ).agg(*map(F.expr, sums))


def with_total_row(gardens: DataFrame) -> DataFrame:
    """Append a grand total row for each report, with null `garden` and `cutoff`."""
    sums: list[Column] = []
    for prefix in _SEASON_PREFIXES:
        qty, value = f"{prefix}_qty", f"{prefix}_value"
        sums += [F.sum(qty).alias(qty), F.sum(priced_value(qty, value)).alias(value)]
    return gardens.unionByName(
        gardens.groupBy(*SEGMENT_ID_COLUMNS).agg(*sums), allowMissingColumns=True
    )


def compute_display_metrics(totals: DataFrame) -> DataFrame:
    """Compute row labels, rounded metrics and their differences, and unrounded ranking scores."""
    metrics = {
        "is_total": isnull("garden"),
        "garden": coalesce("garden", lit(TOTAL_LABEL)),
    }
    for prefix in _SEASON_PREFIXES:
        qty = f"{prefix}_qty"
        price = safe_divide(f"{prefix}_value", qty)
        metrics[f"{prefix}_sold_qty"] = round_to_hundredths(qty)
        metrics[f"{prefix}_avg_price"] = round_to_hundredths(price)
        metrics[f"{prefix}_score"] = qualifying_price(col("cutoff"), qty, price)
    for diff_name, metric in {
        "diff_qty": "sold_qty",
        "diff_price": "avg_price",
    }.items():
        metrics[diff_name] = round_to_hundredths(
            metrics[f"cur_{metric}"] - metrics[f"prev_{metric}"]
        )
    return totals.select(
        *SEGMENT_ID_COLUMNS, *(expr.alias(name) for name, expr in metrics.items())
    )


def rank_and_number(metrics: DataFrame) -> DataFrame:
    """Rank both seasons, drop rows with no displayed quantity in either, and number the rest.

    Ranked gardens come first, then unranked ones by price, then the total; ties are broken by
    name. This is also the current season's rank order, so a single sort produces both.
    """
    is_active = F.expr("cur_sold_qty != 0 OR prev_sold_qty != 0")
    ranked = (
        SizedGroups.of(metrics, ["segment_no"])
        .adding([desc("prev_score"), "garden"], prev_rank=DenseRank(col("prev_score")))
        .adding(
            [desc("cur_score"), "is_total", desc("cur_avg_price"), "garden"],
            row_no=RunningSum(is_active.cast("int")),
            cur_rank=DenseRank(col("cur_score")),
        )
    )
    return ranked.rows.filter(is_active).selectExpr(*LEAGUE_COLUMNS)
