"""Build the tally, a single-scan pre-aggregation of all the transaction data a report pack needs.

A tally aggregates routed transactions over the columns that no report uses. It keeps the original
column names, so it can be used in place of routed transactions. Tallies are also mergeable: merging
the tallies of two batches gives the tally of their union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, lit, when

from leafleague.functions.amounts import QTY, VALUE, sum_quantity, sum_value
from leafleague.functions.seasons import (
    sale_week,
    fin_year_matches_season,
    is_fin_year_malformed,
)
from leafleague.operators.routing import (
    CODE_LIST_COLUMNS,
    CODE_COLUMNS,
    route_to_segments,
)
from leafleague.sources.schemas import PERIOD_COLUMNS, SEGMENT_ID_COLUMNS

_TALLY_KEYS = {
    "garden_mdm": "string",
    "segment_no": "bigint",
    "season": "bigint",
    **dict.fromkeys(["fin_year", *CODE_COLUMNS], "string"),
}
TALLY_COLUMNS = {
    **_TALLY_KEYS,
    "row_count": "bigint",
    "sale_week": "bigint",
    "total_weight": QTY,
    "sale_value": VALUE,
}
# The transaction columns needed to build a tally.
REPORTED_COLUMNS = (
    "season",
    "fin_year",
    "sale_no",
    *CODE_COLUMNS,
    "garden_mdm",
    "total_weight",
    "sale_value",
)


def tally_transactions(transactions: DataFrame, reports: DataFrame) -> DataFrame:
    """Aggregate row count, last sale week and amounts by report, season, `fin_year`, codes and garden."""
    return merge_tallies(to_tally_rows(transactions, reports))


def to_tally_rows(transactions: DataFrame, reports: DataFrame) -> DataFrame:
    """Route transactions to reports and project them to the tally schema, without aggregating."""
    routed = route_to_segments(transactions, reports)
    tally_rows = routed.withColumns({"row_count": lit(1), "sale_week": sale_week()})
    return tally_rows.select(*TALLY_COLUMNS)


def merge_tallies(tallies: DataFrame) -> DataFrame:
    """Aggregate the rows of one or more tallies into one row per tally key."""
    return tallies.groupBy(*_TALLY_KEYS).agg(
        F.sum("row_count").alias("row_count"),
        F.max("sale_week").alias("sale_week"),
        sum_quantity().alias("total_weight"),
        sum_value().alias("sale_value"),
    )


def with_report_settings(tally: DataFrame, reports: DataFrame) -> DataFrame:
    """Add each report's name, period and cut-off, which are left out of the large shuffle."""
    return tally.join(reports.drop(*CODE_LIST_COLUMNS.values()), "segment_no")


def validate_reports(
    tally: DataFrame, reports: DataFrame, *, strict: bool
) -> DataFrame:
    """Return one row per report with its validation status and, if it failed, the reason.

    In strict mode, a report fails as `bad_year` if any selected row has a malformed financial year,
    or else as `missing_season` if either season has no reportable rows. Otherwise it is `ok`.
    """
    is_reportable = fin_year_matches_season() & isnotnull("garden_mdm")
    # Union in a placeholder row per report so that reports without transactions also get a status.
    report_stats = (
        tally.unionByName(reports, allowMissingColumns=True)
        .groupBy(*SEGMENT_ID_COLUMNS, *PERIOD_COLUMNS)
        .agg(
            F.sum("row_count").alias("selected"),
            F.sum(when(is_fin_year_malformed(), col("row_count"))).alias("bad_years"),
            count_if(is_reportable & expr("season = cur_season")).alias("cur_entries"),
            count_if(is_reportable & expr("season = prev_season")).alias(
                "prev_entries"
            ),
        )
    )
    return report_stats.selectExpr(
        *SEGMENT_ID_COLUMNS,
        *PERIOD_COLUMNS,
        f"""CASE
              WHEN {strict} AND bad_years > 0 THEN 'bad_year'
              WHEN {strict} AND least(cur_entries, prev_entries) = 0 THEN 'missing_season'
              ELSE 'ok'
            END AS status""",
        """CASE status
             WHEN 'bad_year' THEN concat('rows with an unreadable fin_year: ', bad_years)
             WHEN 'missing_season'
               THEN concat('nothing sold in season ', if(cur_entries = 0, cur_season, prev_season))
           END AS reason""",
        "zeroifnull(selected) AS selected_rows",
        "zeroifnull(bad_years) AS bad_year_rows",
    )
