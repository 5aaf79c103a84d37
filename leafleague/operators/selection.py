"""Common transaction filters applied at the start of most jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leafleague.functions.seasons import fin_year_matches_season

# A market is the set of lots of the same grade, in the same sale at the same centre.
MARKET_KEYS = ("season", "sale_no", "centre", "grade_mdm")


def filter_valid_year(transactions: DataFrame, *required_cols: str) -> DataFrame:
    """Keep rows whose financial year matches their season and whose required columns are non-null."""
    valid_df = transactions.filter(fin_year_matches_season())
    if not required_cols:
        return valid_df
    # Unlike `dropna`, these predicates are pushed down to the file scan.
    return valid_df.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in required_cols)
    )


def filter_priced_lots(transactions: DataFrame, *required_cols: str) -> DataFrame:
    """Keep rows with a valid financial year and a positive weight and value."""
    return filter_valid_year(transactions, *required_cols).filter(
        "total_weight > 0 AND sale_value > 0"
    )


def filter_market_lots(transactions: DataFrame) -> DataFrame:
    """Keep priced lots with a non-null garden and market keys."""
    return filter_priced_lots(transactions, *MARKET_KEYS, "garden_mdm")


def filter_purchases(transactions: DataFrame) -> DataFrame:
    """Keep rows with a valid financial year, a non-null garden and buyer, and a positive weight."""
    return filter_valid_year(transactions, "garden_mdm", "buyer_mdm").filter(
        "total_weight > 0"
    )
