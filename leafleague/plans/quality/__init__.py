"""Data quality checks to run on the transactions before publishing a ranking."""

from leafleague.plans.quality.coverage import (
    column_profile,
    report_reconciliation,
    sale_calendar,
    season_year_check,
)
from leafleague.plans.quality.gardens import (
    garden_listing_conflicts,
    garden_name_typos,
    garden_name_variants,
)
from leafleague.plans.quality.lots import (
    load_lateness,
    lot_price_outliers,
    repeated_lots,
)

__all__ = [
    "column_profile",
    "garden_listing_conflicts",
    "garden_name_typos",
    "garden_name_variants",
    "load_lateness",
    "lot_price_outliers",
    "repeated_lots",
    "report_reconciliation",
    "sale_calendar",
    "season_year_check",
]
