"""Jobs that combine, audit, clean and size reports saved individually as text."""

from leafleague.plans.archive.audit import saved_report_audit
from leafleague.plans.archive.cells import (
    sheet_column_widths,
    sheet_drop_inactive,
    sheet_numeric_cleaning,
)
from leafleague.plans.archive.combine import combine_saved_reports

__all__ = [
    "combine_saved_reports",
    "saved_report_audit",
    "sheet_column_widths",
    "sheet_drop_inactive",
    "sheet_numeric_cleaning",
]
