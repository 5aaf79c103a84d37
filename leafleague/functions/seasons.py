"""Auction calendar helpers.

A season starts in April with sale 14 and ends with sale 13 of the next year. Renumbering sales
1 to 13 as 53 to 65 gives the *sale week*, which increases monotonically within a season.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit, lpad, pmod, substring, when

WEEKS_IN_YEAR = 52
FIRST_WEEK = 14
CLOSING_SALE_NO = 13
LAST_WEEK = CLOSING_SALE_NO + WEEKS_IN_YEAR


@dataclass(frozen=True)
class Period:
    """The two seasons that a report compares, and the range of sale weeks it covers in each."""

    cur_season: int = 2025
    prev_season: int = 2024
    from_week: int = FIRST_WEEK
    to_week: int = 21

    @classmethod
    def whole(cls, cur_season: int, prev_season: int) -> Period:
        """Create a period that covers both seasons in full."""
        return cls(cur_season, prev_season, FIRST_WEEK, LAST_WEEK)

    def up_to_sale(self, last_sale: int) -> Period:
        """Return a copy of this period that ends at the given sale number, inclusive."""
        return replace(self, to_week=sale_no_to_week(last_sale))

    def covers(self) -> Column:
        """Return a predicate for transactions in the week range of either season."""
        in_seasons = col("season").isin(self.cur_season, self.prev_season)
        return in_seasons & in_week_range(self.from_week, self.to_week)

    def covers_current(self) -> Column:
        """Return a predicate for transactions in the week range of the current season."""
        return (col("season") == self.cur_season) & in_week_range(
            self.from_week, self.to_week
        )

    def sides(self) -> dict[str, Column]:
        """Return the current and previous season predicates, keyed by column prefix."""
        season = col("season")
        return {"cur": season == self.cur_season, "prev": season == self.prev_season}


DEFAULT_PERIOD = Period()


def sale_week() -> Column:
    """Derive the sale week from the `sale_no` column."""
    sale_no = col("sale_no")
    return when(sale_no.between(1, CLOSING_SALE_NO), sale_no + WEEKS_IN_YEAR).otherwise(
        sale_no
    )


def sale_no_to_week(sale_no: int) -> int:
    """Convert a scalar sale number to its sale week."""
    return sale_no + WEEKS_IN_YEAR if 1 <= sale_no <= CLOSING_SALE_NO else sale_no


def shown_sale_no(week: Column) -> Column:
    """Convert a sale week back to its sale number for display."""
    return when(week > WEEKS_IN_YEAR, week - WEEKS_IN_YEAR).otherwise(week)


def in_week_range(first: int = FIRST_WEEK, last: int = LAST_WEEK) -> Column:
    """Return a predicate for sale weeks from `first` to `last`, inclusive.

    The predicate filters on `sale_no` directly, so it can be pushed down to the file scan.
    """
    sale_ranges = [
        (first, min(last, 0)),
        (max(first - WEEKS_IN_YEAR, 1), min(last - WEEKS_IN_YEAR, CLOSING_SALE_NO)),
        (max(first, FIRST_WEEK), last),
    ]
    predicate = lit(False)
    for low, high in sale_ranges:
        if low <= high:
            predicate |= col("sale_no").between(low, high)
    return predicate


def fin_year_matches_season() -> Column:
    """Check whether `fin_year` starts with `season`. Reports exclude rows that fail this check."""
    return col("fin_year").startswith(col("season").cast("string"))


def is_fin_year_malformed() -> Column:
    """Check whether `fin_year` is non-null but does not start with four digits."""
    return ~col("fin_year").rlike("^[0-9]{4}")


def fin_year_status() -> Column:
    """Return the validation status of `fin_year`: missing, unreadable, mismatch or ok."""
    return (
        when(col("season").isNull() | col("fin_year").isNull(), "missing")
        .when(is_fin_year_malformed(), "unreadable")
        .when(substring("fin_year", 1, 4).try_cast("long") != col("season"), "mismatch")
        .otherwise("ok")
    )


def fin_year_label(season: Column) -> Column:
    """Format a season as a financial year label, e.g. 2025 as `2025-26`."""
    return concat_ws(
        "-", season, lpad(pmod(season % 100 + 1, 100).cast("string"), 2, "0")
    )


def loaded_before(cutoff: str) -> Column:
    """Check whether a row was loaded before an ISO date or timestamp, in warehouse local time."""
    return col("loaded_at") < lit(cutoff).cast("timestamp_ntz")
