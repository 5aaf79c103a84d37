"""Column expressions for quantities, proceeds and prices.

Amounts are summed as decimals, so totals and price ties do not depend on partitioning. A price is
computed with a single double-precision division of two such totals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, try_divide, zeroifnull

QTY = "decimal(28,3)"
VALUE = "decimal(28,2)"


def sum_quantity(weight: Column | str = "total_weight") -> Column:
    """Return the exact sum of weights, treating nulls as 0."""
    return zeroifnull(F.sum(weight)).cast(QTY)


def sum_value(value: Column | str = "sale_value") -> Column:
    """Return the exact sum of proceeds, treating nulls as 0."""
    return zeroifnull(F.sum(value)).cast(VALUE)


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide two amounts as doubles, returning null if the divisor is 0."""
    return try_divide(as_double(dividend), as_double(divisor))


def lot_price() -> Column:
    """Return the price per kilogram of a single transaction."""
    return safe_divide("sale_value", "total_weight")


def weighted_mean(measure: Column | str, weight: Column | str) -> Column:
    """Aggregate a measure to its weighted mean, summing the weights exactly."""
    return safe_divide(F.sum(as_double(measure) * as_double(weight)), F.sum(weight))


def round_to_hundredths(amount: Column | str) -> Column:
    """Round to two decimals as the reports do: scale by 100 as a double and round half to even."""
    return rint(as_double(amount) * 100) / 100


def as_double(amount: Column | str) -> Column:
    """Cast a column, given as a Column or by name, to double."""
    return (col(amount) if isinstance(amount, str) else amount).cast("double")
