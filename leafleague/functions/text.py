"""Locale-independent number formatting, and number parsing for manually edited cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    format_number,
    lit,
    regexp_replace,
    replace,
    when,
)

_DIGIT_BEFORE_LAKH_GROUPS = r"([0-9])(?=(?:[0-9]{2})*[0-9]{3}\z)"
_PLAIN_NUMBER = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def plain_text(amount: Column) -> Column:
    """Format with thousands separators and 1-2 decimals: `12,345.0`, `0.88`. Empty for null."""
    without_negative_zero = amount + 0
    return _null_to_empty(
        call_function("format_number", without_negative_zero, lit("#,##0.0#"))
    )


def whole_text(amount: Column) -> Column:
    """Format as an integer (HALF_UP) with thousands separators: `-1,234,568`. Empty for null."""
    return _null_to_empty(format_number(_cast_to_integral(amount), 0))


def lakh_text(amount: Column) -> Column:
    """Format as an integer (HALF_UP) with Indian lakh grouping: `-12,34,568`. Empty for null."""
    return regexp_replace(digits_text(amount), _DIGIT_BEFORE_LAKH_GROUPS, "$1,")


def digits_text(amount: Column) -> Column:
    """Format as an integer (HALF_UP) without separators. Empty for null."""
    return _null_to_empty(_cast_to_integral(amount).cast("string"))


def extract_number_text(cell: Column) -> Column:
    """Strip commas from a cell and return the numeric string, or null if it is not a number."""
    stripped = replace(cell, lit(","))
    return when(stripped.rlike(_PLAIN_NUMBER), stripped)


def read_formatted(cell: Column) -> Column:
    """Parse `plain_text` output. Null or empty cells become 0 and non-numeric text becomes null."""
    return when(_null_to_empty(cell) == "", 0.0).otherwise(
        extract_number_text(cell).cast("double")
    )


def parse_number_lenient(cell: Column, *, signed: bool) -> Column:
    """Parse a cell as a double after stripping units, notes and separators; null on failure.

    Minus signs are also stripped unless `signed` is true.
    """
    non_numeric_pattern = r"[^0-9.\-]+" if signed else r"[^0-9.]+"
    return regexp_replace(cell, non_numeric_pattern, "").try_cast("double")


def _cast_to_integral(amount: Column) -> Column:
    return amount.cast("decimal(38,0)")


def _null_to_empty(text: Column) -> Column:
    return coalesce(text, lit(""))
