"""Parse, filter and size the formatted and manually edited cells of saved reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leafleague.functions.text import read_formatted, parse_number_lenient
from leafleague.operators.layout import compute_column_widths
from leafleague.operators.ordering import RowNumber, with_window_measures
from leafleague.sources.tables import SourceLike, read_table

_MEASURE_CELLS = "bcdefg"
_DIFFERENCE_CELLS = "hi"


def sheet_numeric_cleaning(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Parse saved report cells as numbers. Only the difference columns keep a minus sign."""
    numeric_cols = (
        parse_number_lenient(
            col(f"cell_{letter}"), signed=letter in _DIFFERENCE_CELLS
        ).alias(f"num_{letter}")
        for letter in _MEASURE_CELLS + _DIFFERENCE_CELLS
    )
    return read_table(spark, data, "saved_sheet_rows").select(
        "sheet_id", "row_no", *numeric_cols
    )


def sheet_drop_inactive(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Drop saved rows with zero quantity in both seasons, and renumber the remaining rows.

    Rows with an unparseable quantity are kept, since the true quantity may be non-zero.
    """
    rows = read_table(spark, data, "saved_sheet_rows").select(
        "sheet_id",
        "row_no",
        col("cell_a").alias("garden"),
        read_formatted(col("cell_b")).alias("cur_qty"),
        read_formatted(col("cell_e")).alias("prev_qty"),
    )
    active_rows = rows.filter("NOT (cur_qty <=> 0 AND prev_qty <=> 0)")
    renumbered = with_window_measures(
        active_rows, ["sheet_id"], ["row_no"], new_row_no=RowNumber()
    )
    return renumbered.select(
        "sheet_id", "row_no", "new_row_no", "garden", "cur_qty", "prev_qty"
    )


def sheet_column_widths(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Compute each saved report's column widths as the maximum text length plus padding."""
    sheets = read_table(spark, data, "saved_sheets")
    return compute_column_widths(
        sheets, read_table(spark, data, "saved_sheet_rows"), "sheet_id"
    )
