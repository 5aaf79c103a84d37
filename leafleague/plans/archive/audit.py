"""Internal consistency checks that find cells corrupted by manual edits in saved reports."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnull,
    lit,
    struct,
    try_sum,
    when,
)

from leafleague.functions.text import extract_number_text
from leafleague.operators.league_table import TOTAL_LABEL
from leafleague.sources.schemas import CELL_LETTERS
from leafleague.sources.scratch import stage, stage_if_large
from leafleague.sources.store import Store, Table
from leafleague.sources.tables import SourceLike, read_table

# Maximum error introduced by rounding to two decimal places.
ROUNDING_TOLERANCE = Decimal("0.005")

_CELL_KEY = {"sheet_id": "bigint", "row_no": "bigint", "column_letter": "string"}
FINDINGS = Table("findings", {**_CELL_KEY, "fault": "string", "cell_text": "string"})
FAULT_COUNTS = Table("fault_counts", {"sheet_id": "bigint", "faults": "bigint"})

_NUMERIC_LETTERS = CELL_LETTERS[1:]
_QUANTITY_LETTERS = "be"
_DIFFERENCE_OPERANDS = {"h": "be", "i": "cf"}
_RANK_TO_PRICE_LETTER = {"d": "c", "g": "f"}
# Cells are compared as decimals, falling back to doubles only on decimal overflow.
_EXACT, _ROUGH = "decimal(36,18)", "double"


def saved_report_audit(
    spark: SparkSession, data: SourceLike, *, output: str | None = None
) -> DataFrame:
    """Return the invalid cells in saved reports, and write them along with per-sheet fault counts.

    The fault types are `unreadable` (neither blank nor numeric), `difference` (does not match the
    operands in its row), `total` (does not match the column sum) and `order` (the next rank has a
    higher price). Checks that depend on an unparseable cell are skipped.
    """
    store = Store(spark, output)
    numeric_cols = {
        letter: extract_number_text(col(f"cell_{letter}"))
        for letter in _NUMERIC_LETTERS
    }
    rows = stage(read_table(spark, data, "saved_sheet_rows").withColumns(numeric_cols))
    findings = store.write(
        FINDINGS, _check_rows(rows).union(_check_totals(rows)).union(_check_ranks(rows))
    )
    fault_flags = rows.selectExpr("sheet_id", "0 AS fault").union(
        store.read(findings).selectExpr("sheet_id", "1")
    )
    fault_counts = fault_flags.groupBy("sheet_id").agg(F.sum("fault").alias("faults"))
    store.commit(findings, store.write(FAULT_COUNTS, fault_counts))
    return store.read(FINDINGS)


def _check_rows(rows: DataFrame) -> DataFrame:
    def is_diff_mismatch(diff_col: str, cur_col: str, prev_col: str) -> Column:
        def compute_error(dtype: str) -> Column:
            reported_diff, cur, prev = (
                col(name).try_cast(dtype) for name in (diff_col, cur_col, prev_col)
            )
            return cur - prev - reported_diff

        all_parseable = ~(
            _is_unparseable(diff_col)
            | _is_unparseable(cur_col)
            | _is_unparseable(prev_col)
        )
        null_mismatch = isnull(diff_col) != (isnull(cur_col) | isnull(prev_col))
        return all_parseable & (
            null_mismatch | _exceeds_tolerance(compute_error, lit(ROUNDING_TOLERANCE))
        )

    faults = {
        letter: when(_is_unparseable(letter), "unreadable")
        for letter in _NUMERIC_LETTERS
    }
    for letter, operands in _DIFFERENCE_OPERANDS.items():
        faults[letter] = faults[letter].when(
            is_diff_mismatch(letter, *operands), "difference"
        )
    return _explode_faults(rows, faults)


def _check_totals(rows: DataFrame) -> DataFrame:
    last_row_numbers = rows.groupBy("sheet_id").agg(F.max("row_no").alias("last_row"))
    is_last = col("row_no") == col("last_row")

    def is_total_mismatch(letter: str) -> Column:
        def compute_error(dtype: str) -> Column:
            amount = coalesce(letter, lit("0")).try_cast(dtype)
            residual = try_sum(when(is_last, -amount).otherwise(amount))
            return when(count(amount) == count("*"), residual)

        return ~bool_or(_is_unparseable(letter)) & _exceeds_tolerance(
            compute_error, count("*") * ROUNDING_TOLERANCE
        )

    cell_cols = [f"cell_{letter}" for letter in "a" + _QUANTITY_LETTERS]
    last_rows = (
        rows.join(stage_if_large(last_row_numbers), "sheet_id")
        .groupBy("sheet_id", col("last_row").alias("row_no"))
        .agg(
            *(F.max(when(is_last, col(name))).alias(name) for name in cell_cols),
            *(is_total_mismatch(letter).alias(letter) for letter in _QUANTITY_LETTERS),
        )
    )
    total_rows = last_rows.filter(col("cell_a") == TOTAL_LABEL)
    return _explode_faults(
        total_rows, {letter: when(col(letter), "total") for letter in _QUANTITY_LETTERS}
    )


def _check_ranks(rows: DataFrame) -> DataFrame:
    def build_sort_key(letter: str, offset: int = 0) -> Column:
        """Return a struct that sorts and compares by the cell's numeric value plus `offset`."""
        exact = col(letter).try_cast(_EXACT) + offset
        approx = coalesce(exact.cast(_ROUGH), col(letter).cast(_ROUGH) + offset)
        return struct(approx.alias("rough"), exact.alias("exact"))

    season_structs = (
        struct(
            lit(rank_letter).alias("column_letter"),
            col(f"cell_{rank_letter}").alias("cell_text"),
            build_sort_key(rank_letter).alias("rank"),
            build_sort_key(rank_letter, offset=1).alias("next_rank"),
            build_sort_key(price_letter).alias("price"),
        )
        for rank_letter, price_letter in _RANK_TO_PRICE_LETTER.items()
    )
    ranked = rows.select("sheet_id", "row_no", inline(array(*season_structs))).filter(
        "rank.rough IS NOT NULL AND price.rough IS NOT NULL"
    )
    max_price_by_rank = ranked.groupBy(
        "sheet_id", "column_letter", expr("rank AS next_rank")
    ).agg(F.max("price").alias("next_price"))
    return (
        ranked.join(
            stage_if_large(max_price_by_rank),
            ["sheet_id", "column_letter", "next_rank"],
        )
        .filter("price < next_price")
        .selectExpr(*_CELL_KEY, "'order' AS fault", "cell_text")
    )


def _is_unparseable(letter: str) -> Column:
    return expr(f"{letter} IS NULL AND coalesce(cell_{letter}, '') != ''")


def _exceeds_tolerance(error_fn: Callable[[str], Column], tolerance: Column) -> Column:
    return coalesce(*(F.abs(error_fn(dtype)) > tolerance for dtype in (_EXACT, _ROUGH)))


def _explode_faults(rows: DataFrame, faults: dict[str, Column]) -> DataFrame:
    cell_structs = (
        struct(
            lit(letter), fault.alias("fault"), col(f"cell_{letter}").alias("cell_text")
        )
        for letter, fault in faults.items()
    )
    exploded_cells = inline(array(*cell_structs)).alias(
        "column_letter", "fault", "cell_text"
    )
    return rows.select("sheet_id", "row_no", exploded_cells).filter("fault IS NOT NULL")
