"""Combine separately saved reports into packs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leafleague.operators.layout import DUPLICATE_NAME_SUFFIX
from leafleague.operators.ordering import RowNumber, with_window_measures
from leafleague.sources.schemas import CELL_COLUMNS, INPUT_TABLES
from leafleague.sources.scratch import stage_if_large
from leafleague.sources.store import Store, Table
from leafleague.sources.tables import SourceLike, read_table

# There are many small packs, so the table is sorted by pack rather than partitioned by it.
COMBINED_PACKS = Table(
    "combined_packs",
    {
        "pack_id": "bigint",
        "sheet_no": "bigint",
        "sheet_name": "string",
        "sheet_id": "bigint",
        "row_no": "bigint",
        **CELL_COLUMNS,
    },
    order_by=("pack_id", "sheet_no", "row_no"),
)
SKIPPED_SHEETS = Table("skipped_sheets", INPUT_TABLES["saved_sheets"])


def combine_saved_reports(
    spark: SparkSession, data: SourceLike, *, output: str | None = None
) -> DataFrame:
    """Publish saved reports as packs in list order, adding a suffix to duplicate sheet names.

    Empty sheets, such as those left by a failed run, are excluded from numbering and naming, and
    are written to the skipped sheets table.
    """
    store = Store(spark, output)
    sheets = read_table(spark, data, "saved_sheets")
    rows = read_table(spark, data, "saved_sheet_rows")
    non_empty_ids = stage_if_large(rows.select("sheet_id").distinct())
    numbered_sheets = stage_if_large(
        _number_and_name_sheets(sheets.join(non_empty_ids, "sheet_id", "left_semi"))
    )
    tables = {
        COMBINED_PACKS: rows.join(numbered_sheets, "sheet_id"),
        SKIPPED_SHEETS: sheets.join(non_empty_ids, "sheet_id", "left_anti"),
    }
    store.commit(*store.write_all(tables))
    return store.read_in_order(COMBINED_PACKS)


def _number_and_name_sheets(sheets: DataFrame) -> DataFrame:
    order_cols = ["list_pos", "sheet_id"]
    numbered = with_window_measures(
        sheets, ["pack_id"], order_cols, sheet_no=RowNumber()
    )
    with_occurrence = with_window_measures(
        numbered, ["pack_id", "sheet_name"], order_cols, use_no=RowNumber()
    )
    return with_occurrence.selectExpr(
        "pack_id",
        "sheet_no",
        f"concat(sheet_name, if(use_no > 1, '{DUPLICATE_NAME_SUFFIX}', '')) AS sheet_name",
        "sheet_id",
    )
