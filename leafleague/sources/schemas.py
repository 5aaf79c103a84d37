"""Input table schemas, as mappings from column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Mapping

Columns = Mapping[str, str]

SALE_COLUMNS = {
    "season": "bigint",
    "fin_year": "string",
    "sale_no": "bigint",
    "centre": "string",
    "area": "string",
    "category": "string",
    "est_blf": "string",
    "garden_mdm": "string",
    "grade_mdm": "string",
    "buyer_mdm": "string",
    "buyer_group": "string",
    "broker_code": "string",
    "seller_group": "string",
    "sub_category": "string",
    "tea_type": "string",
    "sub_tea_type": "string",
    "total_weight": "decimal(18,3)",
    "sale_value": "decimal(18,2)",
}
LOT_COLUMNS = {"lot_id": "bigint", **SALE_COLUMNS, "sold_at": "timestamp_ntz"}
TRANSACTION_COLUMNS = {**LOT_COLUMNS, "loaded_at": "timestamp_ntz"}
AMENDMENT_COLUMNS = {
    "amendment_id": "bigint",
    "change_kind": "string",
    "amended_at": "timestamp_ntz",
    **LOT_COLUMNS,
}

CODE_LIST_COLUMNS = dict.fromkeys(
    ["areas", "centres", "categories", "est_blfs"], "array<string>"
)
SEGMENT_ID_COLUMNS = {"segment_no": "bigint", "segment": "string"}
PERIOD_COLUMNS = dict.fromkeys(
    ["cur_season", "prev_season", "from_week", "to_week"], "bigint"
)
SEGMENT_COLUMNS = {
    **SEGMENT_ID_COLUMNS,
    **CODE_LIST_COLUMNS,
    "cutoff": "decimal(18,3)",
    "cutoff_label": "string",
    "width_pad": "bigint",
}

CELL_LETTERS = "abcdefghi"
CELL_COLUMNS = {f"cell_{letter}": "string" for letter in CELL_LETTERS}

INPUT_TABLES: dict[str, Columns] = {
    "sale_transactions": TRANSACTION_COLUMNS,
    "lot_amendments": AMENDMENT_COLUMNS,
    "sale_export_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "raw_line": "string",
    },
    "saved_sheets": {
        "sheet_id": "bigint",
        "pack_id": "bigint",
        "list_pos": "bigint",
        "sheet_name": "string",
        "width_pad": "bigint",
    },
    "saved_sheet_rows": {"sheet_id": "bigint", "row_no": "bigint", **CELL_COLUMNS},
    "report_segments": SEGMENT_COLUMNS,
    "report_requests": {
        "request_id": "bigint",
        "report_name": "string",
        **CODE_LIST_COLUMNS,
        **PERIOD_COLUMNS,
        "cutoff": "decimal(18,3)",
    },
}


def to_ddl(columns: Columns) -> str:
    """Return the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
