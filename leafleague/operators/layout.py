"""Report layout: header lines, formatted sheet cells and column widths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    format_string,
    inline,
    lit,
    struct,
    zeroifnull,
)

from leafleague.functions.seasons import fin_year_label, shown_sale_no
from leafleague.functions.text import digits_text, lakh_text, plain_text, whole_text
from leafleague.operators.selection import filter_valid_year
from leafleague.sources.schemas import CELL_COLUMNS, CELL_LETTERS, SEGMENT_ID_COLUMNS

SHEET_TITLE = "League Table"
DUPLICATE_NAME_SUFFIX = "_copy"

# One entry per header line: a format string followed by the aggregates that fill it in.
_HEADER_FIELDS = [
    ("Area: %s", "array_join(sort_array(collect_set(area)), ',')"),
    ("Est / Blf: %s", "array_join(sort_array(collect_set(est_blf)), ',')"),
    ("Centre: %s", "array_join(sort_array(collect_set(centre)), ', ')"),
    ("Current Season: Season- %s FY- %s", "max(season)", "max(fin_year)"),
    ("Previous Season: Season- %s FY- %s", "min(season)", "min(fin_year)"),
    ("From Sale No: %s", "max(from_sale)"),
    ("Category: %s", "array_join(sort_array(collect_set(category)), ',')"),
    ("To Sale No: %s", "max_by(sale_no, sale_week)"),
    ("Cut Off Qty: %s", "max(cutoff_label)"),
]

# The metrics in sheet columns B to I: heading, league table column and number formatter.
_METRIC_COLUMNS = [
    ("Sold Qty", "cur_sold_qty", lakh_text),
    ("Avg Price", "cur_avg_price", lakh_text),
    ("Rank", "cur_rank", lakh_text),
    ("Sold Qty", "prev_sold_qty", lakh_text),
    ("Avg Price", "prev_avg_price", lakh_text),
    ("Rank", "prev_rank", digits_text),
    ("Diff Qty", "diff_qty", whole_text),
    ("Diff Price", "diff_price", whole_text),
]

_TITLE_LINE = 1
_SEASONS_LINE = _TITLE_LINE + len(_HEADER_FIELDS) + 1
_HEADINGS_LINE = _SEASONS_LINE + 1


def build_header_lines(routed: DataFrame) -> DataFrame:
    """Build nine header lines per report that summarize its actual input data.

    `routed` holds routed transactions with their `sale_week`, or their pre-aggregated totals. Rows
    without a garden are included here, although the league table excludes them.
    """
    from_sale = shown_sale_no(col("from_week"))
    sale_no = shown_sale_no(col("sale_week"))
    rows = filter_valid_year(routed).withColumns(
        {"from_sale": from_sale, "sale_no": sale_no}
    )
    lines = [
        format_string(template, *map(expr, exprs))
        for template, *exprs in _HEADER_FIELDS
    ]
    return (
        rows.groupBy(*SEGMENT_ID_COLUMNS)
        .agg(array(*lines).alias("lines"))
        .selectExpr(*SEGMENT_ID_COLUMNS, "posexplode(lines) AS (place, line)")
        .selectExpr(*SEGMENT_ID_COLUMNS, "place + 1L AS line_no", "line")
    )


def build_sheet_lines(
    reports: DataFrame, league: DataFrame, headers: DataFrame
) -> DataFrame:
    """Render each report as numbered lines of nine text cells: title, header, headings, body."""
    title = struct(*_build_line(lit(_TITLE_LINE), lit(SHEET_TITLE)))
    header = _build_line(col("line_no") + _TITLE_LINE, col("line"))
    metrics = [formatter(col(column)) for _, column, formatter in _METRIC_COLUMNS]
    body = _build_line(col("row_no") + _HEADINGS_LINE, col("garden"), *metrics)
    return (
        reports.select(*SEGMENT_ID_COLUMNS, inline(array(title, *_heading_lines())))
        .unionByName(
            headers.join(reports, "segment_no", "left_semi").select(
                *SEGMENT_ID_COLUMNS, *header
            )
        )
        .unionByName(league.select(*SEGMENT_ID_COLUMNS, *body))
    )


def compute_report_widths(reports: DataFrame, league: DataFrame) -> DataFrame:
    """Compute column widths that fit each report's headings and metrics, including decimals."""
    metrics = [
        (digits_text if heading == "Rank" else plain_text)(col(column))
        for heading, column, _ in _METRIC_COLUMNS
    ]
    headings = reports.select("segment_no", inline(array(*_heading_lines()))).drop(
        "line_no"
    )
    body = league.select("segment_no", *_pad_cells(col("garden"), *metrics))
    return compute_column_widths(reports, headings.union(body), "segment_no")


def compute_column_widths(sheets: DataFrame, cells: DataFrame, key: str) -> DataFrame:
    """Return each sheet column's maximum text length, and its width after adding `width_pad`."""
    max_lengths = cells.groupBy(key).agg(
        *(expr(f"max(length(cell_{letter})) AS {letter}") for letter in CELL_LETTERS)
    )
    return (
        sheets.join(max_lengths, key, "left")
        .unpivot([key, "width_pad"], list(CELL_LETTERS), "column_letter", "length")
        .withColumn("longest", zeroifnull("length").cast("long"))
        .selectExpr(key, "column_letter", "longest", "longest + width_pad AS width")
    )


def _heading_lines() -> list[Column]:
    """Build a report's two column heading lines from its `cur_season` and `prev_season`."""
    cur = fin_year_label(col("cur_season"))
    prev = fin_year_label(col("prev_season"))
    lines = {
        _SEASONS_LINE: ["Season", cur, "", "", prev, "", "", "Difference"],
        _HEADINGS_LINE: ["Garden", *(heading for heading, _, _ in _METRIC_COLUMNS)],
    }
    return [
        struct(*_build_line(lit(no), *map(lit, cells))) for no, cells in lines.items()
    ]


def _build_line(line_no: Column, *cells: Column) -> list[Column]:
    return [line_no.cast("long").alias("line_no"), *_pad_cells(*cells)]


def _pad_cells(*cells: Column) -> list[Column]:
    padded = [*cells, *[lit("")] * (len(CELL_COLUMNS) - len(cells))]
    return [cell.alias(name) for name, cell in zip(CELL_COLUMNS, padded, strict=True)]
