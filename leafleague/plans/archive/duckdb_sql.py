"""DuckDB reference queries that define the expected output of the saved report jobs."""

COMBINE_SAVED_REPORTS = """
    WITH placed AS (
        SELECT pack_id,
               row_number() OVER (PARTITION BY pack_id ORDER BY list_pos, sheet_id) AS sheet_no,
               sheet_name || if(row_number() OVER (
                   PARTITION BY pack_id, sheet_name ORDER BY list_pos, sheet_id) = 1, '', '_copy')
                   AS sheet_name,
               sheet_id
        FROM saved_sheets WHERE sheet_id IN (SELECT sheet_id FROM saved_sheet_rows))
    SELECT * FROM placed JOIN saved_sheet_rows USING (sheet_id)"""


def _clean_number_sql(letter: str, allowed_chars: str) -> str:
    cleaned = f"regexp_replace(cell_{letter}, '[^{allowed_chars}]', '', 'g')"
    is_number = rf"regexp_full_match({cleaned}, '-?(\d+\.?\d*|\.\d+)')"
    return f"CASE WHEN {is_number} THEN CAST({cleaned} AS DOUBLE) END AS num_{letter}"


SHEET_NUMERIC_CLEANING = f"""
    SELECT sheet_id, row_no, {", ".join(_clean_number_sql(letter, "0-9.") for letter in "bcdefg")},
           {", ".join(_clean_number_sql(letter, "0-9.-") for letter in "hi")}
    FROM saved_sheet_rows"""


def _parse_quantity_sql(cell: str) -> str:
    without_commas = f"replace({cell}, ',', '')"
    return rf"""CASE WHEN coalesce({cell}, '') = '' THEN 0
                     WHEN regexp_full_match({without_commas}, '-?\d+(\.\d+)?')
                     THEN CAST({without_commas} AS DOUBLE) END"""


SHEET_DROP_INACTIVE = f"""
    SELECT sheet_id, row_no,
           row_number() OVER (PARTITION BY sheet_id ORDER BY row_no) AS new_row_no,
           cell_a AS garden, {_parse_quantity_sql("cell_b")} AS cur_qty, {_parse_quantity_sql("cell_e")} AS prev_qty
    FROM saved_sheet_rows WHERE cur_qty IS DISTINCT FROM 0 OR prev_qty IS DISTINCT FROM 0"""

SHEET_COLUMN_WIDTHS = """
    WITH cells AS (
        SELECT sheet_id, width_pad, unnest(string_split('abcdefghi', '')) AS column_letter,
               unnest([cell_a, cell_b, cell_c, cell_d, cell_e, cell_f, cell_g, cell_h, cell_i])
                   AS cell
        FROM saved_sheets LEFT JOIN saved_sheet_rows USING (sheet_id))
    SELECT sheet_id, column_letter, coalesce(max(length(cell)), 0) AS longest,
           longest + width_pad AS width
    FROM cells GROUP BY sheet_id, column_letter, width_pad"""

SAVED_REPORT_AUDIT = r"""
    WITH texts AS (
        SELECT sheet_id, row_no, unnest(string_split('bcdefghi', '')) AS column_letter,
               unnest([cell_b, cell_c, cell_d, cell_e, cell_f, cell_g, cell_h, cell_i]) AS cell,
               coalesce(cell_a = 'Grand Total', false)
                   AND row_no = max(row_no) OVER (PARTITION BY sheet_id) AS is_total
        FROM saved_sheet_rows),
    numbers AS (
        SELECT *, coalesce(cell, '') = '' AS blank,
               CASE WHEN regexp_full_match(replace(cell, ',', ''), '-?\d+(\.\d+)?')
                    THEN CAST(replace(cell, ',', '') AS DECIMAL(38,16)) END AS n
        FROM texts),
    cells AS (
        SELECT *, lag(n, 1) OVER across AS price,
               lag(n, 6) OVER across AS cur, lag(blank, 6) OVER across AS cur_blank,
               lag(n, 3) OVER across AS prev, lag(blank, 3) OVER across AS prev_blank,
               bool_and(blank OR n IS NOT NULL) OVER down AS readable, count(*) OVER down AS height,
               coalesce(sum(n) FILTER (NOT is_total) OVER down, 0) AS added_up
        FROM numbers
        WINDOW across AS (PARTITION BY sheet_id, row_no ORDER BY column_letter),
               down AS (PARTITION BY sheet_id, column_letter))
    FROM (
        SELECT sheet_id, row_no, column_letter, CASE
            WHEN NOT blank AND n IS NULL THEN 'unreadable'
            WHEN column_letter IN ('h', 'i')
                 AND (cur_blank OR cur IS NOT NULL) AND (prev_blank OR prev IS NOT NULL)
                 AND (blank <> (cur_blank OR prev_blank) OR abs(cur - prev - n) > 0.005)
                THEN 'difference'
            WHEN column_letter IN ('b', 'e') AND is_total AND readable
                 AND abs(coalesce(n, 0) - added_up) > 0.005 * height THEN 'total'
            WHEN column_letter IN ('d', 'g') AND price < (
                SELECT max(price) FROM cells below
                WHERE below.sheet_id = cells.sheet_id AND below.n = cells.n + 1
                  AND below.column_letter = cells.column_letter) THEN 'order'
            END AS fault, cell AS cell_text
        FROM cells)
    WHERE fault IS NOT NULL"""
