"""DuckDB reference queries that define the expected output of the report jobs."""

from leafleague.plans.duckdb_sql import (
    AMENDED_TRANSACTIONS,
    VALID_TRANSACTIONS,
    MATCHES_SEGMENT,
    PRECEDENCE_ORDER,
    IN_PERIOD,
    SALE_WEEK,
    TRADE_AGGREGATES,
    VALUE,
    FIN_YEAR_MATCHES_SEASON,
    apply_amendments_sql,
    dense_rank,
    safe_divide,
)
from leafleague.plans.warehouse.duckdb_sql import (
    EXPORT_INGEST,
    format_lakh_sql,
    format_amount_sql,
    format_integer_sql,
)


def _round_sql(amount: str) -> str:
    return f"round_even(CAST({amount} AS DOUBLE) * 100, 0) / 100"


def _league_sql(reports: str, transactions: str = "sale_transactions") -> str:
    return f"""
    WITH sums AS (
        SELECT segment_no, segment, cutoff, season = cur_season AS is_cur,
               season = prev_season AS is_prev, garden_mdm AS garden, {TRADE_AGGREGATES}, {VALUE} AS proceeds
        FROM {transactions} JOIN ({reports}) ON {MATCHES_SEGMENT}
        WHERE {FIN_YEAR_MATCHES_SEASON} AND garden_mdm IS NOT NULL AND season IN (cur_season, prev_season)
          AND {SALE_WEEK} BETWEEN from_week AND to_week
        GROUP BY ALL),
    lines AS (
        SELECT segment_no, segment, is_cur, is_prev, garden, false AS is_total, sold_qty, avg_price,
               {dense_rank("segment_no, is_cur", "sold_qty >= cutoff")} AS place
        FROM sums
        UNION ALL
        SELECT segment_no, segment, is_cur, is_prev, 'Grand Total', true, sum(sold_qty),
               {safe_divide("sum(proceeds) FILTER (sold_qty <> 0)", "sum(sold_qty)")}, NULL
        FROM sums GROUP BY segment_no, segment, is_cur, is_prev),
    wide AS (
        SELECT segment_no, coalesce(c.segment, p.segment) AS segment, garden, is_total,
               {_round_sql("c.sold_qty")} AS cur_sold_qty,
               {_round_sql("c.avg_price")} AS cur_avg_price, c.place AS cur_rank,
               {_round_sql("p.sold_qty")} AS prev_sold_qty,
               {_round_sql("p.avg_price")} AS prev_avg_price, p.place AS prev_rank
        FROM (FROM lines WHERE is_cur) c
        FULL JOIN (FROM lines WHERE is_prev) p USING (segment_no, garden, is_total))
    SELECT segment_no, segment,
           row_number() OVER (PARTITION BY segment_no ORDER BY
               is_total, cur_rank NULLS LAST, cur_avg_price DESC NULLS LAST, garden) AS row_no,
           * EXCLUDE (segment_no, segment),
           {_round_sql("cur_sold_qty - prev_sold_qty")} AS diff_qty,
           {_round_sql("cur_avg_price - prev_avg_price")} AS diff_price
    FROM wide WHERE coalesce(cur_sold_qty, 0) <> 0 OR coalesce(prev_sold_qty, 0) <> 0"""


def _reports_to_sale_sql(last_sale: int, segments: str = "report_segments") -> str:
    return f"""SELECT *, 2025 AS cur_season, 2024 AS prev_season,
                      14 AS from_week, {last_sale} AS to_week FROM {segments}"""


def _single_report_sql(segment_values: str) -> str:
    columns = "segment_no, segment, areas, centres, categories, est_blfs, cutoff"
    league = _league_sql(
        _reports_to_sale_sql(21, f"(VALUES (1, {segment_values})) AS one({columns})")
    )
    return f"SELECT * EXCLUDE (segment_no) FROM ({league})"


REPORT_AS_EST = _single_report_sql(
    "'AS EST', ['AS'], ['KOL', 'GUW'], ['CTC'], ['EST'], 10000"
)
REPORT_AS_BLF = _single_report_sql(
    "'AS BLF', ['AS'], ['KOL', 'GUW'], ['CTC'], ['BLF'], 10000"
)
REPORT_DO_EST = _single_report_sql(
    "'DO EST', ['DO', 'TR'], ['KOL', 'SIL'], ['CTC'], ['EST'], 10000"
)
REPORT_DO_BLF = _single_report_sql(
    "'DO BLF', ['DO', 'TR'], ['KOL', 'SIL'], ['CTC'], ['BLF'], 10000"
)
REPORT_CA_TP = _single_report_sql(
    "'CA TP', ['CA', 'TP'], ['KOL', 'GUW'], ['CTC'], ['EST', 'BLF'], 0.001"
)
REPORT_AS_ORTH = _single_report_sql(
    "'AS ORTH', ['AS'], ['KOL', 'GUW'], ['ORTHODOX'], ['EST', 'BLF'], 10000"
)

REPORT_PACK = _league_sql(_reports_to_sale_sql(21))

PACK_RESTART = f"""
    SELECT *, CAST(CASE WHEN segment_no IN (
        SELECT segment_no FROM report_segments ORDER BY segment_no LIMIT 3)
        THEN 1 ELSE 2 END AS BIGINT) AS run_no
    FROM ({REPORT_PACK})"""

PACK_WEEKLY_REFRESH = f"""
    SELECT CAST(21 AS BIGINT) AS last_sale, * FROM ({REPORT_PACK})
    UNION ALL SELECT 22, * FROM ({_league_sql(_reports_to_sale_sql(22))})"""

PACK_REPLACE_SEGMENT = f"""
    SELECT *, false AS restated FROM ({REPORT_PACK}) WHERE segment <> 'AS EST'
    UNION ALL
    SELECT *, true FROM ({_league_sql(_reports_to_sale_sql(21), AMENDED_TRANSACTIONS)}) WHERE segment = 'AS EST'"""

_REQUESTS = """
    SELECT request_id AS segment_no, report_name AS segment, *,
           CASE WHEN cutoff IS NULL THEN '' WHEN cutoff = 0.001 THEN '0'
                ELSE rtrim(rtrim(CAST(cutoff AS VARCHAR), '0'), '.') END AS cutoff_label
    FROM report_requests"""

REQUESTED_REPORTS = f"""
    SELECT segment_no AS request_id, segment AS report_name, * EXCLUDE (segment_no, segment)
    FROM ({_league_sql(_REQUESTS)})"""

PACK_SKIP_FAILED = f"""
    WITH selected AS (
        SELECT request_id, lot_id, season, fin_year, garden_mdm
        FROM sale_transactions JOIN report_requests ON {MATCHES_SEGMENT}
        WHERE season IN (cur_season, prev_season) AND {SALE_WEEK} BETWEEN from_week AND to_week),
    found AS (
        SELECT request_id, count(lot_id) AS selected_rows,
               count(*) FILTER (NOT regexp_matches(fin_year, '^[0-9]{{4}}')) AS bad_year_rows,
               count(garden_mdm) FILTER ({FIN_YEAR_MATCHES_SEASON} AND season = cur_season) AS cur_rows,
               count(garden_mdm) FILTER ({FIN_YEAR_MATCHES_SEASON} AND season = prev_season) AS prev_rows
        FROM report_requests LEFT JOIN selected USING (request_id) GROUP BY request_id),
    judged AS (
        SELECT *, CASE WHEN bad_year_rows > 0 THEN 'bad_year'
                       WHEN least(cur_rows, prev_rows) = 0 THEN 'missing_season'
                       ELSE 'ok' END AS status
        FROM found)
    SELECT request_id, status, selected_rows, bad_year_rows,
           CASE WHEN status = 'ok'
                THEN row_number() OVER (PARTITION BY status ORDER BY request_id) END AS pack_pos
    FROM judged"""

SEGMENT_ROUTING = f"""
    SELECT request_id, lot_id, season, sale_week, garden_mdm, total_weight, sale_value
    FROM {VALID_TRANSACTIONS} JOIN report_requests ON {MATCHES_SEGMENT}
    WHERE season IN (cur_season, prev_season) AND sale_week BETWEEN from_week AND to_week"""


def _header_sql(reports: str) -> str:
    return f"""
    WITH headers AS (
        SELECT segment_no, segment, [
            'Area: ' || string_agg(DISTINCT area, ',' ORDER BY area),
            'Est / Blf: ' || string_agg(DISTINCT est_blf, ',' ORDER BY est_blf),
            'Centre: ' || string_agg(DISTINCT centre, ', ' ORDER BY centre),
            'Current Season: Season- ' || max(season) || ' FY- ' || max(fin_year),
            'Previous Season: Season- ' || min(season) || ' FY- ' || min(fin_year),
            'From Sale No: ' || (from_week - if(from_week > 52, 52, 0)),
            'Category: ' || string_agg(DISTINCT category, ',' ORDER BY category),
            'To Sale No: ' || (max(sale_week) - if(max(sale_week) > 52, 52, 0)),
            'Cut Off Qty: ' || cutoff_label] AS lines
        FROM {VALID_TRANSACTIONS} JOIN ({reports}) ON {MATCHES_SEGMENT}
        WHERE season IN (cur_season, prev_season) AND sale_week BETWEEN from_week AND to_week
        GROUP BY segment_no, segment, from_week, cutoff_label)
    SELECT segment_no, segment, unnest(range(1, 10)) AS line_no, unnest(lines) AS line
    FROM headers"""


def _fin_year_sql(season: str) -> str:
    return f"{season} || '-' || right(CAST({season} + 1 AS VARCHAR), 2)"


def _sheets_sql(reports: str) -> str:
    return f"""
    WITH pack AS ({_league_sql(reports)}),
    shown AS (SELECT DISTINCT segment_no, segment FROM pack),
    lines AS (
        SELECT segment_no, segment, 12 + row_no AS line_no, [
            garden,
            {format_lakh_sql("cur_sold_qty")}, {format_lakh_sql("cur_avg_price")}, {format_lakh_sql("cur_rank")},
            {format_lakh_sql("prev_sold_qty")}, {format_lakh_sql("prev_avg_price")}, CAST(prev_rank AS VARCHAR),
            {format_integer_sql("diff_qty")}, {format_integer_sql("diff_price")}] AS cells
        FROM pack
        UNION ALL SELECT *, 1, ['League Table'] FROM shown
        UNION ALL SELECT segment_no, segment, 1 + line_no, [line]
                  FROM ({_header_sql(reports)}) SEMI JOIN shown USING (segment_no)
        UNION ALL SELECT segment_no, segment, 11, ['Season', {_fin_year_sql("cur_season")}, '', '',
                                                   {_fin_year_sql("prev_season")}, '', '', 'Difference']
                  FROM ({reports}) SEMI JOIN shown USING (segment_no)
        UNION ALL SELECT *, 12, ['Garden', 'Sold Qty', 'Avg Price', 'Rank', 'Sold Qty',
                                 'Avg Price', 'Rank', 'Diff Qty', 'Diff Price'] FROM shown)
    SELECT segment_no, segment, line_no,
           coalesce(cells[1], '') AS cell_a, coalesce(cells[2], '') AS cell_b,
           coalesce(cells[3], '') AS cell_c, coalesce(cells[4], '') AS cell_d,
           coalesce(cells[5], '') AS cell_e, coalesce(cells[6], '') AS cell_f,
           coalesce(cells[7], '') AS cell_g, coalesce(cells[8], '') AS cell_h,
           coalesce(cells[9], '') AS cell_i
    FROM lines"""


def _column_widths_sql(league: str) -> str:
    return f"""
    WITH cells AS (
        SELECT segment_no, unnest(string_split('abcdefghi', '')) AS column_letter, unnest([
            garden,
            {format_amount_sql("cur_sold_qty")}, {format_amount_sql("cur_avg_price")}, CAST(cur_rank AS VARCHAR),
            {format_amount_sql("prev_sold_qty")}, {format_amount_sql("prev_avg_price")},
            CAST(prev_rank AS VARCHAR),
            {format_amount_sql("diff_qty")}, {format_amount_sql("diff_price")}]) AS cell
        FROM ({league})),
    columns AS (
        SELECT segment_no, width_pad, unnest(string_split('abcdefghi', '')) AS column_letter,
               unnest(['Garden', 'Sold Qty', 'Avg Price', 'Rank', 'Sold Qty', 'Avg Price', 'Rank',
                       'Difference', 'Diff Price']) AS longest_heading
        FROM report_segments)
    SELECT segment_no, column_letter,
           max(greatest(length(cell), length(longest_heading))) AS longest,
           longest + width_pad AS width
    FROM columns LEFT JOIN cells USING (segment_no, column_letter)
    GROUP BY segment_no, column_letter, width_pad"""


def _published_listing_sql(name_expr: str, last_sale: int) -> str:
    league = _league_sql(_reports_to_sale_sql(last_sale))
    width_exprs = (
        f"max(width) FILTER (column_letter = '{c}') AS width_{c}" for c in "abcdefghi"
    )
    return f"""
    SELECT {name_expr} AS published_name, *
    FROM (SELECT segment_no, segment, CAST({last_sale} AS BIGINT) AS last_sale,
                 count(*) AS row_count, count(cur_rank) AS ranked_rows FROM ({league}) GROUP BY ALL)
    JOIN (SELECT segment_no, {", ".join(width_exprs)} FROM ({_column_widths_sql(league)}) GROUP BY ALL)
    USING (segment_no)"""


REPORT_HEADER = (
    f"SELECT * EXCLUDE (segment_no) FROM ({_header_sql(_reports_to_sale_sql(21))})"
)
REPORT_SHEETS = _sheets_sql(_reports_to_sale_sql(21))
REPORT_COLUMN_WIDTHS = _column_widths_sql(REPORT_PACK)

REQUESTED_SHEETS = f"""
    SELECT segment_no AS request_id, segment AS report_name, * EXCLUDE (segment_no, segment)
    FROM ({_sheets_sql(_REQUESTS)})"""

_PUBLISHED_NAME_EXPR = """CASE segment WHEN 'DO EST' THEN 'DO_TR_EST' WHEN 'DO BLF' THEN 'DO_TR_BLF'
                            WHEN 'CA TP' THEN 'CATP' ELSE replace(segment, ' ', '_') END"""

PUBLISHED_REPORTS = f"""
    {_published_listing_sql("'pack_to_sale_21'", 21)} UNION ALL {_published_listing_sql("'pack_to_sale_22'", 22)}
    UNION ALL {_published_listing_sql(_PUBLISHED_NAME_EXPR, 22)}"""

WEEKLY_CLOSE = f"""
    WITH single AS (
        FROM sale_transactions QUALIFY row_number() OVER (
            PARTITION BY lot_id ORDER BY loaded_at DESC, {PRECEDENCE_ORDER}) = 1),
    steps AS (
        SELECT 0 AS step, * FROM sale_transactions
        UNION ALL BY NAME SELECT 1 AS step, * FROM single
        UNION ALL BY NAME SELECT unnest([2, 3]) AS step, * FROM {apply_amendments_sql("single")}
        UNION ALL BY NAME SELECT 3 AS step, * FROM ({EXPORT_INGEST})),
    sums AS (
        SELECT segment_no, season, garden_mdm, cutoff,
               coalesce(sum(total_weight) FILTER (step = 0), 0)::DECIMAL(27,3) AS delivered,
               coalesce(sum(total_weight) FILTER (step = 1), 0)::DECIMAL(27,3) AS once,
               coalesce(sum(total_weight) FILTER (step = 2), 0)::DECIMAL(27,3) AS corrected,
               coalesce(sum(total_weight) FILTER (step = 3), 0)::DECIMAL(27,3) AS closed,
               coalesce(sum(sale_value) FILTER (step = 3), 0)::DECIMAL(28,2) AS closed_value
        FROM steps JOIN report_segments ON {MATCHES_SEGMENT}
        WHERE {IN_PERIOD} AND {FIN_YEAR_MATCHES_SEASON} AND garden_mdm IS NOT NULL GROUP BY ALL)
    SELECT segment_no, season, garden_mdm, delivered::DECIMAL(28,3) AS warehouse_qty,
           once - delivered AS redelivery_change, corrected - once AS amendment_change,
           closed - corrected AS export_change, closed::DECIMAL(28,3) AS closed_qty, closed_value,
           {dense_rank("segment_no, season", "closed >= cutoff", safe_divide("closed_value", "closed"))}
               AS closed_rank
    FROM sums"""
