"""DuckDB reference queries that define the expected output of the warehouse jobs."""

from leafleague.plans.duckdb_sql import (
    AMENDED_TRANSACTIONS,
    AVG_PRICE,
    VALID_TRANSACTIONS,
    PRECEDENCE_ORDER,
    LOT_ATTRIBUTES,
    SUM_QTY,
    SALE_WEEK,
    VALUE,
)


def format_amount_sql(amount: str) -> str:
    """Return SQL that formats with thousands separators and two decimals (one if the second is 0)."""
    cents = f"CAST(round(abs({amount}) * 100) AS BIGINT)"
    formatted = f"format('{{:,}}.{{:02d}}', {cents} // 100, {cents} % 100)"
    return f"coalesce(if({amount} < 0, '-', '') || regexp_replace({formatted}, '0$', ''), '')"


def format_integer_sql(amount: str) -> str:
    """Return SQL that rounds to an integer and formats it with thousands separators."""
    return f"coalesce(format('{{:,}}', CAST(round({amount}) AS BIGINT)), '')"


def format_lakh_sql(amount: str) -> str:
    """Return SQL that rounds to an integer and formats it with Indian (lakh) digit grouping."""
    rounded = f"CAST(round({amount}) AS BIGINT)"
    reversed_digits = f"reverse(CAST(abs({rounded}) AS VARCHAR))"
    grouped = rf"reverse({reversed_digits}[:3] || regexp_replace({reversed_digits}[4:], '(..?)', ',\1', 'g'))"
    return f"coalesce(if({rounded} < 0, '-', '') || {grouped}, '')"


SALE_SUMMARY = f"""
    SELECT season AS f_year, centre, season, fin_year, sale_week, garden_mdm, grade_mdm, buyer_mdm,
           buyer_group, broker_code, seller_group, category, sub_category, tea_type, sub_tea_type,
           area, est_blf, CAST(sum(total_weight) AS DECIMAL(28,3)) AS sold_qty,
           {VALUE} AS total_value
    FROM {VALID_TRANSACTIONS} GROUP BY ALL"""

GARDEN_YEAR_SUMMARY = f"""
    SELECT fin_year, garden_mdm, {SUM_QTY} AS sold_qty, {VALUE} AS total_value, {AVG_PRICE} AS avg_price
    FROM {VALID_TRANSACTIONS} WHERE garden_mdm IS NOT NULL GROUP BY ALL"""

AMOUNT_DISPLAY = f"""
    SELECT *, {format_amount_sql("total_value")} AS plain_text, {format_integer_sql("total_value")} AS whole_text,
           {format_lakh_sql("total_value")} AS lakh_text
    FROM (SELECT season, sale_no, garden_mdm, CAST(sum(sale_value) AS DECIMAL(28,2)) AS total_value
          FROM sale_transactions GROUP BY ALL)"""

TRANSACTIONS_STORE = f"""
    SELECT season, {SALE_WEEK} AS sale_week, count(*) AS row_count, count(DISTINCT lot_id) AS lots,
           {SUM_QTY} AS sold_qty, {VALUE} AS total_value
    FROM sale_transactions GROUP BY ALL"""

AMENDMENTS_MERGE = f"SELECT * FROM {AMENDED_TRANSACTIONS}"

GARDEN_SALE_UPSERT = f"""
    SELECT season, sale_week, category, garden_mdm, count(*) AS row_count, {SUM_QTY} AS sold_qty,
           {VALUE} AS total_value, min(batch) AS first_batch, max(batch) AS last_batch
    FROM (SELECT *, CAST(if(loaded_at < TIMESTAMP '2025-05-01', 1, 2) AS BIGINT) AS batch
          FROM {VALID_TRANSACTIONS})
    WHERE garden_mdm IS NOT NULL GROUP BY ALL"""

_VALIDATED_LINES = r"""
    WITH split AS (
        SELECT *,
               regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",\r\n]*),){18}') AS proper,
               [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
                FOR field IN regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",]*),', 1)] AS f
        FROM sale_export_lines WHERE raw_line <> '' AND NOT starts_with(raw_line, 'season,'))
    SELECT *, replace(f[17], ',', '') AS weight, replace(f[18], ',', '') AS proceeds,
           CASE WHEN NOT proper THEN 'malformed'
                WHEN NOT (regexp_full_match(f[1], '\d{1,9}')
                      AND regexp_full_match(f[3], '\d{1,9}')) THEN 'bad_integer'
                WHEN NOT regexp_matches(f[2], '^\d{4}') THEN 'bad_year'
                WHEN NOT (regexp_full_match(weight, '-?\d{1,15}(\.\d{1,3})?')
                      AND regexp_full_match(proceeds, '-?\d{1,15}(\.\d{1,2})?')) THEN 'bad_amount'
           END AS reason
    FROM split"""

EXPORT_INGEST = f"""
    SELECT line_id, file_name, CAST(f[1] AS BIGINT) AS season, f[2] AS fin_year,
           CAST(f[3] AS BIGINT) AS sale_no, f[4] AS centre, f[5] AS area, f[6] AS category,
           f[7] AS est_blf, f[8] AS garden_mdm, f[9] AS grade_mdm, f[10] AS buyer_mdm,
           f[11] AS buyer_group, f[12] AS broker_code, f[13] AS seller_group, f[14] AS sub_category,
           f[15] AS tea_type, f[16] AS sub_tea_type, CAST(weight AS DECIMAL(18,3)) AS total_weight,
           CAST(proceeds AS DECIMAL(18,2)) AS sale_value
    FROM ({_VALIDATED_LINES}) WHERE reason IS NULL"""

EXPORT_QUARANTINE = f"""
    SELECT line_id, file_name, reason, raw_line FROM ({_VALIDATED_LINES}) WHERE reason IS NOT NULL"""

LOT_HISTORY = f"""
    WITH made AS (
        SELECT *, amended_at AS valid_from FROM lot_amendments
        WHERE change_kind IN ('upsert', 'cancel')),
    events AS (
        SELECT *, if(change_kind = 'cancel', NULL, to_json(struct_pack({LOT_ATTRIBUTES}))) AS terms
        FROM (FROM made UNION ALL BY NAME
              SELECT *, loaded_at AS valid_from FROM sale_transactions t WHERE NOT EXISTS (
                  FROM made WHERE made.lot_id = t.lot_id AND amended_at <= loaded_at))
        QUALIFY row_number() OVER (
            PARTITION BY lot_id, valid_from ORDER BY amendment_id DESC, {PRECEDENCE_ORDER}) = 1),
    changes AS (
        FROM events
        QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY lot_id ORDER BY valid_from))
    SELECT lot_id, count(terms) OVER own AS version_no, valid_from,
           lead(valid_from) OVER own AS valid_to, amendment_id, {LOT_ATTRIBUTES}
    FROM changes WINDOW own AS (PARTITION BY lot_id ORDER BY valid_from)
    QUALIFY terms IS NOT NULL"""
