"""DuckDB reference queries for the data quality jobs."""

from leafleague.plans.duckdb_sql import (
    VALID_TRANSACTIONS,
    MATCHES_SEGMENT,
    LOT_PRICE,
    IS_PRICED,
    SUM_QTY,
    VALUE,
    FIN_YEAR_MATCHES_SEASON,
)

SEASON_YEAR_CHECK = f"""
    SELECT centre, season, fin_year,
           CASE WHEN season IS NULL OR fin_year IS NULL THEN 'missing'
                WHEN NOT regexp_matches(fin_year, '^[0-9]{{4}}') THEN 'unreadable'
                WHEN TRY_CAST(fin_year[:4] AS BIGINT) <> season THEN 'mismatch'
                ELSE 'ok' END AS verdict,
           if(verdict = 'ok', season, 0) AS f_year, count(*) AS row_count, {SUM_QTY} AS sold_qty
    FROM sale_transactions GROUP BY centre, season, fin_year"""

SALE_CALENDAR = f"""
    SELECT season, centre, sale_no, sale_week,
           if(sale_week > 52, sale_week - 52, sale_week) AS shown_sale_no,
           count(*) OVER (PARTITION BY season, centre, sale_week) > 1 AS collides,
           dense_rank() OVER (PARTITION BY season, centre ORDER BY sale_week) AS sale_pos,
           count(*) AS row_count,
           CAST(min(sold_at) AS DATE) AS first_day, CAST(max(sold_at) AS DATE) AS last_day
    FROM {VALID_TRANSACTIONS} WHERE centre IS NOT NULL AND sale_no IS NOT NULL
    GROUP BY season, centre, sale_no, sale_week"""

REPORT_RECONCILIATION = f"""
    WITH judged AS (
        SELECT *, CASE WHEN coalesce(season, 0) NOT IN (2024, 2025) THEN 'other_season'
                       WHEN coalesce(sale_no, 0) NOT BETWEEN 14 AND 21 THEN 'other_sale'
                       WHEN NOT EXISTS (FROM report_segments WHERE {MATCHES_SEGMENT}) THEN 'no_segment'
                       WHEN NOT coalesce({FIN_YEAR_MATCHES_SEASON}, false) THEN 'year_check'
                       WHEN garden_mdm IS NULL THEN 'no_garden'
                       ELSE 'reported' END AS outcome
        FROM sale_transactions)
    SELECT season, centre, outcome, count(*) AS row_count, {SUM_QTY} AS sold_qty, {VALUE} AS total_value
    FROM judged GROUP BY ALL"""

COLUMN_PROFILE = r"""
    SELECT season, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
           count(*) FILTER (cell = '') AS empty_count,
           count(*) FILTER (regexp_matches(cell, '^[ \t]|[ \t]$')) AS padded_count,
           count(DISTINCT cell) AS distinct_count, min(cell) AS least_value,
           max(cell) AS greatest_value, max(length(cell)) AS longest
    FROM sale_transactions UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        fin_year, centre, area, category, est_blf, garden_mdm, grade_mdm, buyer_mdm, buyer_group,
        broker_code, seller_group, sub_category, tea_type, sub_tea_type))
    GROUP BY ALL"""

GARDEN_LISTING_CONFLICTS = f"""
    WITH listed AS (
        SELECT season, garden_mdm, area, est_blf, count(*) AS row_count, {SUM_QTY} AS sold_qty
        FROM {VALID_TRANSACTIONS}
        WHERE garden_mdm IS NOT NULL AND area IS NOT NULL AND est_blf IS NOT NULL GROUP BY ALL)
    SELECT *, count(*) OVER (PARTITION BY season, garden_mdm) AS listings,
           row_number() OVER (PARTITION BY season, garden_mdm
                              ORDER BY row_count DESC, area, est_blf) = 1 AS is_main
    FROM listed QUALIFY listings > 1"""

REPEATED_LOTS = f"""
    WITH forms AS (
        SELECT lot_id, count(*) AS versions
        FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM sale_transactions) GROUP BY lot_id)
    SELECT lot_id, count(*) AS row_count, versions, min(loaded_at) AS first_loaded_at,
           max(loaded_at) AS last_loaded_at, {SUM_QTY} AS counted_qty,
           {SUM_QTY} - last(coalesce(total_weight, 0) ORDER BY loaded_at, coalesce(total_weight, 0))
               AS excess_qty
    FROM sale_transactions JOIN forms USING (lot_id)
    GROUP BY lot_id, versions HAVING count(*) > 1"""

LOT_PRICE_OUTLIERS = f"""
    WITH lots AS (
        SELECT lot_id, season, category, garden_mdm, {LOT_PRICE} AS price FROM {VALID_TRANSACTIONS}
        WHERE {IS_PRICED} AND garden_mdm IS NOT NULL AND category IS NOT NULL),
    medians AS (
        SELECT season, category, garden_mdm,
               list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
        FROM lots GROUP BY season, category, garden_mdm HAVING count(*) >= 5)
    SELECT *, if(price > median_price, 'high', 'low') AS direction
    FROM lots JOIN medians USING (season, category, garden_mdm)
    WHERE price > 3 * median_price OR 3 * price < median_price"""

_ON_TIME_SHARES = ", ".join(
    f"""coalesce(sum(total_weight) FILTER (epoch_us(loaded_at - sold_at) <= {days} * 86400e6), 0)
        / sum(total_weight) AS share_by_day_{days}"""
    for days in (1, 3, 7, 30)
)

LOAD_LATENESS = f"""
    SELECT season, centre, count(*) AS row_count, {SUM_QTY} AS sold_qty, {_ON_TIME_SHARES}
    FROM {VALID_TRANSACTIONS} WHERE sold_at IS NOT NULL AND total_weight > 0 GROUP BY season, centre"""
