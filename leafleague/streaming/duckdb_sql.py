"""DuckDB reference queries for the streaming jobs' expected output once all rows have arrived."""

from leafleague.plans.duckdb_sql import ROUTED_TRANSACTIONS, TRADE_AGGREGATES

GARDEN_TOTALS = f"""
    SELECT segment, season, garden_mdm, count(*) AS row_count, {TRADE_AGGREGATES},
           (max(sale_week) - 1) % 52 + 1 AS last_sale_no
    FROM {ROUTED_TRANSACTIONS} WHERE sale_week BETWEEN 14 AND 65 AND garden_mdm IS NOT NULL GROUP BY ALL"""

CENTRE_HOURS = f"""
    SELECT centre, date_trunc('hour', sold_at) AS hour_start, count(*) AS row_count, {TRADE_AGGREGATES},
           count(*) FILTER (loaded_at > sold_at + INTERVAL 24 HOURS) AS late_rows
    FROM sale_transactions WHERE sold_at IS NOT NULL GROUP BY ALL"""

CLEAN_LOTS = "SELECT DISTINCT * EXCLUDE (loaded_at) FROM sale_transactions"

CUTOFF_ANNOUNCEMENTS = f"""
    WITH running AS (
        SELECT segment, season, garden_mdm, cutoff, loaded_at AS reached_at,
               sum(coalesce(total_weight, 0)) OVER so_far AS qty_then,
               count(*) OVER so_far AS rows_then
        FROM {ROUTED_TRANSACTIONS} WHERE sale_no BETWEEN 1 AND 65 AND garden_mdm IS NOT NULL
        WINDOW so_far AS (PARTITION BY segment, season, garden_mdm ORDER BY loaded_at))
    SELECT * EXCLUDE (cutoff) FROM running WHERE qty_then >= cutoff
    QUALIFY row_number() OVER (PARTITION BY segment, season, garden_mdm ORDER BY reached_at) = 1"""

AMENDMENT_MATCHES = """
    SELECT amendment_id, lot_id, change_kind, t.garden_mdm, loaded_at, amended_at,
           t.sale_value AS old_value, if(change_kind = 'cancel', NULL, a.sale_value) AS new_value
    FROM (SELECT DISTINCT * FROM lot_amendments WHERE change_kind IN ('upsert', 'cancel')) a
    JOIN sale_transactions t USING (lot_id)
    WHERE amended_at BETWEEN loaded_at - INTERVAL 1 DAY AND loaded_at + INTERVAL 14 DAYS"""
