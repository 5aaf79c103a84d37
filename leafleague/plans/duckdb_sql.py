"""Pieces shared by the DuckDB statements that the tests hold the jobs' results against.

The statements use plain windows and joins and share no code with the jobs, so that they are an
independent and easily read account of what each job must return.
"""

SALE_WEEK = "CASE WHEN sale_no BETWEEN 1 AND 13 THEN sale_no + 52 ELSE sale_no END"
FIN_YEAR_MATCHES_SEASON = "starts_with(fin_year, CAST(season AS VARCHAR))"
MATCHES_SEGMENT = """list_contains(areas, area) AND list_contains(centres, centre)
    AND list_contains(categories, category) AND list_contains(est_blfs, est_blf)"""
IS_PRICED = "total_weight > 0 AND sale_value > 0"
IN_PERIOD = "season IN (2024, 2025) AND sale_no BETWEEN 14 AND 21"
LOT_ATTRIBUTES = """season, fin_year, sale_no, centre, area, category, est_blf, garden_mdm, grade_mdm,
    buyer_mdm, buyer_group, broker_code, seller_group, sub_category, tea_type, sub_tea_type,
    total_weight, sale_value, sold_at"""
PRECEDENCE_ORDER = (
    f"total_weight, sale_value, {LOT_ATTRIBUTES}".replace(",", " DESC,") + " DESC"
)

SUM_QTY = "CAST(coalesce(sum(total_weight), 0) AS DECIMAL(28,3))"
VALUE = "CAST(coalesce(sum(sale_value), 0) AS DECIMAL(28,2))"

VALID_TRANSACTIONS = f"(SELECT *, {SALE_WEEK} AS sale_week FROM sale_transactions WHERE {FIN_YEAR_MATCHES_SEASON})"
ROUTED_TRANSACTIONS = (
    f"(SELECT * FROM {VALID_TRANSACTIONS} JOIN report_segments ON {MATCHES_SEGMENT})"
)


def apply_amendments_sql(transactions: str) -> str:
    """A table of transactions after each lot's deciding amendment."""
    return f"""(
        WITH deciding AS (
            SELECT * FROM lot_amendments WHERE change_kind IN ('upsert', 'cancel')
            QUALIFY row_number() OVER (
                PARTITION BY lot_id ORDER BY amended_at DESC, amendment_id DESC) = 1)
        SELECT * FROM {transactions} WHERE lot_id NOT IN (SELECT lot_id FROM deciding)
        UNION ALL BY NAME
        SELECT * EXCLUDE (change_kind, amended_at), amended_at AS loaded_at
        FROM deciding WHERE change_kind = 'upsert')"""


def safe_divide(dividend: str, divisor: str) -> str:
    """One amount over another as doubles, null where the divisor is 0."""
    return f"(CAST({dividend} AS DOUBLE) / nullif(CAST({divisor} AS DOUBLE), 0))"


def dense_rank(league: str, eligible: str, score: str = "avg_price") -> str:
    """A dense rank by highest score among the eligible rows that have one."""
    ranked = f"coalesce({eligible} AND {score} IS NOT NULL, false)"
    rank = f"dense_rank() OVER (PARTITION BY {league}, {ranked} ORDER BY {score} DESC)"
    return f"CASE WHEN {ranked} THEN {rank} END"


AMENDED_TRANSACTIONS = apply_amendments_sql("sale_transactions")
AVG_PRICE = safe_divide(VALUE, SUM_QTY)
LOT_PRICE = safe_divide("sale_value", "total_weight")
TRADE_AGGREGATES = f"{SUM_QTY} AS sold_qty, {AVG_PRICE} AS avg_price"
