"""DuckDB reference queries that define the expected output of the league jobs."""

from leafleague.plans.duckdb_sql import (
    AMENDED_TRANSACTIONS,
    VALID_TRANSACTIONS,
    MATCHES_SEGMENT,
    IN_PERIOD,
    SUM_QTY,
    ROUTED_TRANSACTIONS,
    TRADE_AGGREGATES,
    VALUE,
    FIN_YEAR_MATCHES_SEASON,
    dense_rank,
    safe_divide,
)

_WEIGHTED_AVG_PRICE = safe_divide(
    "sum(total_value) FILTER (sold_qty <> 0)", "sum(sold_qty)"
)


def _standings_sql(
    transactions: str = "sale_transactions", condition: str = "true"
) -> str:
    return f"""
    SELECT *, {dense_rank("segment, season", "sold_qty >= cutoff")} AS price_rank
    FROM (SELECT segment, cutoff, season, garden_mdm, {TRADE_AGGREGATES}, {VALUE} AS total_value,
                 count(*) AS row_count,
                 coalesce(sum(total_weight) FILTER (sale_value IS NULL), 0) AS unvalued_qty
          FROM {transactions} JOIN report_segments ON {MATCHES_SEGMENT}
          WHERE {FIN_YEAR_MATCHES_SEASON} AND {IN_PERIOD} AND garden_mdm IS NOT NULL AND {condition}
          GROUP BY ALL)"""


SEGMENT_STANDINGS = f"""
    WITH gardens AS ({_standings_sql()})
    SELECT segment, season, garden_mdm, sold_qty, total_value, avg_price, price_rank AS rank
    FROM gardens
    UNION ALL
    SELECT segment, season, NULL, sum(sold_qty),
           coalesce(sum(total_value) FILTER (sold_qty <> 0), 0), {_WEIGHTED_AVG_PRICE}, NULL
    FROM gardens GROUP BY segment, season"""

_SEASON_COLUMNS = ", ".join(
    f"any_value({measure}) FILTER (season = {season}) AS {measure}_{season}"
    for season in (2025, 2024, 2023)
    for measure in ("sold_qty", "avg_price", "rank")
)

SEASON_PIVOT = f"""
    WITH sums AS (
        SELECT category, season, garden_mdm, {TRADE_AGGREGATES} FROM {VALID_TRANSACTIONS}
        WHERE season BETWEEN 2023 AND 2025 AND category IS NOT NULL AND garden_mdm IS NOT NULL
        GROUP BY ALL)
    SELECT category, garden_mdm, {_SEASON_COLUMNS}
    FROM (SELECT *, {dense_rank("category, season", "sold_qty >= 10000")} AS rank FROM sums)
    GROUP BY ALL"""

DIMENSION_LEAGUES = f"""
    WITH entries AS (
        UNPIVOT {VALID_TRANSACTIONS}
        ON broker_code, seller_group, buyer_group, grade_mdm, sub_category, tea_type, sub_tea_type
        INTO NAME dimension VALUE entry),
    sums AS (
        SELECT season, category, dimension, entry, {TRADE_AGGREGATES}, count(DISTINCT garden_mdm) AS gardens
        FROM entries WHERE category IS NOT NULL GROUP BY ALL)
    SELECT * EXCLUDE (gardens),
           {dense_rank("season, category, dimension", "sold_qty >= 10000")} AS price_rank, gardens
    FROM sums"""

GRADE_GARDEN_LEAGUE = f"""
    WITH sums AS (
        SELECT season, area, grade_mdm, garden_mdm, {TRADE_AGGREGATES}, {VALUE} AS total_value FROM {VALID_TRANSACTIONS}
        WHERE area IS NOT NULL AND grade_mdm IS NOT NULL AND garden_mdm IS NOT NULL GROUP BY ALL),
    leagues AS (
        SELECT season, area, grade_mdm, count(*) FILTER (sold_qty >= 10000) AS ranked_gardens,
               {_WEIGHTED_AVG_PRICE} AS league_price
        FROM sums GROUP BY ALL)
    SELECT season, area, grade_mdm, garden_mdm, sold_qty, avg_price,
           {dense_rank("season, area, grade_mdm", "sold_qty >= 10000")} AS price_rank,
           ranked_gardens, league_price
    FROM sums JOIN leagues USING (season, area, grade_mdm)"""

GARDEN_BUYER_LEAGUE = f"""
    WITH sums AS (
        SELECT season, garden_mdm, buyer_mdm, {TRADE_AGGREGATES} FROM {VALID_TRANSACTIONS}
        WHERE garden_mdm IS NOT NULL AND buyer_mdm IS NOT NULL GROUP BY ALL)
    SELECT *, row_number() OVER (PARTITION BY season ORDER BY
        price_rank NULLS LAST, avg_price DESC NULLS LAST, garden_mdm, buyer_mdm) AS row_no
    FROM (SELECT *, {dense_rank("season", "sold_qty >= 0.001")} AS price_rank FROM sums)"""

SALE_TOP_GARDENS = f"""
    WITH sums AS (
        SELECT season, sale_no, centre, category, garden_mdm, {TRADE_AGGREGATES} FROM {VALID_TRANSACTIONS}
        WHERE sale_no IS NOT NULL AND centre IS NOT NULL AND category IS NOT NULL
          AND garden_mdm IS NOT NULL
        GROUP BY ALL)
    SELECT *, {dense_rank("season, sale_no, centre, category", "sold_qty > 0")} AS price_rank
    FROM sums QUALIFY price_rank <= 10"""

BUYER_LEAGUE = f"""
    WITH sums AS (
        SELECT segment, season, buyer_mdm, {TRADE_AGGREGATES} FROM {ROUTED_TRANSACTIONS}
        WHERE {IN_PERIOD} AND buyer_mdm IS NOT NULL GROUP BY ALL),
    ranked AS (
        SELECT *, {dense_rank("segment, season", "sold_qty > 0", "sold_qty")} AS place,
               {safe_divide("sold_qty", "sum(sold_qty) OVER (PARTITION BY segment, season)")} AS share
        FROM sums)
    SELECT segment, buyer_mdm,
           c.sold_qty AS cur_qty, c.avg_price AS cur_avg_price, c.place AS cur_rank,
           c.share AS cur_share,
           p.sold_qty AS prev_qty, p.avg_price AS prev_avg_price, p.place AS prev_rank,
           p.share AS prev_share, c.sold_qty - p.sold_qty AS diff_qty
    FROM (FROM ranked WHERE season = 2025) c
    FULL JOIN (FROM ranked WHERE season = 2024) p USING (segment, buyer_mdm)"""

RANK_MOVERS = f"""
    WITH gardens AS ({_standings_sql()})
    SELECT segment, garden_mdm, c.price_rank AS cur_rank, p.price_rank AS prev_rank,
           prev_rank - cur_rank AS places_gained,
           CASE WHEN places_gained > 0 THEN 'up'
                WHEN places_gained < 0 THEN 'down'
                WHEN places_gained = 0 THEN 'same'
                WHEN prev_rank IS NULL THEN if(p.season IS NULL, 'new', 'qualified')
                ELSE if(c.season IS NULL, 'absent', 'below_cutoff') END AS movement
    FROM (FROM gardens WHERE season = 2025) c
    FULL JOIN (FROM gardens WHERE season = 2024) p USING (segment, garden_mdm)
    WHERE coalesce(c.price_rank, p.price_rank) IS NOT NULL"""

RANK_PROGRESSION = f"""
    WITH kept AS (
        FROM {ROUTED_TRANSACTIONS} WHERE sale_week BETWEEN 14 AND 65 AND garden_mdm IS NOT NULL),
    weeks AS (SELECT DISTINCT segment, season, sale_week AS up_to FROM kept),
    sums AS (
        SELECT segment, cutoff, season, up_to, garden_mdm, {TRADE_AGGREGATES}
        FROM kept JOIN weeks USING (segment, season) WHERE sale_week <= up_to GROUP BY ALL),
    ranked AS (
        SELECT segment, season, up_to AS sale_week, garden_mdm, sold_qty, avg_price,
               {dense_rank("segment, season, up_to", "sold_qty >= cutoff")} AS price_rank
        FROM sums)
    SELECT *, lag(price_rank) OVER (PARTITION BY segment, season, garden_mdm ORDER BY sale_week)
              - price_rank AS places_gained
    FROM ranked"""

SELLER_GROUP_SUBTOTALS = f"""
    WITH gardens AS (
        SELECT segment, seller_group, garden_mdm, {SUM_QTY} AS sold_qty, {VALUE} AS total_value
        FROM {ROUTED_TRANSACTIONS} WHERE {IN_PERIOD} AND season = 2025 AND garden_mdm IS NOT NULL GROUP BY ALL),
    lines AS (
        SELECT segment, seller_group, garden_mdm, sum(sold_qty) AS qty, {_WEIGHTED_AVG_PRICE} AS price,
               grouping(seller_group) AS all_owners, grouping(garden_mdm) AS all_gardens
        FROM gardens GROUP BY segment, ROLLUP (seller_group, garden_mdm))
    SELECT segment,
           row_number() OVER (PARTITION BY segment ORDER BY all_owners, seller_group NULLS LAST,
                              all_gardens, price DESC NULLS LAST, garden_mdm) AS row_no,
           ['garden', 'subtotal', 'total'][1 + all_owners + all_gardens] AS row_kind,
           seller_group, garden_mdm, qty AS sold_qty, price AS avg_price
    FROM lines"""

CUTOFF_SENSITIVITY = f"""
    WITH trials AS (
        SELECT segment, unnest([0.001, 5000, 10000, 20000, 50000]) AS trial_cutoff, garden_mdm,
               sold_qty, avg_price
        FROM ({_standings_sql()}) WHERE season = 2025)
    SELECT *, {dense_rank("segment, trial_cutoff", "true")} AS price_rank,
           count(*) OVER (PARTITION BY segment, trial_cutoff) AS ranked_gardens
    FROM trials WHERE sold_qty >= trial_cutoff"""

RESTATED_RANKS = f"""
    SELECT segment, season, garden_mdm, o.sold_qty AS old_qty, n.sold_qty AS new_qty,
           o.total_value AS old_value, n.total_value AS new_value,
           o.price_rank AS old_rank, n.price_rank AS new_rank
    FROM ({_standings_sql()}) o
    FULL JOIN ({_standings_sql(AMENDED_TRANSACTIONS)}) n USING (segment, season, garden_mdm)
    WHERE old_qty IS DISTINCT FROM new_qty OR old_value IS DISTINCT FROM new_value
       OR old_rank IS DISTINCT FROM new_rank"""

LATE_ROW_RANK_SHIFT = f"""
    SELECT segment, garden_mdm,
           k.sold_qty AS known_qty, k.avg_price AS known_price, k.price_rank AS known_rank,
           f.sold_qty AS final_qty, f.avg_price AS final_price, f.price_rank AS final_rank,
           f.row_count - coalesce(k.row_count, 0) AS late_rows
    FROM ({_standings_sql()}) f
    LEFT JOIN ({_standings_sql(condition="loaded_at < TIMESTAMP '2025-05-26'")}) k
        USING (segment, season, garden_mdm)
    WHERE season = 2025"""

UNVALUED_LOT_IMPACT = f"""
    WITH gardens AS (
        SELECT segment, season, garden_mdm, sold_qty, unvalued_qty, avg_price,
               CASE WHEN sold_qty > unvalued_qty
                    THEN {safe_divide("total_value", "sold_qty - unvalued_qty")} END AS valued_price,
               price_rank
        FROM ({_standings_sql()}) WHERE sold_qty >= cutoff)
    SELECT *, {dense_rank("segment, season", "true", "valued_price")} AS valued_rank FROM gardens"""
