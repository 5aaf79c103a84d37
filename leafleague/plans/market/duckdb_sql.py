"""DuckDB reference queries that define the expected output of the market jobs."""

from leafleague.plans.duckdb_sql import (
    AVG_PRICE,
    VALID_TRANSACTIONS,
    IN_PERIOD,
    LOT_PRICE,
    IS_PRICED,
    SUM_QTY,
    ROUTED_TRANSACTIONS,
    TRADE_AGGREGATES,
    VALUE,
    safe_divide,
)

OFFERS = f"""
    SELECT season, sale_no, centre, grade_mdm, garden_mdm, {TRADE_AGGREGATES}, {VALUE} AS total_value
    FROM {VALID_TRANSACTIONS}
    WHERE {IS_PRICED} AND sale_no IS NOT NULL AND centre IS NOT NULL AND grade_mdm IS NOT NULL
      AND garden_mdm IS NOT NULL
    GROUP BY ALL"""

_GARDEN_BUYER_PAIRS = f"""
    SELECT season, garden_mdm, buyer_mdm, {SUM_QTY} AS qty FROM {VALID_TRANSACTIONS}
    WHERE garden_mdm IS NOT NULL AND buyer_mdm IS NOT NULL AND total_weight > 0 GROUP BY ALL"""

MARKET_CUBE = f"""
    SELECT season, CAST(grouping(area, centre, category, est_blf) AS BIGINT) AS pooled,
           area, centre, category, est_blf, {TRADE_AGGREGATES}, count(DISTINCT garden_mdm) AS gardens
    FROM {VALID_TRANSACTIONS} GROUP BY season, CUBE (area, centre, category, est_blf)"""


def _weekly_measures_sql(side: str, season: int) -> str:
    measures = []
    for prefix, week_predicate in {
        side: "sale_week = up_to",
        f"{side}_to_date": "true",
    }.items():
        filter_clause = f"FILTER (season = {season} AND {week_predicate})"
        qty, value = (
            f"sum({column}) {filter_clause}" for column in ("qty", "proceeds")
        )
        measures.append(
            f"{qty} AS {prefix}_qty, {safe_divide(value, qty)} AS {prefix}_price"
        )
    return ", ".join(measures)


WEEKLY_MARKET_COMPARISON = f"""
    WITH sales AS (
        SELECT segment, season, sale_week, {SUM_QTY} AS qty, {VALUE} AS proceeds FROM {ROUTED_TRANSACTIONS}
        WHERE season IN (2024, 2025) AND sale_week BETWEEN 14 AND 65 AND garden_mdm IS NOT NULL
        GROUP BY ALL)
    SELECT segment, up_to AS sale_week,
           {_weekly_measures_sql("cur", 2025)}, {_weekly_measures_sql("prev", 2024)}
    FROM sales JOIN (SELECT DISTINCT segment, sale_week AS up_to FROM sales) USING (segment)
    WHERE sale_week <= up_to GROUP BY segment, up_to"""

GARDEN_PRICE_TREND = f"""
    WITH sales AS (
        SELECT season, category, garden_mdm, sale_week, {TRADE_AGGREGATES}, {VALUE} AS proceeds FROM {VALID_TRANSACTIONS}
        WHERE {IS_PRICED} AND sale_week BETWEEN 14 AND 65 AND garden_mdm IS NOT NULL
          AND category IS NOT NULL
        GROUP BY ALL)
    SELECT * EXCLUDE (proceeds),
           {safe_divide("sum(proceeds) OVER recent", "sum(sold_qty) OVER recent")} AS four_week_price,
           lag(sale_week) OVER series AS last_week, lag(avg_price) OVER series AS last_price
    FROM sales
    WINDOW series AS (PARTITION BY season, category, garden_mdm ORDER BY sale_week),
           recent AS (PARTITION BY season, category, garden_mdm ORDER BY sale_week
                      RANGE BETWEEN 3 PRECEDING AND CURRENT ROW)"""

PRICE_BANDS = f"""
    WITH bands AS (
        SELECT segment, season,
               list_max([edge FOR edge IN range(0, 501, 50) IF sale_value >= edge * total_weight])
                   AS band_from,
               count(*) AS row_count, {SUM_QTY} AS sold_qty
        FROM {ROUTED_TRANSACTIONS} WHERE {IS_PRICED} GROUP BY ALL)
    SELECT *, {safe_divide("sold_qty", "sum(sold_qty) OVER whole")} AS qty_share,
           {safe_divide("sum(sold_qty) OVER dearer", "sum(sold_qty) OVER whole")} AS share_at_or_above
    FROM bands
    WINDOW whole AS (PARTITION BY segment, season),
           dearer AS (PARTITION BY segment, season ORDER BY band_from DESC)"""

WEIGHTED_PRICE_QUANTILES = f"""
    WITH lots AS (
        SELECT season, area, category, {LOT_PRICE} AS price,
               sum(total_weight) OVER (PARTITION BY season, area, category) AS sold_qty,
               sum(total_weight) OVER (PARTITION BY season, area, category ORDER BY {LOT_PRICE})
                   AS at_or_below
        FROM {VALID_TRANSACTIONS} WHERE {IS_PRICED} AND area IS NOT NULL AND category IS NOT NULL)
    SELECT season, area, category, sold_qty,
           min(price) FILTER (at_or_below >= sold_qty * 0.1) AS p10,
           min(price) FILTER (at_or_below >= sold_qty * 0.5) AS p50,
           min(price) FILTER (at_or_below >= sold_qty * 0.9) AS p90
    FROM lots GROUP BY ALL"""

PRICE_CHANGE_BREAKDOWN = f"""
    WITH lots AS (
        FROM {ROUTED_TRANSACTIONS}
        WHERE {IS_PRICED} AND {IN_PERIOD} AND garden_mdm IS NOT NULL AND grade_mdm IS NOT NULL),
    prices AS (SELECT segment, garden_mdm, season, {AVG_PRICE} AS price FROM lots GROUP BY ALL),
    grades AS (SELECT segment, garden_mdm, season, grade_mdm, {TRADE_AGGREGATES} FROM lots GROUP BY ALL),
    bases AS (
        SELECT segment, garden_mdm,
               weighted_avg(coalesce(p.avg_price, c.avg_price), c.sold_qty) AS base_price
        FROM (FROM grades WHERE season = 2025) c
        LEFT JOIN (FROM grades WHERE season = 2024) p USING (segment, garden_mdm, grade_mdm)
        GROUP BY ALL)
    SELECT segment, garden_mdm, c.price AS cur_price, p.price AS prev_price, base_price,
           c.price / base_price AS rate_index, base_price / p.price AS mix_index
    FROM bases JOIN (FROM prices WHERE season = 2025) c USING (segment, garden_mdm)
               JOIN (FROM prices WHERE season = 2024) p USING (segment, garden_mdm)"""

GARDEN_PRICE_PREMIUM = f"""
    WITH compared AS (
        SELECT *, {safe_divide("sum(total_value) OVER rivals", "sum(sold_qty) OVER rivals")} AS theirs
        FROM ({OFFERS})
        WINDOW rivals AS (PARTITION BY season, sale_no, centre, grade_mdm ORDER BY garden_mdm
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)),
    gardens AS (
        SELECT season, garden_mdm, sum(sold_qty) AS all_qty,
               coalesce(sum(sold_qty) FILTER (theirs IS NOT NULL), 0) AS matched_qty,
               sum(total_value) FILTER (theirs IS NOT NULL) AS matched_value,
               sum(theirs * sold_qty) AS peer_value
        FROM compared GROUP BY ALL)
    SELECT season, garden_mdm, all_qty AS sold_qty, matched_qty,
           {safe_divide("matched_value", "matched_qty")} AS own_price,
           {safe_divide("peer_value", "matched_qty")} AS peer_price,
           own_price / peer_price AS premium_index
    FROM gardens"""

CENTRE_PRICE_SPREAD = f"""
    WITH offers AS ({OFFERS})
    SELECT season, grade_mdm, a.centre AS centre_a, b.centre AS centre_b, count(*) AS match_count,
           sum(least(a.sold_qty, b.sold_qty)) AS matched_qty,
           weighted_avg(a.avg_price, least(a.sold_qty, b.sold_qty)) AS price_a,
           weighted_avg(b.avg_price, least(a.sold_qty, b.sold_qty)) AS price_b
    FROM offers a JOIN offers b USING (season, sale_no, garden_mdm, grade_mdm)
    WHERE a.centre < b.centre GROUP BY ALL"""

BUYER_CONCENTRATION = f"""
    WITH shares AS (
        SELECT *, {safe_divide("qty", "sum(qty) OVER (PARTITION BY season, garden_mdm)")} AS share,
               row_number() OVER (PARTITION BY season, garden_mdm ORDER BY qty DESC, buyer_mdm)
                   AS place
        FROM ({_GARDEN_BUYER_PAIRS}))
    SELECT season, garden_mdm, sum(qty) AS sold_qty, count(*) AS buyers,
           arg_min(buyer_mdm, place) AS top_buyer, max(share) AS top_share,
           sum(share) FILTER (place <= 3) AS top3_share, sum(share * share) AS concentration
    FROM shares GROUP BY ALL"""

BUYER_RETENTION = f"""
    WITH pairs AS ({_GARDEN_BUYER_PAIRS})
    SELECT garden_mdm,
           count(*) FILTER (c.qty > 0 AND p.qty > 0) AS kept_buyers,
           count(*) FILTER (p.qty IS NULL) AS won_buyers,
           count(*) FILTER (c.qty IS NULL) AS lost_buyers,
           coalesce(sum(c.qty) FILTER (p.qty IS NULL), 0) AS won_qty,
           coalesce(sum(p.qty) FILTER (c.qty IS NULL), 0) AS lost_qty,
           coalesce(sum(c.qty - p.qty), 0) AS kept_qty_change
    FROM (FROM pairs WHERE season = 2025) c
    FULL JOIN (FROM pairs WHERE season = 2024) p USING (garden_mdm, buyer_mdm)
    GROUP BY ALL"""

BROKER_SPELLS = f"""
    WITH sales AS (
        SELECT garden_mdm, season, sale_week, broker_code, {SUM_QTY} AS qty, {VALUE} AS proceeds
        FROM {VALID_TRANSACTIONS}
        WHERE {IS_PRICED} AND sale_week BETWEEN 14 AND 65 AND garden_mdm IS NOT NULL
          AND broker_code IS NOT NULL
        GROUP BY garden_mdm, season, sale_week, broker_code
        QUALIFY row_number() OVER (
            PARTITION BY garden_mdm, season, sale_week ORDER BY qty DESC, broker_code) = 1),
    islands AS (
        SELECT *, row_number() OVER (PARTITION BY garden_mdm ORDER BY season, sale_week)
            - row_number() OVER (PARTITION BY garden_mdm, broker_code ORDER BY season, sale_week)
            AS island
        FROM sales)
    SELECT garden_mdm,
           row_number() OVER (PARTITION BY garden_mdm ORDER BY min([season, sale_week]))
               AS spell_no,
           broker_code, min(season) AS first_season, min([season, sale_week])[2] AS first_week,
           max(season) AS last_season, max([season, sale_week])[2] AS last_week, count(*) AS sales,
           sum(qty) AS sold_qty, {safe_divide("sum(proceeds)", "sum(qty)")} AS avg_price
    FROM islands GROUP BY garden_mdm, broker_code, island"""
