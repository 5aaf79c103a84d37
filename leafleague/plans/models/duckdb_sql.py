"""DuckDB reference queries for the models that have an exact expected result."""

from leafleague.plans.duckdb_sql import VALID_TRANSACTIONS
from leafleague.plans.market.duckdb_sql import OFFERS

_INDEX_ITERATIONS = "".join(
    f""",
    levels_{n} AS MATERIALIZED (
        SELECT season, sale_no, centre, grade_mdm,
               sum(total_value) / sum(sold_qty * quality_index) AS market_level
        FROM offers JOIN indexes_{n - 1} USING (season, garden_mdm) GROUP BY ALL),
    indexes_{n} AS MATERIALIZED (
        SELECT season, garden_mdm, sum(total_value) / sum(sold_qty * market_level) AS quality_index
        FROM offers JOIN levels_{n} USING (season, sale_no, centre, grade_mdm) GROUP BY ALL)"""
    for n in range(1, 11)
)

GARDEN_QUALITY_INDEX = f"""
    WITH offers AS MATERIALIZED ({OFFERS}),
    indexes_0 AS (
        SELECT DISTINCT season, garden_mdm, CAST(1 AS DOUBLE) AS quality_index FROM offers)
    {_INDEX_ITERATIONS}
    SELECT season, garden_mdm, sum(sold_qty) AS sold_qty, count(*) AS markets, quality_index
    FROM offers JOIN indexes_10 USING (season, garden_mdm) GROUP BY ALL"""

_SCORE_ITERATIONS = "".join(
    f""",
    scores_{n} AS MATERIALIZED (
        SELECT other_side AS side, partner AS trader,
               0.15 / (SELECT count(*) FROM traders) + 0.85 * sum(score * share) AS score
        FROM links JOIN scores_{n - 1} USING (side, trader) GROUP BY other_side, partner)"""
    for n in range(1, 21)
)

TRADE_NETWORK_INFLUENCE = f"""
    WITH pairs AS (
        SELECT garden_mdm, buyer_mdm, CAST(sum(sale_value) AS DOUBLE) AS worth FROM {VALID_TRANSACTIONS}
        WHERE garden_mdm IS NOT NULL AND buyer_mdm IS NOT NULL AND sale_value > 0 GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT *, worth / sum(worth) OVER (PARTITION BY side, trader) AS share
        FROM (SELECT 'garden' AS side, garden_mdm AS trader, 'buyer' AS other_side,
                     buyer_mdm AS partner, worth FROM pairs
              UNION ALL SELECT 'buyer', buyer_mdm, 'garden', garden_mdm, worth FROM pairs)),
    traders AS MATERIALIZED (SELECT side, trader, count(*) AS partners FROM links GROUP BY ALL),
    scores_0 AS (SELECT side, trader, 1 / count(*) OVER () AS score FROM traders)
    {_SCORE_ITERATIONS}
    SELECT * FROM traders JOIN scores_20 USING (side, trader)"""

OWNERSHIP_FAMILIES = """
    WITH RECURSIVE holdings AS (
        SELECT DISTINCT garden_mdm, nullif(seller_group, '') AS holder
        FROM sale_transactions WHERE garden_mdm <> ''),
    ties AS (
        SELECT DISTINCT a.garden_mdm AS kin, b.garden_mdm AS further
        FROM holdings a JOIN holdings b USING (holder)),
    related(garden_mdm, kin) AS (
        SELECT garden_mdm, garden_mdm FROM holdings
        UNION SELECT garden_mdm, further FROM related JOIN ties USING (kin))
    SELECT r.garden_mdm, min(kin) AS family, count(DISTINCT kin) AS family_gardens,
           count(DISTINCT holder) AS family_groups
    FROM related r JOIN holdings h ON h.garden_mdm = r.kin GROUP BY r.garden_mdm"""
