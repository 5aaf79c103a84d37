"""Compare every batch job that has an exact result against its DuckDB reference query."""

import re

import pytest

from leafleague.plans import (
    archive,
    leagues,
    market,
    models,
    quality,
    reports,
    warehouse,
)
from leafleague.plans.archive import duckdb_sql as archive_sql
from leafleague.plans.leagues import duckdb_sql as leagues_sql
from leafleague.plans.market import duckdb_sql as market_sql
from leafleague.plans.models import duckdb_sql as models_sql
from leafleague.plans.quality import duckdb_sql as quality_sql
from leafleague.plans.reports import duckdb_sql as reports_sql
from leafleague.plans.warehouse import duckdb_sql as warehouse_sql
from tests.support import assert_matches_sql, get_physical_plan, written_plans

REFERENCE_SQL = {
    reports.pack_replace_segment: reports_sql.PACK_REPLACE_SEGMENT,
    reports.pack_restart: reports_sql.PACK_RESTART,
    reports.pack_skip_failed: reports_sql.PACK_SKIP_FAILED,
    reports.pack_weekly_refresh: reports_sql.PACK_WEEKLY_REFRESH,
    reports.published_reports: reports_sql.PUBLISHED_REPORTS,
    reports.report_as_blf: reports_sql.REPORT_AS_BLF,
    reports.report_as_est: reports_sql.REPORT_AS_EST,
    reports.report_as_orth: reports_sql.REPORT_AS_ORTH,
    reports.report_ca_tp: reports_sql.REPORT_CA_TP,
    reports.report_column_widths: reports_sql.REPORT_COLUMN_WIDTHS,
    reports.report_csv_roundtrip: reports_sql.REPORT_PACK,
    reports.report_do_blf: reports_sql.REPORT_DO_BLF,
    reports.report_do_est: reports_sql.REPORT_DO_EST,
    reports.report_header: reports_sql.REPORT_HEADER,
    reports.report_pack: reports_sql.REPORT_PACK,
    reports.report_sheets: reports_sql.REPORT_SHEETS,
    reports.requested_reports: reports_sql.REQUESTED_REPORTS,
    reports.requested_sheets: reports_sql.REQUESTED_SHEETS,
    reports.segment_routing: reports_sql.SEGMENT_ROUTING,
    reports.weekly_close: reports_sql.WEEKLY_CLOSE,
    warehouse.amendments_merge: warehouse_sql.AMENDMENTS_MERGE,
    warehouse.amount_display: warehouse_sql.AMOUNT_DISPLAY,
    warehouse.export_ingest: warehouse_sql.EXPORT_INGEST,
    warehouse.export_quarantine: warehouse_sql.EXPORT_QUARANTINE,
    warehouse.garden_sale_upsert: warehouse_sql.GARDEN_SALE_UPSERT,
    warehouse.garden_year_summary: warehouse_sql.GARDEN_YEAR_SUMMARY,
    warehouse.lot_history: warehouse_sql.LOT_HISTORY,
    warehouse.sale_summary: warehouse_sql.SALE_SUMMARY,
    warehouse.transactions_store: warehouse_sql.TRANSACTIONS_STORE,
    archive.combine_saved_reports: archive_sql.COMBINE_SAVED_REPORTS,
    archive.saved_report_audit: archive_sql.SAVED_REPORT_AUDIT,
    archive.sheet_column_widths: archive_sql.SHEET_COLUMN_WIDTHS,
    archive.sheet_drop_inactive: archive_sql.SHEET_DROP_INACTIVE,
    archive.sheet_numeric_cleaning: archive_sql.SHEET_NUMERIC_CLEANING,
    leagues.buyer_league: leagues_sql.BUYER_LEAGUE,
    leagues.cutoff_sensitivity: leagues_sql.CUTOFF_SENSITIVITY,
    leagues.dimension_leagues: leagues_sql.DIMENSION_LEAGUES,
    leagues.garden_buyer_league: leagues_sql.GARDEN_BUYER_LEAGUE,
    leagues.grade_garden_league: leagues_sql.GRADE_GARDEN_LEAGUE,
    leagues.late_row_rank_shift: leagues_sql.LATE_ROW_RANK_SHIFT,
    leagues.rank_movers: leagues_sql.RANK_MOVERS,
    leagues.rank_progression: leagues_sql.RANK_PROGRESSION,
    leagues.restated_ranks: leagues_sql.RESTATED_RANKS,
    leagues.sale_top_gardens: leagues_sql.SALE_TOP_GARDENS,
    leagues.season_pivot: leagues_sql.SEASON_PIVOT,
    leagues.segment_standings: leagues_sql.SEGMENT_STANDINGS,
    leagues.seller_group_subtotals: leagues_sql.SELLER_GROUP_SUBTOTALS,
    leagues.unvalued_lot_impact: leagues_sql.UNVALUED_LOT_IMPACT,
    market.broker_spells: market_sql.BROKER_SPELLS,
    market.buyer_concentration: market_sql.BUYER_CONCENTRATION,
    market.buyer_retention: market_sql.BUYER_RETENTION,
    market.centre_price_spread: market_sql.CENTRE_PRICE_SPREAD,
    market.garden_price_premium: market_sql.GARDEN_PRICE_PREMIUM,
    market.garden_price_trend: market_sql.GARDEN_PRICE_TREND,
    market.market_cube: market_sql.MARKET_CUBE,
    market.price_bands: market_sql.PRICE_BANDS,
    market.price_change_breakdown: market_sql.PRICE_CHANGE_BREAKDOWN,
    market.weekly_market_comparison: market_sql.WEEKLY_MARKET_COMPARISON,
    market.weighted_price_quantiles: market_sql.WEIGHTED_PRICE_QUANTILES,
    quality.column_profile: quality_sql.COLUMN_PROFILE,
    quality.garden_listing_conflicts: quality_sql.GARDEN_LISTING_CONFLICTS,
    quality.load_lateness: quality_sql.LOAD_LATENESS,
    quality.lot_price_outliers: quality_sql.LOT_PRICE_OUTLIERS,
    quality.repeated_lots: quality_sql.REPEATED_LOTS,
    quality.report_reconciliation: quality_sql.REPORT_RECONCILIATION,
    quality.sale_calendar: quality_sql.SALE_CALENDAR,
    quality.season_year_check: quality_sql.SEASON_YEAR_CHECK,
    models.garden_quality_index: models_sql.GARDEN_QUALITY_INDEX,
    models.ownership_families: models_sql.OWNERSHIP_FAMILIES,
    models.trade_network_influence: models_sql.TRADE_NETWORK_INFLUENCE,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_sample_data(spark, sample_data, job):
    assert (
        assert_matches_sql(job(spark, sample_data), REFERENCE_SQL[job], sample_data) > 0
    )


@parametrize_jobs
@pytest.mark.usefixtures("as_if_large")
def test_matches_sql_on_edge_cases_with_large_input_plans(spark, odd_data, job):
    with written_plans() as plans:
        result_df = job(spark, odd_data)
    assert assert_matches_sql(result_df, REFERENCE_SQL[job], odd_data) > 0
    for plan in [*plans, get_physical_plan(result_df)]:
        assert not re.search("EvalPython|Cartesian|NestedLoop|SinglePartition", plan)


@parametrize_jobs
def test_matches_sql_on_empty_input(spark, no_data, job):
    assert_matches_sql(job(spark, no_data), REFERENCE_SQL[job], no_data)
