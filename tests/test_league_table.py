"""Tests for the league table and its header, using hand-calculated expected results."""

import random
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leafleague import Period
from leafleague.functions.seasons import DEFAULT_PERIOD
from leafleague.operators.league_table import build_league_tables
from leafleague.operators.routing import route_to_segments
from leafleague.plans.reports import report_header, report_sheets
from leafleague.plans.reports.duckdb_sql import REPORT_PACK
from leafleague.segments import read_standard_reports
from leafleague.sources.tables import read_transactions
from tests.support import (
    assert_matches_sql,
    write_input_files,
    lot,
    segment,
    collect_sorted,
)

EXAMPLE_LOTS = [
    lot("ALPHA", 6000, 1800000),
    lot("ALPHA", 9000, 3150000, sale_no=20, centre="GUW"),
    lot("ALPHA", 12000, 3600000, 2024, sale_no=21),
    # Exactly at the cutoff and tied with ALPHA; best price last season, but just below the cutoff.
    lot("BRAVO", 10000, 3300000),
    lot("BRAVO", 9999, 3999600, 2024),
    # Both display as 250.00 but are ranked before rounding; 200.125 rounds half-even to 200.12.
    lot("CHARLIE", 20000, 5000080),
    lot("DELTA", 20000, 5000020),
    lot("DELTA", 16000, 3202000, 2024),
    # A lot with a weight but a null value lowers the average price.
    lot("ECHO", 500, 500000),
    lot("ECHO", 500, None),
    lot("FOXTROT", 11000, 1650000, 2024),
    # Inactive in both seasons, so its value is excluded from the total.
    lot("GOLF", 0, 70000),
    lot("GOLF", None, None, 2024),
    # The price difference is computed after rounding.
    lot("HOTEL", 1000, 100004),
    lot("HOTEL", 1000, 90006, 2024),
    # All of these are filtered out of the table.
    lot(None, 50000, 5000000),
    lot("ALPHA", 1000, 1000, fin_year="2024-25"),
    lot("ALPHA", 1000, 1000, fin_year=None),
    lot("ALPHA", 1000, 1000, sale_no=13),
    lot("ALPHA", 1000, 1000, sale_no=22),
    lot("ALPHA", 1000, 1000, 2023),
    lot("ALPHA", 1000, 1000, centre="SIL"),
]
EXPECTED_TABLE = [
    (1, "ALPHA", False, 15000, 330.00, 1, 12000, 300.00, 1, 3000, 30.00),
    (2, "BRAVO", False, 10000, 330.00, 1, 9999, 400.00, None, 1, -70.00),
    (3, "CHARLIE", False, 20000, 250.00, 2, None, None, None, None, None),
    (4, "DELTA", False, 20000, 250.00, 3, 16000, 200.12, 2, 4000, 49.88),
    (5, "ECHO", False, 1000, 500.00, None, None, None, None, None, None),
    (6, "HOTEL", False, 1000, 100.00, None, 1000, 90.01, None, 0, 9.99),
    (7, "FOXTROT", False, None, None, None, 11000, 150.00, 3, None, None),
    (8, "Grand Total", True, 67000, 281.34, None, 49999, 250.84, None, 17001, 30.50),
]
EXPECTED_HEADER = [
    "Area: AS",
    "Est / Blf: EST",
    "Centre: GUW, KOL",
    "Current Season: Season- 2025 FY- 2025-26",
    "Previous Season: Season- 2024 FY- 2024-25",
    "From Sale No: 14",
    "Category: CTC",
    "To Sale No: 21",
    "Cut Off Qty: 10000",
]


def league_of(spark, data, period=DEFAULT_PERIOD):
    reports = read_standard_reports(spark, data, period)
    return build_league_tables(
        route_to_segments(read_transactions(spark, data), reports)
    )


@pytest.fixture
def league(spark, tmp_path):
    def build_league(lots, period=DEFAULT_PERIOD, **overrides):
        data = write_input_files(
            tmp_path, sale_transactions=lots, report_segments=[segment(**overrides)]
        )
        return collect_sorted(
            league_of(spark, data, period).drop("segment_no", "segment")
        )

    return build_league


def test_example_lots_produce_expected_table(league):
    assert league(EXAMPLE_LOTS) == EXPECTED_TABLE


@pytest.mark.usefixtures("as_if_large")
def test_table_is_invariant_to_row_order_partitioning_and_lot_splitting(league):
    split_lots = [
        row
        | {
            column: row[column] and row[column] / 2
            for column in ("total_weight", "sale_value")
        }
        for row in EXAMPLE_LOTS * 2
    ]
    random.Random(1).shuffle(split_lots)
    assert league(split_lots) == EXPECTED_TABLE


def test_zero_quantity_garden_has_null_price_and_rank(league):
    first, _total = league(
        [lot("A", 0, 500), lot("A", 2000, 4000, 2024)], cutoff=Decimal(0)
    )
    assert first == (1, "A", False, 0, None, None, 2000, 2, 1, -2000, None)


def test_dropped_garden_still_occupies_its_rank(league):
    first, _total = league(
        [lot("SPECK", "0.004", 4), lot("B", 10, 100)], cutoff=Decimal("0.001")
    )
    assert first[:6] == (1, "B", False, 10, 10, 2)


def test_garden_named_grand_total_is_distinct_from_total_row(league):
    rows = league([lot("Grand Total", 1, 5), lot("B", 1, 1)])
    assert [row[1:5] for row in rows] == [
        ("Grand Total", False, 1, 5),
        ("B", False, 1, 1),
        ("Grand Total", True, 2, 3),
    ]


def test_total_row_is_dropped_when_quantity_sums_to_zero(league):
    assert [row[1] for row in league([lot("A", 5, 50), lot("B", -5, -10)])] == [
        "A",
        "B",
    ]


def test_segment_without_transactions_has_no_rows(league):
    assert league(EXAMPLE_LOTS, areas=["ZZ"]) == []


def test_week_range_can_span_year_boundary(league):
    lots = [
        lot("A", 2**i, 1, sale_no=sale_no)
        for i, sale_no in enumerate([1, 4, 5, 13, 14, 53])
    ]
    garden_row, _total = league(lots, Period(to_week=56))
    assert garden_row[3] == 1 + 2 + 16 + 32


random_lots = st.lists(
    st.builds(
        lot,
        garden=st.sampled_from(["A", "B", "C", "D", "Grand Total", None]),
        weight=st.sampled_from([None, 0, "0.004", -5000, 5000, 10000]),
        value=st.sampled_from([None, 0, -5000, 5000, 10000, "10000.01"]),
        season=st.sampled_from([2024, 2025]),
        area=st.sampled_from(["AS", "CA"]),
    ),
    min_size=10,
    max_size=40,
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(lots=random_lots)
def test_table_matches_sql_on_random_lots(spark, tmp_path_factory, lots):
    overlapping_segments = [
        segment(),
        segment(2, "BOTH", areas=["AS", "CA"], cutoff=Decimal("0.001")),
    ]
    directory = tmp_path_factory.mktemp("random")
    data = write_input_files(
        directory, sale_transactions=lots, report_segments=overlapping_segments
    )
    assert_matches_sql(league_of(spark, data), REPORT_PACK, data)


def test_example_lots_produce_expected_header(spark, tmp_path):
    header_df = report_header(
        spark, write_input_files(tmp_path, sale_transactions=EXAMPLE_LOTS)
    )
    assert collect_sorted(header_df, "line_no", "line") == list(
        enumerate(EXPECTED_HEADER, start=1)
    )


def test_header_includes_null_garden_rows_and_displays_sale_numbers(spark, tmp_path):
    lots = [lot("A", 1, 1, sale_no=2), lot(None, None, None, sale_no=3, centre="GUW")]
    data = write_input_files(tmp_path, sale_transactions=lots)
    header_df = report_header(spark, data, period=Period(from_week=53, to_week=60))
    assert {
        "Centre: GUW, KOL",
        "From Sale No: 1",
        "To Sale No: 3",
        "Previous Season: Season- 2025 FY- 2025-26",
    } <= {line for (line,) in collect_sorted(header_df, "line")}


def test_example_lots_produce_expected_sheet(spark, tmp_path):
    lots = [*EXAMPLE_LOTS, lot("INDIA", 1234567, 1234567), lot("INDIA", 1, 2, 2024)]
    sheet_df = report_sheets(spark, write_input_files(tmp_path, sale_transactions=lots))
    lines = [row[3:] for row in collect_sorted(sheet_df)]
    assert [cells[0] for cells in lines[:10]] == ["League Table", *EXPECTED_HEADER]
    assert lines[10] == (
        "Season",
        "2025-26",
        "",
        "",
        "2024-25",
        "",
        "",
        "Difference",
        "",
    )
    assert lines[13] == ("BRAVO", "10,000", "330", "1", "9,999", "400", "", "1", "-70")
    assert lines[16] == (
        "INDIA",
        "12,34,567",
        "1",
        "4",
        "1",
        "2",
        "",
        "1,234,566",
        "-1",
    )
