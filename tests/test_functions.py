"""Tests for the calendar, rounding and text formatting column expressions."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit

from leafleague.functions import seasons, text
from leafleague.functions.amounts import safe_divide, round_to_hundredths
from tests.support import create_df


def evaluate_expression(spark, expression, data_type, values, column_name="x"):
    df = create_df(spark, [(value,) for value in values], f"{column_name} {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def assert_function_results(spark, function, data_type, cases):
    assert evaluate_expression(spark, function(col("x")), data_type, cases) == list(
        cases.values()
    )


def test_sales_after_year_end_map_to_later_weeks(spark):
    weeks = {0: 0, 1: 53, 13: 65, 14: 14, 52: 52, 53: 53, 99: 99}
    assert [seasons.sale_no_to_week(sale_no) for sale_no in weeks] == list(
        weeks.values()
    )
    actual = evaluate_expression(
        spark, seasons.sale_week(), "bigint", [*weeks, None], "sale_no"
    )
    assert actual == [*weeks.values(), None]


def test_weeks_are_displayed_as_sale_numbers(spark):
    assert_function_results(
        spark,
        seasons.shown_sale_no,
        "bigint",
        {21: 21, 52: 52, 53: 1, 65: 13, None: None},
    )


def test_range_filter_on_sale_numbers_matches_filter_on_sale_weeks(spark):
    bounds = [-1, 0, 1, 13, 14, 21, 52, 53, 56, 65, 66, 99]
    week_ranges = [(first, last) for first in bounds for last in bounds]
    sales = range(-2, 101)
    predicates = array(
        *(seasons.in_week_range(*week_range) for week_range in week_ranges)
    )
    assert evaluate_expression(spark, predicates, "bigint", sales, "sale_no") == [
        [first <= seasons.sale_no_to_week(sale) <= last for first, last in week_ranges]
        for sale in sales
    ]


def test_financial_year_status(spark):
    cases = [
        (2025, "2025-26", "ok"),
        (2025, "2025/26", "ok"),
        (2025, "2024-25", "mismatch"),
        (2025, "FY25", "unreadable"),
        (2025, "", "unreadable"),
        (2025, " 2025-26", "unreadable"),
        (2025, "x\n2025", "unreadable"),
        (2025, "\u0968\u0966\u0968\u096b-\u0968\u096c", "unreadable"),
        (2025, None, "missing"),
        (None, "FY25", "missing"),
    ]
    df = create_df(spark, cases, "season bigint, fin_year string, expected string")
    for expected, status, matches_season in df.select(
        "expected", seasons.fin_year_status(), seasons.fin_year_matches_season()
    ).collect():
        assert (status, bool(matches_season)) == (expected, expected == "ok")


@pytest.mark.parametrize(
    ("season", "label"), [(2025, "2025-26"), (2008, "2008-09"), (2099, "2099-00")]
)
def test_financial_year_labels(spark, season, label):
    assert spark.range(1).select(seasons.fin_year_label(lit(season))).first() == (
        label,
    )


def test_rounding_scales_then_rounds_half_to_even(spark):
    rounded_df = spark.range(-20_000, 200_000).select(
        round_to_hundredths(col("id") / 1000)
    )
    expected = np.round(np.arange(-20_000, 200_000) / 1000, 2)
    assert np.array_equal(rounded_df.toArrow().column(0).to_numpy(), expected)


def test_safe_divide_returns_null_for_zero_or_null_denominator(spark):
    assert_function_results(
        spark, lambda x: safe_divide(lit(3), x), "bigint", {2: 1.5, 0: None, None: None}
    )


def test_amount_formatting(spark):
    cases = {
        12345.0: "12,345.0",
        -1234567.5: "-1,234,567.5",
        0.88: "0.88",
        -0.0: "0.0",
        None: "",
    }
    assert_function_results(spark, text.plain_text, "double", cases)


def test_integer_formatting_rounds_half_away_from_zero_without_negative_zero(spark):
    cases = {1234566.5: "1,234,567", -2.5: "-3", -0.49: "0", 999.5: "1,000", None: ""}
    assert_function_results(spark, text.whole_text, "double", cases)


def test_lakh_grouping(spark):
    cases = {
        -123456789: "-12,34,56,789",
        100000: "1,00,000",
        1000: "1,000",
        -999: "-999",
        None: "",
    }
    assert_function_results(spark, text.lakh_text, "bigint", cases)


def test_formatting_preserves_large_decimal_precision(spark):
    amount = Decimal("12345678901234567890123.45")
    assert_function_results(
        spark,
        text.plain_text,
        "decimal(28,2)",
        {amount: "12,345,678,901,234,567,890,123.45"},
    )
    assert_function_results(
        spark,
        text.whole_text,
        "decimal(28,2)",
        {amount: "12,345,678,901,234,567,890,123"},
    )


def test_parses_formatted_numbers(spark):
    cases = {
        "12,345.0": 12345,
        "-7": -7,
        "": 0,
        None: 0,
        " 5": None,
        "5.": None,
        ",": None,
        "5\n": None,
    }
    assert_function_results(spark, text.read_formatted, "string", cases)


def test_lenient_parsing_extracts_numbers_from_edited_cells(spark):
    common = {
        "1 000 kg": 1000,
        ".5": 0.5,
        "5.": 5,
        "inf": None,
        "1.2.3": None,
        "": None,
        "\u0967\u0968": None,
    }
    signed = {"-70.0": -70, "-.5": -0.5, "7-": None, "--7": None, "-": None}
    unsigned = {"-70.0": 70, "7-": 7, ".": None}
    assert_function_results(
        spark,
        lambda x: text.parse_number_lenient(x, signed=True),
        "string",
        common | signed,
    )
    assert_function_results(
        spark,
        lambda x: text.parse_number_lenient(x, signed=False),
        "string",
        common | unsigned,
    )
