"""Tests for column expressions, using hand-calculated cases."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from rigtally.functions import calendar, money, stats, text
from rigtally.presets import DateRange
from tests.samples import NAN, at


def evaluate(spark, expression, data_type, values):
    """Evaluate the expression on a column ``x`` containing the given values."""
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def assert_expression_results(spark, expression, data_type, cases):
    assert dict(zip(cases, evaluate(spark, expression, data_type, cases))) == cases


def aggregate(spark, pairs, *expressions):
    rows = [
        tuple(None if value is None else float(value) for value in pair)
        for pair in pairs
    ]
    return tuple(
        spark.createDataFrame(rows, "x double, y double").agg(*expressions).first()
    )


def test_fiscal_month_closes_on_the_25th(spark):
    cases = {
        at("2023-01-25 23:59:59"): date(2023, 1, 1),
        at("2023-01-26 00:00:00"): date(2023, 2, 1),
        at("2023-01-31 08:30:00"): date(2023, 2, 1),
        at("2023-12-26 00:00:00"): date(2024, 1, 1),
        at("2024-02-29 00:00:00"): date(2024, 3, 1),
        None: None,
    }
    assert_expression_results(spark, calendar.fiscal_month("x"), "timestamp_ntz", cases)


@pytest.mark.parametrize(
    "months",
    [
        DateRange.of_months("2024-01..2024-02"),
        DateRange(date(2023, 12, 2), date(2024, 3, 1)),
    ],
)
def test_timestamp_filter_matches_fiscal_month_filter(spark, months):
    timestamps = [
        (at("2023-11-01") + timedelta(hours=12 * step),) for step in range(330)
    ]
    df = spark.createDataFrame([*timestamps, (None,)], "x timestamp_ntz")
    df = df.withColumn("month", calendar.fiscal_month("x"))
    results_df = df.select(
        calendar.in_fiscal_months(months, "x"), months.contains("month")
    )
    assert set(results_df.collect()) == {(True, True), (False, False)}


def test_close_day_is_configurable(spark):
    cases = {date(2023, 1, 10): date(2023, 1, 1), date(2023, 1, 11): date(2023, 2, 1)}
    assert_expression_results(
        spark, calendar.fiscal_month("x", close_day=10), "date", cases
    )


def test_fiscal_timestamp_preserves_time_of_day(spark):
    cases = {
        at("2023-01-31 08:30:00"): at("2023-02-01 08:30:00"),
        at("2023-03-12 02:30:00.000001"): at("2023-03-01 02:30:00.000001"),
    }
    assert_expression_results(
        spark, calendar.fiscal_timestamp("x"), "timestamp_ntz", cases
    )


def test_elapsed_time_ignores_daylight_saving(spark):
    start = F.expr("TIMESTAMP_NTZ '2023-03-11 02:30:00'")
    cases = {
        at("2023-03-12 02:30"): 1.0,
        at("2023-03-13 14:30"): 2.5,
        at("2023-03-10 20:30"): -0.25,
    }
    assert_expression_results(
        spark, calendar.elapsed_days(start, "x"), "timestamp_ntz", cases
    )


def test_period_labels_and_lengths(spark):
    period_struct = F.struct(
        calendar.month_label("x"),
        calendar.quarter_label("x"),
        calendar.days_in_month("x"),
    )
    cases = {
        date(2024, 2, 1): ("2024-02", "2024Q1", 29),
        date(2100, 2, 9): ("2100-02", "2100Q1", 28),
    }
    assert_expression_results(spark, period_struct, "date", cases)


def test_base_ticket_extracts_text_before_second_dot(spark):
    cases = {
        "41.S2": "41.S2",
        "41.S2.9F": "41.S2",
        "a": "a",
        "a.": "a.",
        "a..c": "a.",
        "": "",
    }
    assert_expression_results(
        spark, text.base_ticket("x"), "string", cases | {None: None}
    )


def test_credit_notes_cancel_exactly(spark):
    amounts = [
        (amount, None)
        for amount in (0.1, 0.2, -0.3, 1e12, 0.07, -1e12, -0.07, NAN, None)
    ]
    assert aggregate(
        spark, amounts, money.money_total("x"), money.money_total("y")
    ) == (0.0, 0.0)


def test_money_total_preserves_fractional_cents_and_infinity(spark):
    amounts = [(0.004, 1), (0.004, math.inf), (1.004, 1)]
    totals = aggregate(spark, amounts, money.money_total("x"), money.money_total("y"))
    assert totals == (pytest.approx(1.012), math.inf)


def test_rounds_half_to_even(spark):
    assert_expression_results(
        spark, money.round_even("x"), "double", {0.125: 0.12, 0.375: 0.38, 1.015: 1.01}
    )


def test_dollar_and_percent_formatting(spark):
    dollar_cases = {1234.5: "$1,234.50", -7.0: "$-7.00", -0.001: "$0.00", None: None}
    assert_expression_results(spark, money.format_dollars("x"), "double", dollar_cases)
    assert_expression_results(
        spark, money.format_percent("x"), "double", {-12.5: "-12.50%"}
    )


def test_percent_difference_from_zero_is_null(spark):
    assert_expression_results(
        spark,
        money.percent_difference(F.lit(390.0), "x"),
        "double",
        {325.0: 20.0, 0.0: None},
    )


@pytest.mark.parametrize(
    "parse, readable, unreadable",
    [
        (
            text.parse_amount,
            {"-0.50": -0.5, "007": 7.0},
            ["1,234.50", "1e3", ".5", "5.", "+1", "\N{ARABIC-INDIC DIGIT THREE}"],
        ),
        (
            text.parse_date,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2023-2-3", "2023-02"],
        ),
        (
            text.parse_timestamp,
            {
                "2023-03-12": at("2023-03-12"),
                "2023-03-12 02:30:00": at("2023-03-12 02:30"),
            },
            [
                "2023-03-12T02:30:00",
                "2023-03-12 24:00:00",
                "2023-03-12 23:59:60",
                "0000-01-01",
            ],
        ),
        (
            text.parse_year_month,
            {"2023/4": date(2023, 4, 1), "2023/04": date(2023, 4, 1)},
            ["2023-04", "2023/13", "2023/00", "2023/05/01", "FY24"],
        ),
    ],
)
def test_parsers_are_strict(spark, parse, readable, unreadable):
    padded = [
        padding.format(value)
        for value in readable
        for padding in (" {}", "{} ", "{}\n")
    ]
    assert_expression_results(
        spark,
        parse("x"),
        "string",
        readable | dict.fromkeys([*unreadable, *padded, "", None]),
    )


def test_split_record(spark):
    long_text = 'a"' * 50_000
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","","""", c\\': ["a,b", "", '"', " c\\"],
        '","",",x': [',",', "x"],
        '"' + long_text.replace('"', '""') + '"': [long_text],
    }
    malformed = dict.fromkeys(['"a', 'a"b', '"a"b', '"a""', ' "a"', 'a,"b" '])
    assert_expression_results(
        spark,
        F.transform(text.split_record("x"), text.unescape),
        "string",
        cases | malformed,
    )


def test_pearson_uses_complete_pairs(spark):
    pairs = [(1, 1), (2, 3), (3, 2), (4, 4), (9, None), (NAN, 5)]
    assert aggregate(spark, pairs, stats.pearson("x", "y")) == (pytest.approx(0.8),)


@pytest.mark.parametrize(
    "pairs", [[], [(1, 2)], [(1, 0.1), (2, 0.1), (3, 0.1), (None, 7)]]
)
def test_pearson_of_constant_series_is_null(spark, pairs):
    assert aggregate(spark, pairs, stats.pearson("x", "y")) == (None,)


def test_p_values(spark):
    cases = {
        (0.8, 4): 0.2,
        (-0.8, 4): 0.2,
        (0.5, 3): 2 / 3,
        (0.0, 30): 1.0,
        (1.0, 2): 1.0,
        (-1.0, 5): 0.0,
        (None, 1): None,
    }
    df = spark.createDataFrame(list(cases), "r double, n bigint")
    actual = [row[0] for row in df.select(stats.pearson_p_value("r", "n")).collect()]
    assert actual == pytest.approx(list(cases.values()))


def test_regression_metrics(spark):
    metrics = stats.rmse("x", "y"), stats.r_squared("x", "y")
    assert aggregate(spark, [(1, 2), (2, 3), (3, 4)], *metrics) == pytest.approx(
        (1.0, -0.5)
    )
    assert aggregate(spark, [(5, 4), (5, 6)], *metrics) == (1.0, None)
