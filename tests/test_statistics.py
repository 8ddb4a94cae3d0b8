"""Check profiles, distributions, sketches and significance tests against brute-force results."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rigtally.operators import distributions, profiling, sketches
from rigtally.plans import panel, panel_sql, profiles
from rigtally.plans.inputs_sql import (
    CLEAN_TICKETS,
    FISCAL_MONTH,
    SCOPED_LEDGER,
    quarter_label,
)
from tests.comparison import assert_same_rows, run_sql
from tests.samples import NAN


def numbers(spark, values):
    return spark.createDataFrame(
        [(v if v is None else float(v),) for v in values], "x double"
    )


@pytest.fixture(params=["ordinary", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def lumpy():
    rng = random.Random(3)
    return [
        rng.choice([2.5, rng.lognormvariate(0, 1), -rng.random()]) for _ in range(1002)
    ]


def test_describe_matches_numpy(spark, as_if_large, lumpy):
    summary_df = profiling.describe(numbers(spark, [*lumpy, None, NAN]), ["x"])
    quantiles = np.quantile(lumpy, [0, 0.25, 0.5, 0.75, 1])
    expected = ("x", len(lumpy), np.mean(lumpy), np.std(lumpy, ddof=1), *quantiles)
    assert_same_rows(summary_df.collect(), [expected])


@pytest.mark.parametrize("values, deviation", [([0.1], None), ([0.1] * 3, 0.0)])
def test_describe_single_distinct_value(spark, values, deviation):
    row = profiling.describe(numbers(spark, values), ["x"]).first()
    assert (row.std_value, row.p25, row.p75) == (deviation, 0.1, 0.1)


def test_profile_counts_nan_as_missing(spark):
    df = numbers(spark, [1, 2, 3, NAN, None]).withColumn("odd.name", F.lit(""))
    assert_same_rows(
        profiling.summarize(df).collect(),
        [
            ("x", 1, "double", 5, 3, 2, 2, 1, 1, 1.5, 2, 2.5, 3),
            ("odd.name", 2, "string", 5, 5, 0, *[None] * 7),
        ],
    )


def test_frequency_includes_nulls_in_denominator(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "x string")
    assert_same_rows(
        profiling.frequency(df, "x").collect(), [("a", 2, 50, 1), ("b", 1, 25, 2)]
    )


def test_histogram_matches_numpy(spark, lumpy):
    bins = max(
        len(np.histogram_bin_edges(lumpy, rule)) - 1 for rule in ("fd", "sturges")
    )
    counts, edges = np.histogram(lumpy, bins)
    expected = [
        ("x", i + 1, bins, *edges[i : i + 2], int(n)) for i, n in enumerate(counts) if n
    ]
    assert_same_rows(
        distributions.compute_histogram(numbers(spark, lumpy), ["x"]).collect(),
        expected,
    )


@pytest.mark.parametrize(
    "values, expected",
    [
        ([1, 2, 3, 4], [(1, 3, 1, 2, 1), (2, 3, 2, 3, 1), (3, 3, 3, 4, 2)]),
        ([7, 7], [(1, 1, 6.5, 7.5, 2)]),
        ([0] * 7 + [8], [(1, 4, 0, 2, 7), (4, 4, 6, 8, 1)]),
    ],
)
def test_histogram_edges(spark, values, expected):
    histogram_df = distributions.compute_histogram(numbers(spark, values), ["x"])
    assert_same_rows(histogram_df.drop("measure").collect(), expected)


def test_large_integers_are_binned_exactly(spark):
    # The middle value is just below the bin edge at 1/3 of the range, too close for floating
    # point to distinguish.
    values = [0, 0, 2**54 // 3 * 4, 2**56]
    df = spark.createDataFrame([(value,) for value in values], "x bigint")
    histogram_df = distributions.compute_histogram(df, ["x"]).select(
        "bin_no", "bin_count", "rows"
    )
    assert sorted(histogram_df.collect()) == [(1, 3, 3), (3, 3, 1)]


def test_density_matches_exact_gaussian_kde(spark, lumpy):
    values = np.array([*lumpy, 500.0])
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min(), values.max(), 200)
    kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
    exact_density = kernels.mean(axis=1) / bandwidth / math.sqrt(2 * math.pi)
    actual = (
        distributions.density(numbers(spark, values), ["x"])
        .orderBy("point_no")
        .collect()
    )
    expected = np.where(exact_density < 1e-12, 0, exact_density)
    assert [row.density for row in actual] == pytest.approx(expected, abs=0, rel=1e-9)


def test_density_is_empty_for_constant_column(spark):
    assert distributions.density(numbers(spark, [0.1] * 5), ["x"]).isEmpty()


def test_approximate_quartiles_are_within_rank_error(spark, folder):
    _, groups = run_sql(
        folder,
        f"""
        SELECT source, geounit, list(amount ORDER BY amount)
        FROM (
            SELECT 'tickets' AS source, geounit, net_value AS amount FROM tickets
            UNION ALL SELECT 'ledger', geounit, revenue FROM ({SCOPED_LEDGER})
        )
        WHERE geounit IS NOT NULL AND NOT isnan(amount) GROUP BY ALL
        """,
    )
    actual = {
        row[:2]: row
        for row in profiles.approx_amount_quartiles(spark, folder).collect()
    }
    assert len(actual) == len(groups)
    for source, geounit, amounts in groups:
        row, n = actual[source, geounit], len(amounts)
        assert (row.n, row.min_value, row.max_value) == (n, amounts[0], amounts[-1])
        for name, q in profiling.QUARTILES.items():
            ranks = [
                rank for rank, amount in enumerate(amounts, 1) if amount == row[name]
            ]
            assert min(abs(rank - q * n) for rank in ranks) <= 0.001 * n + 1


def test_distinct_estimates_are_exact_for_small_groups(spark, folder):
    _, expected = run_sql(
        folder,
        f"""
        SELECT geounit, period, count(*), count(DISTINCT well_name), count(DISTINCT activity_id)
        FROM (
            SELECT *, unnest([strftime(month, '%Y-%m'), {quarter_label("month")}, 'ALL']) AS period
            FROM (SELECT *, {FISCAL_MONTH} AS month FROM ({CLEAN_TICKETS}) WHERE end_ts IS NOT NULL)
        )
        GROUP BY ALL
        """,
    )
    assert_same_rows(profiles.approx_distinct_counts(spark, folder).collect(), expected)


def test_large_distinct_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(300_000).withColumn(
        "month", F.expr("make_date(2024, id % 2 + 1, 1)")
    )

    def estimate_counts(input_df):
        estimates_df = sketches.approx_distinct_by_period(
            input_df, {"ids": "id"}, [], "month"
        )
        return dict(estimates_df.select("period_label", "ids").collect())

    exact = {"2024-01": 150_000, "2024-02": 150_000, "2024Q1": 300_000, "ALL": 300_000}
    assert estimate_counts(df) == pytest.approx(exact, rel=0.03)
    assert estimate_counts(
        df.union(df.filter("id % 3 = 0")).repartition(5)
    ) == estimate_counts(df)


def test_frequent_keys_are_detected_within_error_bounds(spark, folder):
    actual = {
        row[:2]: row for row in profiles.approx_frequent_keys(spark, folder).collect()
    }
    for column in (
        "journal.activity_id",
        "tickets.activity_id",
        "tickets.billing_account",
        "tickets.rig_name",
        "ledger.ticket_number",
    ):
        table = column.split(".")[0]
        sql = f"SELECT {column}, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY 1"
        counts = dict(run_sql(folder, sql)[1])
        n = sum(counts.values())
        for value, count in counts.items():
            if row := actual.pop((column, value), None):
                assert row.n == n and count >= 0.005 * n
                assert abs(row.estimated_rows - count) <= 0.005 * n
            else:
                assert count <= 0.01 * n
    assert not actual


def test_frequent_values_are_detected_in_high_cardinality_column(spark):
    value = F.expr("if(id % 99 = 0, 'often', if(id % 250 = 1, 'seldom', string(id)))")
    (row,) = sketches.approx_frequent_values(
        spark.range(400_000), {"x": value}
    ).collect()
    assert row.column_value == "often"
    assert row.estimated_rows == pytest.approx(400_000 / 99, abs=0.0025 * 400_000)


def two_sided_p_value(r, n):
    """Return the two-sided p-value of r by integrating its null distribution over asin(r)."""

    def integrate_tail(lower_bound):
        angles = np.linspace(lower_bound, math.pi / 2, 200_001)
        return np.trapezoid(np.cos(angles) ** (n - 3), angles)

    return float(integrate_tail(math.asin(abs(r))) / integrate_tail(0))


def test_correlation_tests_match_numerical_integration(spark, folder):
    columns, rows = run_sql(folder, panel_sql.MONTHLY_PANEL)
    panel_rows = [dict(zip(dict(columns), row)) for row in rows]
    expected = []
    for geounit in {"ALL", *(row["geounit"] for row in panel_rows)}:
        group_rows = [row for row in panel_rows if geounit in ("ALL", row["geounit"])]
        for revenue_col in ("tickets_revenue", "ledger_revenue"):
            for effort_col in ("operating_cell_month", "cell_month"):
                x, y = (
                    [row[name] for row in group_rows]
                    for name in (revenue_col, effort_col)
                )
                r = p = None
                if len(set(x)) > 1 and len(set(y)) > 1:
                    r = float(np.corrcoef(x, y)[0, 1])
                    p = (
                        two_sided_p_value(r, len(group_rows))
                        if len(group_rows) > 2
                        else 1.0
                    )
                expected.append(
                    (geounit, revenue_col, effort_col, len(group_rows), r, p)
                )
    assert_same_rows(panel.panel_correlation_tests(spark, folder).collect(), expected)
