"""Monthly panel of revenue and crew effort, and correlations between its measures."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigtally.functions.calendar import month_start, quarter_label
from rigtally.functions.money import money_total, round_even, total
from rigtally.functions.stats import pearson, pearson_p_value
from rigtally.functions.text import parse_year_month
from rigtally.operators.cleaning import in_slice
from rigtally.operators.ordering import rank_summary
from rigtally.presets import FOCUS_GEOUNITS, PANEL_MONTHS, DateRange

ALL_GEOUNITS = "ALL"
REVENUE_COLUMNS = ("tickets_revenue", "ledger_revenue")

# Each revenue measure paired with each cell-month measure.
CORRELATION_PAIRS = {
    "tickets_vs_operating": ("tickets_revenue", "operating_cell_month"),
    "ledger_vs_operating": ("ledger_revenue", "operating_cell_month"),
    "tickets_vs_capacity": ("tickets_revenue", "cell_month"),
    "ledger_vs_capacity": ("ledger_revenue", "cell_month"),
}


def monthly_panel(
    facts: DataFrame,
    ledger: DataFrame,
    capacity: DataFrame,
    geounits: Sequence[str] | None = FOCUS_GEOUNITS,
    months: DateRange = PANEL_MONTHS,
) -> DataFrame:
    """Aggregate facts, scoped ledger and capacity by geounit and month. Missing measures are 0."""
    sources = [
        facts.select(
            "geounit",
            F.col("fiscal_month").alias("day"),
            "tickets_revenue",
            "operating_cell_month",
        ),
        ledger.select(
            "geounit",
            F.col("month_date").alias("day"),
            F.col("revenue").alias("ledger_revenue"),
        ),
        capacity.select(
            "geounit", parse_year_month("year_month").alias("day"), "cell_month"
        ),
    ]
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
    return (
        unioned.filter(in_slice(geounits, "day", months.whole_months))
        .withColumn("month_start", month_start("day"))
        .groupBy("geounit", "month_start")
        .agg(quarter_label("month_start").alias("quarter_label"), *_panel_sum_exprs())
    )


def quarterly_panel(panel: DataFrame) -> DataFrame:
    """Aggregate the monthly panel by geounit and quarter."""
    return panel.groupBy("geounit", "quarter_label").agg(
        F.count("*").alias("month_count"), *_panel_sum_exprs()
    )


def aggregate_by_geounit(panel: DataFrame) -> DataFrame:
    """Sum the panel by geounit, adding the ledger-to-ticket revenue difference and correlation."""
    tickets_total, ledger_total = (
        round_even(money_total(name)) for name in REVENUE_COLUMNS
    )
    return panel.groupBy("geounit").agg(
        F.count("*").alias("month_count"),
        tickets_total.alias("tickets_revenue"),
        ledger_total.alias("ledger_revenue"),
        round_even(ledger_total - tickets_total).alias("difference"),
        total("operating_cell_month").alias("operating_cell_month"),
        total("cell_month").alias("cell_month"),
        pearson(*REVENUE_COLUMNS).alias("revenue_r"),
    )


def compute_geounit_correlations(
    panel: DataFrame, pairs: Mapping[str, tuple[str, str]] = CORRELATION_PAIRS
) -> DataFrame:
    """Compute Pearson's r for each named pair per geounit, ranked by the first pair."""
    correlations = panel.groupBy("geounit").agg(
        *[pearson(x, y).alias(name) for name, (x, y) in pairs.items()]
    )
    return rank_summary(correlations, [F.desc_nulls_last(next(iter(pairs))), "geounit"])


def compute_pooled_correlations(
    monthly: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute ``n`` and ``r`` for each pair of measures ``x`` and ``y``, per geounit and overall.

    The ``overall`` rows, with geounit ``ALL``, are returned even if ``monthly`` is empty. The input
    is scanned twice, so materialize it if it is expensive to compute.
    """
    results = F.array(
        *[
            F.struct(
                F.lit(x).alias("x"),
                F.lit(y).alias("y"),
                F.regr_count(x, y).alias("n"),
                pearson(x, y).alias("r"),
            )
            for x, y in pairs
        ]
    ).alias("results")
    per_geounit = monthly.groupBy("geounit").agg(
        F.lit("geounit").alias("grain"), results
    )
    pooled = monthly.agg(
        F.lit(ALL_GEOUNITS).alias("geounit"), F.lit("overall").alias("grain"), results
    )
    return per_geounit.unionByName(pooled).select(
        "grain", "geounit", F.inline("results")
    )


def compute_correlation_significance(panel: DataFrame) -> DataFrame:
    """Compute the panel's correlations and two-sided p-values, per geounit and overall."""
    return compute_pooled_correlations(panel, list(CORRELATION_PAIRS.values())).select(
        "geounit",
        F.col("x").alias("revenue_measure"),
        F.col("y").alias("cell_measure"),
        "n",
        "r",
        pearson_p_value("r", "n").alias("p_value"),
    )


def _panel_sum_exprs() -> list[Column]:
    return [
        money_total("tickets_revenue").alias("tickets_revenue"),
        total("operating_cell_month").alias("operating_cell_month"),
        money_total("ledger_revenue").alias("ledger_revenue"),
        total("cell_month").alias("cell_month"),
    ]
