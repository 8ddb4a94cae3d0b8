"""Aggregations by geounit and month, and the reports built on them.

Rows with a missing geounit or date are excluded from all totals.
"""

from collections.abc import Sequence
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigtally.functions.calendar import fiscal_month
from rigtally.functions.money import money_total, round_even, total
from rigtally.functions.text import parse_year_month
from rigtally.operators.ordering import rank_summary, with_row_number

MAX_MATRIX_COLUMNS = 10_000


def ticket_revenue(tickets: DataFrame) -> DataFrame:
    """Aggregate ticket row counts and revenue by geounit and fiscal month. Supports streaming."""
    return (
        tickets.filter(F.col("geounit").isNotNull() & F.col("end_ts").isNotNull())
        .groupBy("geounit", fiscal_month("end_ts").alias("fiscal_month"))
        .agg(
            F.count("*").alias("ticket_rows"),
            money_total("net_value").alias("tickets_revenue"),
        )
    )


def ledger_revenue(ledger: DataFrame) -> DataFrame:
    """Aggregate ledger line counts and revenue by geounit and calendar month-end date."""
    return (
        ledger.filter(F.col("geounit").isNotNull() & F.col("month_date").isNotNull())
        .groupBy("geounit", F.last_day("month_date").alias("month_end"))
        .agg(
            F.count("*").alias("ledger_lines"),
            money_total("revenue").alias("ledger_revenue"),
        )
    )


def aggregate_supplied_capacity(capacity: DataFrame) -> DataFrame:
    """Sum supplied cell-months by geounit and month, excluding unparseable months."""
    return (
        capacity.withColumn("month_start", parse_year_month("year_month"))
        .filter(F.col("geounit").isNotNull() & F.col("month_start").isNotNull())
        .groupBy("geounit", "month_start")
        .agg(total("cell_month").alias("cell_month"))
    )


def summarize_unparseable_months(capacity: DataFrame) -> DataFrame:
    """Count capacity rows and sum cell-months for each non-null, unparseable ``year_month``."""
    return (
        capacity.filter(
            F.col("year_month").isNotNull() & parse_year_month("year_month").isNull()
        )
        .groupBy("year_month")
        .agg(
            F.count("*").alias("capacity_rows"), total("cell_month").alias("cell_month")
        )
    )


def compute_revenue_stats(monthly: DataFrame, measure: str) -> DataFrame:
    """Compute each geounit's mean, median, min and max monthly revenue, rounded to cents."""
    agg_fns = {"mean": F.avg, "median": F.median, "min": F.min, "max": F.max}
    # Aggregate in cents, where halves are exact, so that rounding does not depend on row order.
    cents = round_even(F.col(measure) * 100, 4)
    return monthly.groupBy("geounit").agg(
        F.count("*").alias("month_count"),
        *[
            (F.rint(fn(cents)) / 100).alias(f"{name}_revenue")
            for name, fn in agg_fns.items()
        ],
    )


def rank_revenue_totals(monthly: DataFrame, measure: str) -> DataFrame:
    """Rank geounits by total revenue across all months, in descending order."""
    totals = monthly.groupBy("geounit").agg(
        round_even(money_total(measure)).alias(measure)
    )
    return rank_summary(totals, [F.desc(measure), "geounit"])


def get_pivot_columns(monthly: DataFrame) -> list[str]:
    """Return the distinct geounits in code point order, or raise if there are too many to pivot."""
    rows = (
        monthly.select("geounit")
        .distinct()
        .orderBy("geounit")
        .take(MAX_MATRIX_COLUMNS + 1)
    )
    if len(rows) > MAX_MATRIX_COLUMNS:
        raise ValueError(
            f"A matrix cannot have more than {MAX_MATRIX_COLUMNS} geounits"
        )
    return [row.geounit for row in rows]


def build_wide_matrix(
    monthly: DataFrame, month_col: str, measure: str, geounits: Sequence[str]
) -> DataFrame:
    """Pivot to one row per month and one column per geounit. Cells without revenue are null.

    Column names are case-insensitive in Spark and spreadsheets, so colliding names get a numeric
    suffix: ``apg`` after ``APG`` becomes ``apg (2)``.
    """
    used_names = {month_col.lower()}
    pivot_cols = []
    for geounit in geounits:
        candidates = chain([geounit], (f"{geounit} ({suffix})" for suffix in count(2)))
        name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(name.lower())
        pivot_cols.append(F.try_element_at("by_geounit", F.lit(geounit)).alias(name))
    return _build_matrix_rows(monthly, month_col, measure).select(
        month_col, *pivot_cols
    )


def build_long_matrix(monthly: DataFrame, month_col: str, measure: str) -> DataFrame:
    """The same matrix with one row per cell, empty cells included, for any number of geounits."""
    months = monthly.agg(F.collect_set(F.col(month_col).cast("string"))).first()[0]
    exploded_months = F.explode(F.lit(months).cast("array<date>")).alias(month_col)
    return (
        with_row_number(monthly.select("geounit").distinct(), ["geounit"], "column_no")
        .select(exploded_months, "geounit", F.col("column_no").cast("int"))
        .join(
            monthly.select(month_col, "geounit", measure),
            [month_col, "geounit"],
            "left",
        )
    )


def _build_matrix_rows(monthly: DataFrame, month_col: str, measure: str) -> DataFrame:
    """Build a geounit-to-value map per month, with at most one entry per matrix column."""
    entries = F.collect_list(F.struct("geounit", measure))
    return monthly.groupBy(month_col).agg(
        F.map_from_entries(entries).alias("by_geounit")
    )
