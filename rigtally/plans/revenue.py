"""Queries for monthly revenue and capacity by source."""

from pyspark.sql import DataFrame, SparkSession

from rigtally.jobs.reports import (
    build_revenue_matrix,
    report_ledger_revenue,
    report_ticket_revenue,
)
from rigtally.operators import monthly
from rigtally.operators.profiling import describe
from rigtally.plans.inputs import load_scoped_ledger
from rigtally.schemas import CAPACITY, TICKETS
from rigtally.sources.scratch import new_scratch_dir
from rigtally.sources.tables import load


def ticket_monthly_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate ticket revenue by geounit and fiscal month."""
    return report_ticket_revenue(spark, input_dir).table


def geounit_revenue_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean, median, min and max of each geounit's monthly ticket revenue."""
    revenue = monthly.ticket_revenue(load(spark, input_dir, TICKETS))
    return monthly.compute_revenue_stats(revenue, "tickets_revenue")


def ledger_monthly_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate ledger service revenue by geounit and calendar month."""
    return report_ledger_revenue(spark, input_dir).table


def ledger_ranked_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank geounits by total ledger service revenue."""
    revenue = monthly.ledger_revenue(load_scoped_ledger(spark, input_dir))
    return monthly.rank_revenue_totals(revenue, "ledger_revenue")


def ledger_revenue_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store booked revenue as a wide month by geounit CSV, and return one row per cell."""
    return build_revenue_matrix(
        spark, input_dir, new_scratch_dir(spark, "matrix")
    ).table


def monthly_revenue_describe(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact summary statistics of geounit-month revenue totals for each source."""
    ticket_revenue = monthly.ticket_revenue(load(spark, input_dir, TICKETS))
    ledger_revenue = monthly.ledger_revenue(load_scoped_ledger(spark, input_dir))
    combined_revenue = ticket_revenue.unionByName(
        ledger_revenue, allowMissingColumns=True
    )
    return describe(combined_revenue, ["tickets_revenue", "ledger_revenue"])


def capacity_monthly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate supplied cell-months by geounit and month."""
    return monthly.aggregate_supplied_capacity(load(spark, input_dir, CAPACITY))


def unreadable_capacity_months(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report unparseable month strings and the capacity excluded from all totals as a result."""
    return monthly.summarize_unparseable_months(load(spark, input_dir, CAPACITY))
