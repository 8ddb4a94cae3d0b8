"""Queries that reconcile ticket revenue with ledger revenue."""

from pyspark.sql import DataFrame, SparkSession

from rigtally.jobs.reconciliation import export_unmatched, load_sources
from rigtally.operators import reconcile
from rigtally.operators.panel import REVENUE_COLUMNS, compute_pooled_correlations
from rigtally.operators.profiling import describe_small_groups
from rigtally.sources.scratch import new_scratch_dir


def reconcile_monthly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare ticket and ledger service revenue by geounit and month, from October 2022."""
    return reconcile.reconcile_by_month(*load_sources(spark, input_dir))


def source_variance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank geounits by the difference between ledger revenue and ticket revenue."""
    return reconcile.rank_source_variance(reconcile_monthly(spark, input_dir))


def source_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the correlation of monthly ticket and ledger revenue, by geounit and overall."""
    return compute_pooled_correlations(
        reconcile_monthly(spark, input_dir), [REVENUE_COLUMNS]
    ).drop("x", "y")


def reconciliation_describe(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute summary statistics of each geounit's monthly revenue in both sources."""
    return describe_small_groups(
        reconcile_monthly(spark, input_dir), REVENUE_COLUMNS, ["geounit"]
    )


def unmatched_ticket_export(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export each source's unmatched ticket IDs to a separate CSV and return both lists."""
    return export_unmatched(spark, input_dir, new_scratch_dir(spark, "unmatched")).table


def ticket_amount_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each base ticket's row count and revenue in both sources, with its match status."""
    return reconcile.reconcile_by_ticket(*load_sources(spark, input_dir))


def variance_breakdown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Attribute each geounit-month's variance to null keys, unmatched tickets, price and timing."""
    return reconcile.variance_breakdown(*load_sources(spark, input_dir))


def posting_lag(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the lag in months between a ticket's fiscal month and its first ledger posting."""
    return reconcile.posting_lag(*load_sources(spark, input_dir))
