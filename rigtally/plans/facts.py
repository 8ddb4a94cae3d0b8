"""Fact table queries: build steps and completeness audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigtally.jobs.operations import build_facts
from rigtally.jobs.reports import report_clean_tickets
from rigtally.operators import audits, facts
from rigtally.operators.cleaning import ticket_in_slice
from rigtally.operators.ordering import get_top_rows
from rigtally.operators.profiling import describe
from rigtally.plans.inputs import load_activities, load_facts
from rigtally.presets import SPOT_CHECK_GEOUNIT, SPOT_CHECK_MONTH, DateRange
from rigtally.schemas import ACTIVITIES, FACT_KEYS, FACT_MEASURES, JOURNAL, TICKETS
from rigtally.sources.datasets import Dataset
from rigtally.sources.scratch import new_scratch_dir, materialize
from rigtally.sources.tables import load


def ticket_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write wells, revenue, days and cell-months by fiscal month and ten dimensions to CSV."""
    output_dir = new_scratch_dir(spark, "facts")
    Dataset(spark, output_dir, ACTIVITIES).replace(load_activities(spark, input_dir))
    return build_facts(spark, input_dir, output_dir).table


def ticket_facts_by_end_time(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the facts at a finer grain, also grouping by the time of day each ticket ends."""
    tickets_df = load(spark, input_dir, TICKETS)
    facts_df = facts.ticket_facts(
        tickets_df, load_activities(spark, input_dir), keep_time=True
    )
    return facts_df.withColumnRenamed("fiscal_month", "adjusted_ts")


def clean_tickets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return tickets with missing strings filled with ``Unknown`` and missing amounts with 0."""
    return report_clean_tickets(spark, input_dir).table


def ticket_fiscal_calendar(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each ticket to the fiscal calendar, whose months close on the 25th."""
    return facts.with_fiscal_calendar(
        load(spark, input_dir, TICKETS).select("ticket_id", "end_ts")
    )


def allocate_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allocate each activity's operating days evenly across its ticket rows."""
    tickets_df = load(spark, input_dir, TICKETS).select(
        "ticket_id", "activity_id", "end_ts"
    )
    return facts.allocate_days(tickets_df, load_activities(spark, input_dir)).select(
        "ticket_id",
        "activity_id",
        "fiscal_month",
        "ticket_rows",
        "activity_days",
        "operating_days",
        "operating_cell_month",
    )


def ticket_facts_describe(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact summary statistics for the four fact measures."""
    return describe(load_facts(spark, input_dir), FACT_MEASURES)


def ticket_facts_preview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first five fact rows in key order."""
    return get_top_rows(load_facts(spark, input_dir), FACT_KEYS, 5, "row_no")


def conservation_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare ticket revenue before and after aggregation into facts."""
    tickets_df = load(spark, input_dir, TICKETS)
    return audits.audit_revenue_conservation(
        tickets_df, facts.build_revenue_facts(tickets_df)
    )


def zero_revenue_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the zero-revenue fact rows with their operating days and total count."""
    zero_revenue_df = materialize(
        audits.find_zero_revenue_facts(load_facts(spark, input_dir))
    )
    zero_revenue_count = F.lit(zero_revenue_df.count()).cast("bigint")
    return zero_revenue_df.drop("tickets_revenue").withColumn(
        "zero_groups", zero_revenue_count
    )


def period_total(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return APG revenue for fiscal November 2022 as a spot check."""
    geounit = SPOT_CHECK_GEOUNIT
    month = SPOT_CHECK_MONTH
    in_period = ticket_in_slice([geounit], DateRange(month, month))
    period_facts_df = facts.build_revenue_facts(
        load(spark, input_dir, TICKETS).filter(in_period)
    )
    return audits.period_total(
        period_facts_df.agg(*audits.period_controls(geounit, month)), geounit, month
    )


def day_allocation_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each geounit's operating days allocated to facts, on undated tickets, or unbilled."""
    return audits.audit_day_allocation(
        load(spark, input_dir, TICKETS), load_activities(spark, input_dir)
    )


def unbilled_activities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the journal activities that have no matching ticket."""
    tickets_df = load(spark, input_dir, TICKETS)
    return audits.find_unbilled_activities(
        tickets_df, load_activities(spark, input_dir)
    )


def journal_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report billed work with no matching journal entry, by geounit and fiscal month."""
    return audits.journal_coverage(
        load(spark, input_dir, TICKETS), load(spark, input_dir, JOURNAL)
    )
