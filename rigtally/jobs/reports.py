"""Reporting jobs. Each produces one table and has no downstream jobs."""

import logging
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rigtally.jobs.results import JobResult, finalize_job
from rigtally.operators import detail, durations, monthly
from rigtally.operators.cleaning import (
    clean_tickets,
    in_ledger_scope,
    filter_ledger_scope,
)
from rigtally.operators.intervals import operating_days
from rigtally.operators.profiling import profile, summarize
from rigtally.schemas import JOURNAL, LEDGER, TICKETS
from rigtally.sources.csv_files import DEFAULT_CSV_DIALECT, CsvDialect
from rigtally.sources.datasets import CSV, publish
from rigtally.sources.scratch import materialize
from rigtally.sources.tables import load, read_inferred

logger = logging.getLogger(__name__)

REVENUE_MATRIX = "ledger_revenue_matrix"


def report_clean_tickets(spark: SparkSession, input_dir: str) -> JobResult:
    """Fill missing text and amounts in the tickets, and report the remaining null counts."""
    cleaned = clean_tickets(load(spark, input_dir, TICKETS, needed=()))
    null_counts = profile(cleaned).select("column_name", "null_count")
    return finalize_job("clean tickets", cleaned, nulls_after_cleaning=null_counts)


def report_ticket_revenue(spark: SparkSession, input_dir: str) -> JobResult:
    """Report ticket revenue by geounit and fiscal month."""
    tickets = load(spark, input_dir, TICKETS)
    revenue = materialize(monthly.ticket_revenue(tickets).drop("ticket_rows"))
    return finalize_job("ticket revenue", revenue, summary=partial(summarize, revenue))


def report_ledger_revenue(spark: SparkSession, input_dir: str) -> JobResult:
    """Report booked service revenue by geounit and calendar month."""
    ledger = load(spark, input_dir, LEDGER)
    revenue = materialize(
        monthly.ledger_revenue(filter_ledger_scope(ledger)).drop("ledger_lines")
    )
    scope_counts = ledger.agg(
        F.count("*").alias("ledger_lines"),
        F.count_if(in_ledger_scope()).alias("lines_in_scope"),
    )
    return finalize_job(
        "ledger revenue",
        revenue,
        scope=scope_counts,
        summary=partial(summarize, revenue),
    )


def build_revenue_matrix(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    csv: CsvDialect = DEFAULT_CSV_DIALECT,
) -> JobResult:
    """Write booked revenue to CSV pivoted by geounit, and return it in long format.

    If there are too many geounits to pivot, log a warning and write the long format instead.
    """
    ledger = filter_ledger_scope(load(spark, input_dir, LEDGER, csv=csv))
    revenue = materialize(monthly.ledger_revenue(ledger))
    output_matrix = long_matrix = monthly.build_long_matrix(
        revenue, "month_end", "ledger_revenue"
    )
    try:
        geounits = monthly.get_pivot_columns(revenue)
    except ValueError as exc:
        logger.warning("%s; storing one row per cell", exc)
    else:
        output_matrix = monthly.build_wide_matrix(
            revenue, "month_end", "ledger_revenue", geounits
        )
    publish(output_matrix.orderBy("month_end"), output_dir, REVENUE_MATRIX, CSV)
    return JobResult(long_matrix)


def report_activity_detail(spark: SparkSession, input_dir: str) -> JobResult:
    """Report revenue and wells by activity, and how many rows belong to split activities."""
    activity_detail = materialize(
        detail.build_activity_detail(load(spark, input_dir, TICKETS))
    )
    split_summary = detail.summarize_split_activities(activity_detail)
    return finalize_job(
        "activity detail",
        activity_detail,
        split=split_summary,
        summary=partial(summarize, activity_detail),
    )


def report_durations(spark: SparkSession, input_dir: str) -> JobResult:
    """Report how counted operating days compare with elapsed time."""
    activities = materialize(operating_days(load(spark, input_dir, JOURNAL)))
    duration_summary = durations.summarize_durations(activities)
    return finalize_job("durations", duration_summary, summary=summarize(activities))


def profile_file(
    spark: SparkSession, location: str, csv: CsvDialect = DEFAULT_CSV_DIALECT
) -> JobResult:
    """Profile any CSV or Parquet table: its columns, types, missing values and statistics."""
    return JobResult(summarize(read_inferred(spark, location, csv)))
