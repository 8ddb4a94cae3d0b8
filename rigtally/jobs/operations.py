"""The core jobs: journal to activities, tickets to facts, and facts to the monthly panel."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from rigtally.jobs.results import JobResult, finalize_job
from rigtally.operators import audits
from rigtally.operators.cleaning import clean_tickets, filter_ledger_scope
from rigtally.operators.facts import ticket_facts
from rigtally.operators.intervals import operating_days
from rigtally.operators.monthly import summarize_unparseable_months
from rigtally.operators.panel import monthly_panel
from rigtally.operators.profiling import profile_columns, summarize
from rigtally.presets import (
    FOCUS_GEOUNITS,
    PANEL_MONTHS,
    SPOT_CHECK_GEOUNIT,
    SPOT_CHECK_MONTH,
    DateRange,
)
from rigtally.schemas import (
    ACTIVITIES,
    CAPACITY,
    FACT_MEASURES,
    FACTS,
    JOURNAL,
    LEDGER,
    TICKETS,
    Field,
    Table,
    fields_of_type,
)
from rigtally.session import run_together
from rigtally.sources.csv_files import DEFAULT_CSV_DIALECT, CsvDialect
from rigtally.sources.datasets import CSV, Dataset
from rigtally.sources.literals import create_single_row_df
from rigtally.sources.tables import load

logger = logging.getLogger(__name__)

SAMPLE_ROWS = 5

PANEL = Table(
    "monthly_panel",
    (
        Field("geounit"),
        Field("month_start", "date"),
        Field("quarter_label"),
        *fields_of_type(
            "double",
            "tickets_revenue",
            "operating_cell_month",
            "ledger_revenue",
            "cell_month",
        ),
    ),
)


def build_activities(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    file_format: str = CSV,
    label: str = "run",
    *,
    csv: CsvDialect = DEFAULT_CSV_DIALECT,
) -> JobResult:
    """Compute and write the operating days of every activity in the journal."""
    activities = operating_days(load(spark, input_dir, JOURNAL, csv=csv))
    return store_activities(activities, output_dir, file_format, label)


def store_activities(
    activities: DataFrame,
    output_dir: str,
    file_format: str = CSV,
    label: str = "run",
    table: Table = ACTIVITIES,
) -> JobResult:
    """Overwrite the activity table and report its row count, statistics and sample rows."""
    dataset = Dataset(activities.sparkSession, output_dir, table)
    dataset.replace(activities, label, file_format)
    stored_activities = dataset.read()
    sample_rows = stored_activities.limit(SAMPLE_ROWS)
    return finalize_job(
        "activities",
        stored_activities,
        summary=partial(summarize, stored_activities),
        first_rows=sample_rows,
    )


def build_facts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    file_format: str = CSV,
    label: str = "run",
    *,
    spot_geounit: str = SPOT_CHECK_GEOUNIT,
    spot_month: date = SPOT_CHECK_MONTH,
    csv: CsvDialect = DEFAULT_CSV_DIALECT,
) -> JobResult:
    """Build and write the monthly fact table from the tickets and the stored activities."""
    tickets = load(spark, input_dir, TICKETS, csv=csv)
    return store_facts(
        tickets, output_dir, file_format, label, (spot_geounit, spot_month)
    )


def store_facts(
    tickets: DataFrame,
    output_dir: str,
    file_format: str = CSV,
    label: str = "run",
    spot_check: tuple[str, date] = (SPOT_CHECK_GEOUNIT, SPOT_CHECK_MONTH),
) -> JobResult:
    """Overwrite the fact table with facts built from ``tickets``, and audit the output.

    Fact totals are collected as observed metrics during the write. Beyond that, the reports cost
    one column-pruned scan of the tickets and one of the stored measures.
    """
    spark = tickets.sparkSession
    cleaned = clean_tickets(tickets)
    observation = Observation()
    facts = ticket_facts(
        cleaned, Dataset(spark, output_dir, ACTIVITIES).read()
    ).observe(
        observation,
        *audits.fact_controls(),
        *audits.period_controls(*spot_check),
        F.count_if(audits.has_zero_revenue()).alias("zero_groups"),
    )
    dataset = Dataset(spark, output_dir, FACTS)
    ticket_metrics = cleaned.agg(
        *audits.ticket_controls(), profile_columns(cleaned).alias("profiles")
    )
    write_facts = partial(dataset.replace, facts, label, file_format)
    results = run_together(
        spark, {"tickets": ticket_metrics.first, "facts": write_facts}
    )
    metrics = results["tickets"].asDict() | observation.get
    null_counts = [
        Row(column_name=p.column_name, nulls=p.null_count)
        for p in metrics.pop("profiles")
    ]
    control_totals = create_single_row_df(spark, metrics)
    stored_facts = dataset.read()
    if zero_revenue_count := metrics["zero_groups"]:
        logger.warning(
            "%d facts have zero revenue; zero_revenue_audit lists them",
            zero_revenue_count,
        )
    return finalize_job(
        "facts",
        stored_facts,
        nulls_after_cleaning=null_counts,
        revenue=audits.compare_control_totals(control_totals),
        zero_revenue=[Row(zero_groups=zero_revenue_count)],
        zero_revenue_sample=audits.find_zero_revenue_facts(stored_facts).limit(
            min(zero_revenue_count, SAMPLE_ROWS)
        ),
        summary=partial(summarize, stored_facts.select(*FACT_MEASURES)),
        first_rows=stored_facts.limit(SAMPLE_ROWS),
        spot_check=audits.period_total(control_totals, *spot_check),
    )


def build_panel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    file_format: str = CSV,
    label: str = "run",
    *,
    geounits: Sequence[str] | None = FOCUS_GEOUNITS,
    months: DateRange = PANEL_MONTHS,
    csv: CsvDialect = DEFAULT_CSV_DIALECT,
) -> JobResult:
    """Build and write the monthly panel from the stored facts, the ledger and the capacity input."""
    facts = Dataset(spark, output_dir, FACTS).read(
        where=months.contains("fiscal_month")
    )
    ledger = filter_ledger_scope(load(spark, input_dir, LEDGER, csv=csv))
    capacity = load(spark, input_dir, CAPACITY, csv=csv)
    dataset = Dataset(spark, output_dir, PANEL)
    dataset.replace(
        monthly_panel(facts, ledger, capacity, geounits, months), label, file_format
    )
    unparseable_summary = summarize_unparseable_months(capacity).agg(
        F.coalesce(F.sum("capacity_rows"), F.lit(0)).alias("capacity_rows"),
        F.min("year_month").alias("example"),
    )
    return finalize_job("panel", dataset.read(), unreadable_months=unparseable_summary)
