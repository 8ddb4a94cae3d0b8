"""Job that compares all four sources for the selected geounits and months."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rigtally.functions.money import format_dollars, percent, format_percent, round_even
from rigtally.jobs.reconciliation import load_sources
from rigtally.jobs.results import JobResult, finalize_job
from rigtally.operators import panel, reconcile
from rigtally.operators.facts import build_filtered_facts
from rigtally.operators.intervals import operating_days
from rigtally.operators.profiling import describe_small_groups
from rigtally.presets import ALL_MONTHS, DateRange
from rigtally.schemas import CAPACITY, JOURNAL
from rigtally.session import run_together
from rigtally.sources.csv_files import DEFAULT_CSV_DIALECT, CsvDialect
from rigtally.sources.scratch import materialize
from rigtally.sources.tables import load


def review_geounits(
    spark: SparkSession,
    input_dir: str,
    geounits: Sequence[str] | None = None,
    months: DateRange = ALL_MONTHS,
    csv: CsvDialect = DEFAULT_CSV_DIALECT,
) -> JobResult:
    """Compare revenue, bookings, activity, capacity and unmatched tickets for each geounit.

    All geounits and months are included by default. Day allocation and ticket matching use the
    unfiltered data, so a geounit's metrics do not depend on what else is selected.
    """
    tickets, ledger = load_sources(spark, input_dir, csv)
    activities = operating_days(load(spark, input_dir, JOURNAL, csv=csv))
    facts = build_filtered_facts(tickets, activities, geounits, months)
    capacity = load(spark, input_dir, CAPACITY, csv=csv)
    rounded_revenue = {name: round_even(name) for name in panel.REVENUE_COLUMNS}
    monthly, unmatched = run_together(
        spark,
        {
            "monthly": lambda: materialize(
                panel.monthly_panel(
                    facts, ledger, capacity, geounits, months
                ).withColumns(rounded_revenue)
            ),
            "unmatched": lambda: materialize(
                reconcile.find_unmatched_by_geounit(tickets, ledger, geounits, months)
            ),
        },
    ).values()

    unmatched_counts = unmatched.groupBy("geounit").agg(
        *reconcile.unmatched_count_exprs()
    )
    totals = panel.aggregate_by_geounit(monthly)
    unmatched_ids = unmatched.groupBy("side", "base_ticket").agg(
        F.min("ticket_id").alias("ticket_id")
    )
    revenue_gaps = totals.select(
        "geounit",
        format_dollars("difference").alias("ledger_minus_tickets"),
        format_percent(percent("difference", "tickets_revenue")).alias(
            "of_ticket_revenue"
        ),
    )
    return finalize_job(
        "review",
        totals.join(unmatched_counts, "geounit", "left").fillna(
            0, list(reconcile.SIDES)
        ),
        gaps=revenue_gaps.orderBy("geounit"),
        monthly=monthly.orderBy("geounit", "month_start"),
        quarterly=panel.quarterly_panel(monthly).orderBy("geounit", "quarter_label"),
        revenue_summary=describe_small_groups(
            monthly, panel.REVENUE_COLUMNS, ["geounit"]
        ),
        correlations=panel.compute_correlation_significance(monthly),
        unmatched=unmatched_ids.agg(*reconcile.unmatched_count_exprs()),
        first_unmatched=reconcile.get_first_unmatched_per_side(unmatched_ids),
    )
