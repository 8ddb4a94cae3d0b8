"""Build the monthly fact table from tickets and activities.

An activity's operating days are allocated equally across all its ticket rows, including undated
ones. Filtering tickets first would inflate the remaining allocations, so use
``build_filtered_facts`` to build a subset of the facts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigtally.functions import calendar
from rigtally.functions.money import money_total, total
from rigtally.operators.cleaning import fill_missing_text, ticket_in_slice
from rigtally.operators.joins import salted_join
from rigtally.presets import DateRange
from rigtally.schemas import FACT_DIMENSIONS, FACT_KEYS


def with_fiscal_calendar(tickets: DataFrame) -> DataFrame:
    """Add fiscal calendar columns derived from each ticket's end timestamp."""
    return tickets.withColumn(
        "fiscal_month", calendar.fiscal_month("end_ts")
    ).withColumns(
        {
            "moved": calendar.after_close("end_ts"),
            "adjusted_ts": calendar.fiscal_timestamp("end_ts"),
            "fiscal_year": F.year("fiscal_month"),
            "month_label": calendar.month_label("fiscal_month"),
            "quarter_label": calendar.quarter_label("fiscal_month"),
            "days_in_month": calendar.days_in_month("fiscal_month"),
        }
    )


def prepare_ticket_lines(tickets: DataFrame, keep_time: bool = False) -> DataFrame:
    """Select the ticket columns needed for the fact table and fill missing text.

    With ``keep_time``, ``fiscal_month`` retains the ticket's time of day, so tickets ending at
    different times are grouped into different fact rows.
    """
    period_fn = calendar.fiscal_timestamp if keep_time else calendar.fiscal_month
    return fill_missing_text(
        tickets.select(
            period_fn("end_ts").alias("fiscal_month"),
            *FACT_DIMENSIONS,
            "activity_id",
            "well_name",
            "net_value",
        )
    )


def count_tickets_per_activity(tickets: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``ticket_rows`` and any ``extra_aggs`` per activity. Null IDs become ``Unknown``."""
    return (
        fill_missing_text(tickets, ["activity_id"])
        .groupBy("activity_id")
        .agg(F.count("*").alias("ticket_rows"), *extra_aggs)
    )


def with_allocated_days(
    lines: DataFrame, activities: DataFrame, ticket_counts: DataFrame | None = None
) -> DataFrame:
    """Add ``ticket_rows``, ``activity_days`` and each row's allocated ``operating_days``.

    The days are null for activities missing from the journal. If ``lines`` is a subset of the
    tickets, pass ``count_tickets_per_activity`` of the full set as ``ticket_counts``.
    """
    if ticket_counts is None:
        ticket_counts = count_tickets_per_activity(lines)
    activity_days = activities.select(
        "activity_id", F.col("operating_days").alias("activity_days")
    )
    activity_totals = ticket_counts.join(activity_days, "activity_id", "left")
    return salted_join(
        lines, activity_totals, ["activity_id"], key_rows=ticket_counts
    ).withColumn("operating_days", F.col("activity_days") / F.col("ticket_rows"))


def allocate_days(tickets: DataFrame, activities: DataFrame) -> DataFrame:
    """Return every ticket row with its fiscal month, allocated days and cell-months."""
    lines = fill_missing_text(tickets, ["ticket_id", "activity_id"]).withColumn(
        "fiscal_month", calendar.fiscal_month("end_ts")
    )
    return _with_cell_months(with_allocated_days(lines, activities))


def aggregate_facts(allocated_df: DataFrame) -> DataFrame:
    """Aggregate ticket lines with allocated operating days into fact rows."""
    return _with_cell_months(
        _group(allocated_df, total("operating_days").alias("operating_days"))
    )


def ticket_facts(
    tickets: DataFrame, activities: DataFrame, keep_time: bool = False
) -> DataFrame:
    """Aggregate wells, revenue, operating days and cell-months by fiscal month and dimensions."""
    return aggregate_facts(
        with_allocated_days(prepare_ticket_lines(tickets, keep_time), activities)
    )


def build_filtered_facts(
    tickets: DataFrame,
    activities: DataFrame,
    geounits: Sequence[str] | None,
    months: DateRange,
) -> DataFrame:
    """Build facts for the given geounits and months. Other tickets supply only ``activity_id``."""
    lines = prepare_ticket_lines(tickets.filter(ticket_in_slice(geounits, months)))
    return aggregate_facts(
        with_allocated_days(lines, activities, count_tickets_per_activity(tickets))
    )


def build_revenue_facts(tickets: DataFrame) -> DataFrame:
    """Build facts with only well counts and revenue, which do not require the journal."""
    return _group(prepare_ticket_lines(tickets))


def _group(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    return (
        lines.filter(F.col("fiscal_month").isNotNull())
        .groupBy(*FACT_KEYS)
        .agg(
            F.count_distinct("well_name").alias("well_count"),
            money_total("net_value").alias("tickets_revenue"),
            *extra_aggs,
        )
    )


def _with_cell_months(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "operating_cell_month", calendar.cell_months("operating_days", "fiscal_month")
    )
