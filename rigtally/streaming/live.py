"""Streaming jobs. Each starts a query that resumes from a checkpoint in its output directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rigtally.jobs.incremental import merge_journal, merge_tickets
from rigtally.operators import monthly, reconcile
from rigtally.operators.cleaning import filter_ledger_scope
from rigtally.schemas import (
    ACTIVITIES,
    FACTS,
    JOURNAL,
    LEDGER,
    RECONCILIATION,
    TICKETS,
    Field,
    Table,
    fields_of_type,
)
from rigtally.sources.datasets import Dataset
from rigtally.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    start_foreach_batch_query,
    start_upsert_query,
    state_on_disk,
)

TICKET_REVENUE = Table(
    "ticket_monthly_revenue",
    (
        Field("geounit"),
        Field("fiscal_month", "date"),
        Field("ticket_rows", "bigint"),
        Field("tickets_revenue", "double"),
    ),
    key=("geounit", "fiscal_month"),
)
OPEN_ITEMS = Table(
    "open_items",
    fields_of_type("string", "side", "base_ticket", "ticket_id"),
    key=("base_ticket",),
)


def stream_ticket_revenue(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Aggregate ticket revenue by geounit and fiscal month, with one state row per group."""
    revenue = monthly.ticket_revenue(read_stream(spark, input_dir, TICKETS, pace))
    return start_upsert_query(revenue, Dataset(spark, output_dir, TICKET_REVENUE), pace)


def stream_reconciliation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Update the monthly reconciliation from the ticket and ledger streams."""
    reconciled = reconcile.reconcile_by_month(
        *_read_source_streams(spark, input_dir, pace)
    )
    return start_upsert_query(
        reconciled, Dataset(spark, output_dir, RECONCILIATION), pace
    )


def stream_open_items(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain a table of base tickets that have appeared in only one source so far.

    Matched items are deleted from the table but kept in state, so duplicates cannot reopen them.
    """
    status = reconcile.compute_match_status(
        *_read_source_streams(spark, input_dir, pace)
    )
    open_items = Dataset(spark, output_dir, OPEN_ITEMS)
    with state_on_disk(spark):
        return start_upsert_query(
            status, open_items, pace, delete_if=F.col("side").isNull()
        )


def stream_activities(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Update operating days from the journal stream. Rows may arrive out of order."""
    return start_foreach_batch_query(
        read_stream(spark, input_dir, JOURNAL, pace),
        Dataset(spark, output_dir, ACTIVITIES),
        lambda journal, label: merge_journal(journal, output_dir, label),
        pace,
    )


def stream_facts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Update the fact table from the ticket stream, treating stored activities as static."""
    return start_foreach_batch_query(
        read_stream(spark, input_dir, TICKETS, pace),
        Dataset(spark, output_dir, FACTS),
        lambda tickets, label: merge_tickets(tickets, output_dir, label),
        pace,
    )


def _read_source_streams(
    spark: SparkSession, input_dir: str, pace: TriggerConfig
) -> tuple[DataFrame, DataFrame]:
    ledger = filter_ledger_scope(read_stream(spark, input_dir, LEDGER, pace))
    return read_stream(spark, input_dir, TICKETS, pace), ledger
