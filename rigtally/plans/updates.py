"""Queries that refresh stored tables: full refresh, incremental merge and streaming."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigtally.jobs import incremental, ledger_merge, refresh
from rigtally.plans.inputs import load_activities
from rigtally.presets import YEAR_END_CLOSE
from rigtally.schemas import ACTIVITIES, FACTS, JOURNAL, RECONCILIATION, TICKETS, Table
from rigtally.sources.datasets import Dataset
from rigtally.sources.scratch import new_scratch_dir
from rigtally.sources.tables import load
from rigtally.streaming import live

_BY_CLOSE = "by-close"
_AFTER_CLOSE = "after-close"


def full_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rebuild all stored datasets and return a row count and control total for each."""
    return refresh.full_refresh(
        spark, input_dir, new_scratch_dir(spark, "refresh")
    ).table


def activities_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load activities as of the year-end close, then upsert late data and flag the changes."""
    output_dir = new_scratch_dir(spark, "activities")
    journal_df = load(spark, input_dir, JOURNAL)
    for label, delivery_filter in _build_delivery_filters().items():
        incremental.merge_journal(journal_df.filter(delivery_filter), output_dir, label)
    return incremental.get_activity_changes(
        Dataset(spark, output_dir, ACTIVITIES), _BY_CLOSE
    )


def ticket_facts_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load facts as of the year-end close, merge late data and return current and prior values."""
    output_dir = new_scratch_dir(spark, "facts")
    tickets_df = load(spark, input_dir, TICKETS)
    journal_df = load(spark, input_dir, JOURNAL)
    for label, delivery_filter in _build_delivery_filters().items():
        batch_dfs = tickets_df.filter(delivery_filter), journal_df.filter(
            delivery_filter
        )
        incremental.merge_arrivals(*batch_dfs, output_dir, label)
    previous_columns = {
        "previous_revenue": "tickets_revenue",
        "previous_days": "operating_days",
    }
    return incremental.with_previous_values(
        Dataset(spark, output_dir, FACTS), _BY_CLOSE, previous_columns
    )


def ledger_export_merge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load monthly ledger totals, merge the delivered files and return current and prior totals."""
    output_dir = new_scratch_dir(spark, "ledger")
    ledger_merge.merge_ledger_files(spark, input_dir, output_dir)
    totals = Dataset(spark, output_dir, ledger_merge.LEDGER_TOTALS)
    previous_columns = {"previous_revenue": "ledger_revenue"}
    return incremental.with_previous_values(
        totals, ledger_merge.INITIAL_LOAD_LABEL, previous_columns
    ).select(
        "geounit", "month_end", "ledger_revenue", "previous_revenue", "added_lines"
    )


def stream_ticket_monthly_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream tickets into a table of revenue by geounit and fiscal month."""
    output_dir = new_scratch_dir(spark, "stream")
    live.stream_ticket_revenue(spark, input_dir, output_dir).awaitTermination()
    return _read_stream_output(spark, output_dir, live.TICKET_REVENUE)


def stream_reconcile_monthly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream tickets and ledger entries into the monthly reconciliation table."""
    output_dir = new_scratch_dir(spark, "stream")
    live.stream_reconciliation(spark, input_dir, output_dir).awaitTermination()
    return _read_stream_output(spark, output_dir, RECONCILIATION)


def stream_unmatched_tickets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream tickets and ledger entries into the table of unmatched items."""
    output_dir = new_scratch_dir(spark, "stream")
    live.stream_open_items(spark, input_dir, output_dir).awaitTermination()
    return _read_stream_output(spark, output_dir, live.OPEN_ITEMS)


def stream_operating_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the journal into the activities table."""
    output_dir = new_scratch_dir(spark, "stream")
    live.stream_activities(spark, input_dir, output_dir).awaitTermination()
    return _read_stream_output(spark, output_dir, ACTIVITIES)


def stream_ticket_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream tickets into the fact table, using activities built from the full journal."""
    output_dir = new_scratch_dir(spark, "stream")
    Dataset(spark, output_dir, ACTIVITIES).replace(load_activities(spark, input_dir))
    live.stream_facts(spark, input_dir, output_dir).awaitTermination()
    return _read_stream_output(spark, output_dir, FACTS)


def _build_delivery_filters() -> dict[str, Column]:
    received_by_close = F.col("received_on") <= YEAR_END_CLOSE
    return {_BY_CLOSE: received_by_close, _AFTER_CLOSE: ~received_by_close}


def _read_stream_output(
    spark: SparkSession, output_dir: str, table: Table
) -> DataFrame:
    """Return a stream's output table, or an empty DataFrame if it had no input files."""
    dataset = Dataset(spark, output_dir, table)
    return dataset.read() if dataset.exists() else spark.createDataFrame([], table.ddl)
