"""Jobs that reconcile tickets against the ledger and write the results."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigtally.functions.text import base_ticket
from rigtally.jobs.results import JobResult, finalize_job
from rigtally.operators import reconcile
from rigtally.operators.cleaning import filter_ledger_scope
from rigtally.presets import RECONCILED_MONTHS, DateRange
from rigtally.schemas import LEDGER, RECONCILIATION, TICKETS, Field, Table
from rigtally.session import run_together
from rigtally.sources.csv_files import DEFAULT_CSV_DIALECT, CsvDialect
from rigtally.sources.datasets import CSV, Dataset
from rigtally.sources.scratch import materialize
from rigtally.sources.tables import load

UNMATCHED_ID_TABLES = {
    side: Table(f"{side}_ids", (Field("ticket_id"),))
    for side in (reconcile.LEDGER_ONLY, reconcile.TICKETS_ONLY)
}


def load_sources(
    spark: SparkSession, input_dir: str, csv: CsvDialect = DEFAULT_CSV_DIALECT
) -> tuple[DataFrame, DataFrame]:
    """Load the tickets and the in-scope ledger lines to reconcile them against."""
    tickets, ledger = (
        load(spark, input_dir, table, csv=csv) for table in (TICKETS, LEDGER)
    )
    return tickets, filter_ledger_scope(ledger)


def build_reconciliation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    file_format: str = CSV,
    label: str = "run",
    *,
    geounits: Sequence[str] | None = None,
    months: DateRange = RECONCILED_MONTHS,
    csv: CsvDialect = DEFAULT_CSV_DIALECT,
) -> JobResult:
    """Reconcile ticket revenue with booked revenue by geounit and month, and write the result."""
    dataset = Dataset(spark, output_dir, RECONCILIATION)
    reconciled = reconcile.reconcile_by_month(
        *load_sources(spark, input_dir, csv), months, geounits
    )
    dataset.replace(reconciled, label, file_format)
    return JobResult(dataset.read())


def export_unmatched(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    file_format: str = CSV,
    label: str = "run",
    *,
    csv: CsvDialect = DEFAULT_CSV_DIALECT,
) -> JobResult:
    """Write two ID tables: tickets missing from the ledger, and ledger entries with no ticket."""
    unmatched = materialize(
        reconcile.find_unmatched_tickets(*load_sources(spark, input_dir, csv))
    )

    def write_unmatched_ids(side: str) -> None:
        dataset = Dataset(spark, output_dir, UNMATCHED_ID_TABLES[side])
        dataset.replace(unmatched.filter(F.col("side") == side), label, file_format)

    run_together(
        spark,
        {side: partial(write_unmatched_ids, side) for side in UNMATCHED_ID_TABLES},
    )
    return finalize_job(
        "unmatched tickets",
        read_unmatched(spark, output_dir),
        sizes=unmatched.agg(*reconcile.unmatched_count_exprs()),
        first_ids=reconcile.get_first_unmatched_per_side(unmatched),
    )


def read_unmatched(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read and union both unmatched ID tables, returning side, base ticket and ticket ID."""
    ledger_only, tickets_only = (
        Dataset(spark, output_dir, table).read().withColumn("side", F.lit(side))
        for side, table in UNMATCHED_ID_TABLES.items()
    )
    return ledger_only.unionByName(tickets_only).select(
        "side", base_ticket("ticket_id").alias("base_ticket"), "ticket_id"
    )
