"""Entry point for a full refresh of all stored datasets, restartable at any point."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigtally.functions.money import money_total
from rigtally.jobs import ledger_features, operations, reconciliation
from rigtally.jobs.results import JobResult
from rigtally.schemas import (
    ACTIVITIES,
    CAPACITY,
    FACTS,
    JOURNAL,
    LEDGER,
    RAW_TABLES,
    RECONCILIATION,
    TICKETS,
    Table,
)
from rigtally.session import run_together
from rigtally.sources.csv_files import DEFAULT_CSV_DIALECT, CsvDialect
from rigtally.sources.datasets import CSV, Dataset
from rigtally.sources.filesystem import fingerprint
from rigtally.sources.tables import validate_columns, locate_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage: a job with its input dependencies and output datasets.

    ``control`` is the SQL expression summed over the output to compute its control total.
    """

    name: str
    run: Callable[..., JobResult]
    inputs: Sequence[Table]
    outputs: Sequence[Table]
    control: str
    reader: Callable[[SparkSession, str], DataFrame] | None = None

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the stage's stored output."""
        if self.reader:
            return self.reader(spark, output_dir)
        return Dataset(spark, output_dir, self.outputs[0]).read()


# Stages within a chain run sequentially; chains run concurrently.
STAGE_CHAINS = (
    (
        Stage(
            "journal_operating_days",
            operations.build_activities,
            inputs=[JOURNAL],
            outputs=[ACTIVITIES],
            control="operating_days",
        ),
        Stage(
            "ticket_facts",
            operations.build_facts,
            inputs=[JOURNAL, TICKETS],
            outputs=[FACTS],
            control="tickets_revenue",
        ),
        Stage(
            "monthly_panel",
            operations.build_panel,
            inputs=[JOURNAL, TICKETS, LEDGER, CAPACITY],
            outputs=[operations.PANEL],
            control="operating_cell_month",
        ),
    ),
    (
        Stage(
            "reconcile_monthly",
            reconciliation.build_reconciliation,
            inputs=[TICKETS, LEDGER],
            outputs=[RECONCILIATION],
            control="ledger_revenue",
        ),
        Stage(
            "unmatched_ticket_export",
            reconciliation.export_unmatched,
            inputs=[TICKETS, LEDGER],
            outputs=list(reconciliation.UNMATCHED_ID_TABLES.values()),
            control="int(side = 'ledger_only')",
            reader=reconciliation.read_unmatched,
        ),
    ),
    (
        Stage(
            "ledger_features",
            ledger_features.build_ledger_features,
            inputs=[LEDGER],
            outputs=[ledger_features.build_feature_schema()],
            control="revenue",
            reader=ledger_features.read_ledger_features,
        ),
    ),
)


def full_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    file_format: str = CSV,
    edition: str = "1",
    csv: CsvDialect = DEFAULT_CSV_DIALECT,
) -> JobResult:
    """Refresh all stored datasets and return a row count and control total for each.

    All inputs are validated before anything is written. Stages already built from the current
    input files are skipped, so a restart resumes where the last run stopped. Pass a new
    ``edition`` to force a full rebuild, which is required after a change to the business logic.
    """

    def validate_and_fingerprint(table: Table) -> str:
        location = locate_table(spark, input_dir, table)
        validate_columns(spark, location, table, csv)
        return fingerprint(spark, location, read_as=csv)

    fingerprints = run_together(
        spark, {table: partial(validate_and_fingerprint, table) for table in RAW_TABLES}
    )

    def run_chain(chain: Sequence[Stage]) -> None:
        for stage in chain:
            label = "-".join(
                [edition, file_format, *(fingerprints[table] for table in stage.inputs)]
            )
            if all(
                Dataset(spark, output_dir, table).is_at(label)
                for table in stage.outputs
            ):
                logger.info("%s is up to date", stage.name)
            else:
                stage.run(spark, input_dir, output_dir, file_format, label, csv=csv)

    run_together(
        spark, {chain[0].name: partial(run_chain, chain) for chain in STAGE_CHAINS}
    )
    control_totals = [
        stage.read(spark, output_dir).agg(
            F.lit(stage.name).alias("job_name"),
            F.count("*").alias("row_count"),
            money_total(F.expr(stage.control)).alias("control_total"),
        )
        for chain in STAGE_CHAINS
        for stage in chain
    ]
    return JobResult(reduce(DataFrame.unionByName, control_totals))
