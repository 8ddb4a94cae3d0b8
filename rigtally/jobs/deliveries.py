"""Jobs that ingest delivered CSV files, quarantine invalid records and export tables as CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigtally.jobs.operations import store_activities, store_facts
from rigtally.jobs.results import JobResult, finalize_job
from rigtally.operators.deliveries import (
    accepted,
    classify_records,
    build_record_table,
    get_rejected_records,
)
from rigtally.operators.intervals import (
    merge_daily_summaries,
    operating_days,
    summarize_days,
)
from rigtally.schemas import ACTIVITIES, FACTS, JOURNAL, TICKETS, Field, Table
from rigtally.session import run_together
from rigtally.sources.csv_files import (
    DEFAULT_CSV_DIALECT,
    CsvDialect,
    apply_declared_schema,
    read_source_text,
    rename_to_source_headers,
    write_csv,
)
from rigtally.sources.datasets import CSV, CommitLog, Dataset
from rigtally.sources.filesystem import fingerprint
from rigtally.sources.line_files import load_deliveries, locate_deliveries, read_lines
from rigtally.sources.tables import load

DELIVERY_ORDER = ("file_name", "line_no")

TRACED_ACTIVITIES = Table(
    "traced_activities",
    (*ACTIVITIES.fields, Field("first_file"), Field("first_line", "bigint")),
)


def load_feed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    table: Table,
    label: str = "run",
    csv: CsvDialect = DEFAULT_CSV_DIALECT,
) -> JobResult:
    """Ingest one feed's files and return the accepted records.

    Accepted and rejected records are overwritten in a single write, so reruns are idempotent.
    """
    return _store_records(
        load_deliveries(spark, input_dir), output_dir, table, label, csv
    )


def trace_activities(
    spark: SparkSession,
    files_dir: str,
    output_dir: str,
    csv: CsvDialect = DEFAULT_CSV_DIALECT,
) -> JobResult:
    """Write activities from journal CSV files, each with the source file and line of its first row.

    Ties on start time are broken by file name and line number. Invalid records are quarantined.
    """
    lines_df = read_lines(spark, files_dir, feed=JOURNAL.name)
    journal_df = _store_records(lines_df, output_dir, JOURNAL, "run", csv).table
    daily_df = summarize_days(journal_df, DELIVERY_ORDER)
    activities_df = merge_daily_summaries(
        daily_df, first_file="file_name", first_line="line_no"
    )
    return store_activities(activities_df, output_dir, table=TRACED_ACTIVITIES)


def read_accepted(spark: SparkSession, output_dir: str, table: Table) -> DataFrame:
    """Read a feed's accepted records with typed columns."""
    return accepted(Dataset(spark, output_dir, build_record_table(table)).read())


def read_rejected(spark: SparkSession, output_dir: str, table: Table) -> DataFrame:
    """Read a feed's rejected records with their source file, line number and rejection reason."""
    return get_rejected_records(
        Dataset(spark, output_dir, build_record_table(table)).read()
    )


def exports_to_facts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    file_format: str = CSV,
    edition: str = "1",
    csv: CsvDialect = DEFAULT_CSV_DIALECT,
) -> JobResult:
    """Build and write the fact table from delivered journal and ticket files.

    Each stage labels its output with the input version. A restart skips stages that are already
    up to date; changed input files or a new ``edition`` cause all stages to rerun.
    """
    input_fingerprint = fingerprint(
        spark, locate_deliveries(spark, input_dir), read_as=csv
    )
    version = f"{edition}-{file_format}-{input_fingerprint}"

    def is_stale(table: Table) -> bool:
        return not Dataset(spark, output_dir, table).is_at(version)

    def ensure_loaded(table: Table) -> DataFrame:
        if is_stale(build_record_table(table)):
            load_feed(spark, input_dir, output_dir, table, version, csv)
        return read_accepted(spark, output_dir, table)

    def run_journal_stages() -> None:
        journal_df = ensure_loaded(JOURNAL)
        if is_stale(ACTIVITIES):
            activities_df = operating_days(journal_df, DELIVERY_ORDER)
            store_activities(activities_df, output_dir, file_format, version)

    results = run_together(
        spark,
        {"journal": run_journal_stages, "tickets": lambda: ensure_loaded(TICKETS)},
    )
    if is_stale(FACTS):
        return store_facts(results["tickets"], output_dir, file_format, version)
    return JobResult(Dataset(spark, output_dir, FACTS).read())


def export_table(
    spark: SparkSession, input_dir: str, output_dir: str, table: Table
) -> JobResult:
    """Export an input table in its source system's CSV format, then read it back and return it.

    All values round-trip unchanged except those that match a missing-value token.
    """
    with CommitLog(spark, f"{output_dir}/{table.name}_export").writing(
        CSV
    ) as export_dir:
        write_csv(
            rename_to_source_headers(load(spark, input_dir, table), table), export_dir
        )
    dialect = CsvDialect(multi_line=True, line_end="\n")
    return JobResult(
        apply_declared_schema(
            read_source_text(spark, export_dir, dialect), table, dialect
        )
    )


def _store_records(
    lines_df: DataFrame, output_dir: str, table: Table, label: str, csv: CsvDialect
) -> JobResult:
    dataset = Dataset(lines_df.sparkSession, output_dir, build_record_table(table))
    dataset.replace(classify_records(lines_df, table, csv), label)
    records_df = dataset.read()
    outcome_counts_df = records_df.groupBy("outcome").agg(F.count("*").alias("records"))
    return finalize_job(
        f"{table.name} load", accepted(records_df), outcomes=outcome_counts_df
    )
