"""Queries that validate, load and export delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession

from rigtally.jobs import deliveries
from rigtally.operators.deliveries import (
    get_all_rejected_records,
    infer_schemas,
    validate_files,
)
from rigtally.schemas import CAPACITY, JOURNAL, LEDGER, RAW_TABLES, TICKETS, Table
from rigtally.sources.line_files import load_deliveries
from rigtally.sources.scratch import new_scratch_dir


def ticket_csv_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the delivered ticket files and return the accepted records."""
    return _load_accepted_records(spark, input_dir, TICKETS)


def journal_csv_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the delivered journal files and return the accepted records."""
    return _load_accepted_records(spark, input_dir, JOURNAL)


def ledger_csv_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the delivered ledger files and return the accepted records."""
    return _load_accepted_records(spark, input_dir, LEDGER)


def capacity_csv_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the delivered capacity files and return the accepted records."""
    return _load_accepted_records(spark, input_dir, CAPACITY)


def export_validation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each delivered file's accepted records and its rejected records by reason."""
    return validate_files(load_deliveries(spark, input_dir), RAW_TABLES)


def rejected_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every rejected record with its rejection reason, to send back to the source."""
    return get_all_rejected_records(load_deliveries(spark, input_dir), RAW_TABLES)


def export_schema_inference(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each file's columns, inferred types and non-null counts to detect schema drift."""
    return infer_schemas(load_deliveries(spark, input_dir))


def exports_to_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and write the fact table from the delivered journal and ticket files."""
    return deliveries.exports_to_facts(
        spark, input_dir, new_scratch_dir(spark, "exports")
    ).table


def ticket_csv_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export the tickets to CSV with the source headers and read them back as typed columns."""
    return deliveries.export_table(
        spark, input_dir, new_scratch_dir(spark, "export"), TICKETS
    ).table


def _load_accepted_records(
    spark: SparkSession, input_dir: str, table: Table
) -> DataFrame:
    return deliveries.load_feed(
        spark, input_dir, new_scratch_dir(spark, "load"), table
    ).table
