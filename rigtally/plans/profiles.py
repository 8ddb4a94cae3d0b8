"""Queries that profile the raw tables using exact aggregates and approximate sketches."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigtally.operators import profiling, sketches
from rigtally.operators.facts import prepare_ticket_lines
from rigtally.plans.inputs import load_scoped_ledger
from rigtally.schemas import JOURNAL, LEDGER, RAW_TABLES, TICKETS
from rigtally.sources.tables import load

# Join and grouping keys monitored for data skew.
_WATCHED_KEYS = {
    JOURNAL: ("activity_id",),
    TICKETS: ("activity_id", "billing_account", "rig_name"),
    LEDGER: ("ticket_number",),
}


def table_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the row counts, column types and null counts of the four raw tables."""
    profiles = [
        profiling.profile(load(spark, input_dir, table, needed=())).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in RAW_TABLES
    ]
    return reduce(DataFrame.unionByName, profiles)


def job_type_frequency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ticket counts and percentages by job type, most frequent first."""
    return profiling.frequency(
        load(spark, input_dir, TICKETS), "job_type", "ticket_rows"
    )


def ticket_dimension_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distinct values of each categorical ticket column."""
    tickets = load(spark, input_dir, TICKETS).drop("ticket_id", "activity_id")
    columns = [name for name in TICKETS.text_columns if name in tickets.columns]
    return profiling.distinct_values(tickets, columns, "ticket_rows")


def approx_amount_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the quartiles of ticket and ledger amounts by geounit."""
    tickets = load(spark, input_dir, TICKETS).select(
        F.lit(TICKETS.name), "geounit", "net_value"
    )
    ledger = load_scoped_ledger(spark, input_dir).select(
        F.lit(LEDGER.name), "geounit", "revenue"
    )
    amounts = tickets.union(ledger).toDF("source_name", "geounit", "amount")
    return sketches.approx_quartiles(amounts, "amount", ["source_name", "geounit"])


def approx_distinct_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct wells and activities per geounit by fiscal month, quarter and overall."""
    lines = prepare_ticket_lines(
        load(spark, input_dir, TICKETS).filter(F.col("end_ts").isNotNull())
    )
    count_cols = {"wells": "well_name", "activities": "activity_id"}
    estimates = sketches.approx_distinct_by_period(
        lines, count_cols, ["geounit"], "fiscal_month"
    )
    return estimates.withColumnRenamed("rows", "ticket_rows")


def approx_frequent_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find activities, accounts, rigs and ticket numbers in over 1% of their table's rows."""
    frequent_keys = [
        sketches.approx_frequent_values(
            load(spark, input_dir, table), {f"{table.name}.{key}": key for key in keys}
        )
        for table, keys in _WATCHED_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, frequent_keys)
