"""Derived input tables shared by multiple queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rigtally.operators.cleaning import filter_ledger_scope
from rigtally.operators.facts import build_filtered_facts
from rigtally.operators.intervals import operating_days
from rigtally.presets import ALL_MONTHS, DateRange
from rigtally.schemas import FACTS, JOURNAL, LEDGER, TICKETS
from rigtally.sources.datasets import Dataset
from rigtally.sources.scratch import new_scratch_dir
from rigtally.sources.tables import load


def load_activities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the journal and compute operating days per activity."""
    return operating_days(load(spark, input_dir, JOURNAL))


def load_facts(
    spark: SparkSession,
    input_dir: str,
    geounits: Sequence[str] | None = None,
    months: DateRange = ALL_MONTHS,
) -> DataFrame:
    """Build facts from the tickets and journal, optionally filtered by geounit and month."""
    tickets = load(spark, input_dir, TICKETS)
    return build_filtered_facts(
        tickets, load_activities(spark, input_dir), geounits, months
    )


def load_scoped_ledger(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the ledger and filter it to in-scope service revenue lines."""
    return filter_ledger_scope(load(spark, input_dir, LEDGER))


def stage_facts(facts: DataFrame) -> str:
    """Write the facts to a new scratch directory for downstream jobs and return its path."""
    output_dir = new_scratch_dir(facts.sparkSession, "facts")
    Dataset(facts.sparkSession, output_dir, FACTS).replace(facts)
    return output_dir
