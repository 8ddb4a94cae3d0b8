"""Queries on tickets grouped by activity, and on activities split across multiple groups."""

from pyspark.sql import DataFrame, SparkSession

from rigtally.jobs.reports import report_activity_detail
from rigtally.operators import detail
from rigtally.operators.profiling import describe
from rigtally.schemas import TICKETS
from rigtally.sources.scratch import materialize
from rigtally.sources.tables import load


def activity_detail(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate revenue and well counts by activity, fiscal month and eight dimensions."""
    return report_activity_detail(spark, input_dir).table


def activity_detail_describe(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact summary statistics for revenue and well counts over the detail rows."""
    return describe(
        _load_activity_detail(spark, input_dir), ["tickets_revenue", "well_count"]
    )


def duplicate_activity_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the detail rows of activities that appear more than once."""
    return detail.get_split_activity_rows(
        materialize(_load_activity_detail(spark, input_dir))
    )


def top_split_activities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ten activities with the most detail rows."""
    return detail.get_top_split_activities(_load_activity_detail(spark, input_dir))


def most_split_activity_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all detail rows of the activity with the highest row count."""
    return detail.get_most_split_activity_rows(
        materialize(_load_activity_detail(spark, input_dir))
    )


def _load_activity_detail(spark: SparkSession, input_dir: str) -> DataFrame:
    return detail.build_activity_detail(load(spark, input_dir, TICKETS))
