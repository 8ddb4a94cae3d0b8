"""Journal queries: operating days, interval chains and duration distributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigtally.jobs.operations import build_activities
from rigtally.jobs.reports import report_durations
from rigtally.operators import durations, intervals
from rigtally.operators.profiling import describe
from rigtally.plans.inputs import load_activities
from rigtally.schemas import JOURNAL
from rigtally.sources.scratch import new_scratch_dir
from rigtally.sources.tables import load


def journal_operating_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write each activity's operating days to CSV and return the written rows."""
    return build_activities(
        spark, input_dir, new_scratch_dir(spark, "activities")
    ).table


def interval_chains(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the chains of connected intervals that sum to each activity's operating days."""
    return intervals.interval_chains(load(spark, input_dir, JOURNAL))


def journal_overlap_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare operating days with calendar days to audit overlapping and reversed intervals."""
    return intervals.audit_overlaps(load(spark, input_dir, JOURNAL))


def activity_durations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each activity's operating days and elapsed time."""
    return durations.with_elapsed_days(load_activities(spark, input_dir)).select(
        "activity_id", "geounit", "operating_days", "elapsed_days", "exceeds"
    )


def activity_duration_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row comparing operating days with elapsed time across all activities."""
    return report_durations(spark, input_dir).table


def activities_describe(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact summary statistics for operating days and start and end times (epoch days)."""
    return describe(
        load_activities(spark, input_dir), ["operating_days", "oa_start", "oa_end"]
    )


def geounit_day_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank geounits by mean operating days per activity and flag the top ten."""
    ranked_df = durations.aggregate_days_by_geounit(load_activities(spark, input_dir))
    return ranked_df.withColumn("top_ten", F.col("rank_no") <= 10)


def extreme_activities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top ten and bottom ten activities by operating days."""
    return durations.get_extreme_activities(load_activities(spark, input_dir))


def monthly_operating_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum operating days by the calendar month in which each activity starts."""
    return durations.aggregate_days_by_month(load_activities(spark, input_dir))


def activity_histograms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute histograms of operating days and elapsed time, with automatic bin widths."""
    return durations.compute_duration_histograms(load_activities(spark, input_dir))


def activity_density(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute kernel density estimates of operating days and elapsed time at 200 points each."""
    return durations.compute_duration_densities(load_activities(spark, input_dir))
