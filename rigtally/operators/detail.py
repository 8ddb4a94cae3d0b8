"""Aggregate tickets by activity to find activities split across months, rigs or accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigtally.functions.calendar import fiscal_month
from rigtally.functions.money import money_total
from rigtally.operators.joins import salted_join
from rigtally.operators.ordering import get_top_rows

DETAIL_KEYS = (
    "fiscal_month",
    "geounit",
    "country",
    "activity_id",
    "rig_name",
    "rig_type",
    "well_type",
    "well_environment",
    "billing_account",
    "rig_environment",
)


def build_activity_detail(tickets: DataFrame) -> DataFrame:
    """Sum revenue and count distinct wells by ``DETAIL_KEYS``, dropping tickets with a null key."""
    return (
        tickets.withColumn("fiscal_month", fiscal_month("end_ts"))
        .dropna(subset=list(DETAIL_KEYS))
        .groupBy(*DETAIL_KEYS)
        .agg(
            money_total("net_value").alias("tickets_revenue"),
            F.count_distinct("well_name").alias("well_count"),
        )
    )


def get_split_activity_rows(detail: DataFrame) -> DataFrame:
    """Return the detail rows of multi-row activities, with the row count as ``occurrences``."""
    split_counts = _count_rows_per_activity(detail).filter(F.col("occurrences") > 1)
    split_rows = salted_join(
        detail, split_counts, ["activity_id"], "inner", key_rows=split_counts
    )
    return split_rows.select(*detail.columns, "occurrences")


def summarize_split_activities(detail: DataFrame) -> DataFrame:
    """Return one row with the number of split activities and their total detail row count."""
    split_occurrences = F.when(F.col("occurrences") > 1, F.col("occurrences"))
    return _count_rows_per_activity(detail).agg(
        F.count(split_occurrences).alias("split_activities"),
        F.coalesce(F.sum(split_occurrences), F.lit(0)).alias(
            "rows_sharing_an_activity"
        ),
    )


def get_top_split_activities(detail: DataFrame, limit: int = 10) -> DataFrame:
    """Return the activities with the most detail rows, breaking ties by ascending id."""
    return get_top_rows(
        _count_rows_per_activity(detail), [F.desc("occurrences"), "activity_id"], limit
    )


def get_most_split_activity_rows(detail: DataFrame) -> DataFrame:
    """Return the detail rows of the activity with the most rows, or no rows if none is split."""
    top_activity = get_top_split_activities(detail, 1).filter(F.col("occurrences") > 1)
    return detail.join(F.broadcast(top_activity), "activity_id", "left_semi").select(
        *detail.columns
    )


def _count_rows_per_activity(detail: DataFrame) -> DataFrame:
    return detail.groupBy("activity_id").agg(F.count("*").alias("occurrences"))
