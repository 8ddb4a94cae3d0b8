"""Activity duration reports: operating days versus elapsed time, by geounit and by month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigtally.functions.calendar import (
    MICROS_PER_DAY,
    elapsed_days,
    elapsed_micros,
    month_start,
)
from rigtally.functions.stats import pearson, share_pct
from rigtally.operators.distributions import density, compute_histogram
from rigtally.operators.ordering import rank_summary, get_top_rows
from rigtally.operators.profiling import quantile_from_counts

DURATION_COLUMNS = ("operating_days", "elapsed_days")


def with_elapsed_days(activities: DataFrame) -> DataFrame:
    """Add fractional elapsed days and a flag for whether operating days exceed them."""
    return activities.withColumn(
        "elapsed_days", elapsed_days("oa_start", "oa_end")
    ).withColumn("exceeds", F.col("operating_days") > F.col("elapsed_days"))


def summarize_durations(activities: DataFrame) -> DataFrame:
    """Return one row comparing operating days with elapsed time across all activities."""
    return with_elapsed_days(activities).agg(
        F.count("*").alias("activities"),
        F.coalesce(F.sum("operating_days"), F.lit(0)).alias("total_days"),
        F.avg("operating_days").alias("mean_days"),
        F.avg("elapsed_days").alias("mean_elapsed"),
        pearson(*DURATION_COLUMNS).alias("correlation"),
        share_pct(F.col("exceeds")).alias("exceeds_pct"),
    )


def compute_duration_histograms(activities: DataFrame) -> DataFrame:
    """Compute both duration histograms, binning integer days and microseconds for exact edges."""
    micros_df = activities.withColumn(
        "elapsed_days", elapsed_micros("oa_start", "oa_end")
    )
    histograms = compute_histogram(
        micros_df, DURATION_COLUMNS, {"elapsed_days": MICROS_PER_DAY}
    )
    return histograms.withColumnRenamed("rows", "activities")


def compute_duration_densities(activities: DataFrame) -> DataFrame:
    """Compute kernel density estimates of operating days and elapsed days."""
    return density(with_elapsed_days(activities), DURATION_COLUMNS)


def aggregate_days_by_geounit(activities: DataFrame) -> DataFrame:
    """Compute mean, exact median, min and max operating days per geounit, ranked by the mean.

    Operating days are integers, so each geounit is pre-aggregated to one row per distinct value.
    """
    days = F.col("operating_days")
    weight = F.col("weight")
    n = F.col("activities")
    geounit_window = Window.partitionBy("geounit")
    stats = (
        activities.filter(F.col("geounit").isNotNull())
        .groupBy("geounit", "operating_days")
        .agg(F.count("*").alias("weight"))
        .withColumn("end", F.sum(weight).over(geounit_window.orderBy(days)))
        .withColumn("activities", F.sum(weight).over(geounit_window))
        .groupBy("geounit", "activities")
        .agg(
            (F.sum(days * weight) / n).alias("mean_days"),
            quantile_from_counts(days, F.col("end"), n, 0.5).alias("median_days"),
            F.min(days).alias("min_days"),
            F.max(days).alias("max_days"),
        )
    )
    return rank_summary(stats, [F.desc("mean_days"), "geounit"])


def aggregate_days_by_month(activities: DataFrame) -> DataFrame:
    """Count activities per calendar month, attributing all operating days to the start month."""
    return activities.groupBy(month_start("oa_start").alias("month_start")).agg(
        F.count("*").alias("activities"),
        F.sum("operating_days").alias("operating_days"),
    )


def get_extreme_activities(activities: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``top`` and ``bottom`` activities by operating days, labelled in ``side``."""

    def rank_side(label: str, sort_order: Column) -> DataFrame:
        ranked = get_top_rows(activities, [sort_order, "activity_id"], limit)
        return ranked.select(F.lit(label).alias("side"), "*")

    days = F.col("operating_days")
    return rank_side("top", days.desc()).unionByName(rank_side("bottom", days.asc()))
