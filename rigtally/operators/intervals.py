"""Compute operating days per activity from a journal of work intervals.

An activity's rows are ordered by start time, then by source order. A row continues a *chain* if
its start date equals the previous row's end date; any other date, earlier or later, starts a new
chain. Operating days are the sum of all chains' inclusive day counts, so overlapping intervals
count twice and reversed ones count negatively.

Sorting an activity's rows would send a skewed catch-all activity to a single task. The sort is
unnecessary: among rows with the same start date, all but the last are followed by a row of that
date, so their own end dates determine whether they end a chain. The journal is therefore
aggregated to one *daily summary* per activity and start date, and only the summaries are sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rigtally.functions.calendar import inclusive_days
from rigtally.operators.ordering import SLICE_COLUMN, with_range_slice
from rigtally.schemas import ACTIVITIES
from rigtally.sources.scratch import materialize

SOURCE_ORDER = ("line_no",)


def filter_valid_intervals(journal: DataFrame) -> DataFrame:
    """Keep journal rows with a non-null activity ID, start time and end time."""
    return journal.filter(
        F.col("activity_id").isNotNull()
        & F.col("start_ts").isNotNull()
        & F.col("end_ts").isNotNull()
    )


def operating_days(
    journal: DataFrame, tiebreak: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """Return each activity's operating days, first row's geounit and start, and last row's end.

    ``tiebreak`` lists the columns that order rows with the same start time. It affects the total.
    """
    return merge_daily_summaries(summarize_days(journal, tiebreak))


def summarize_days(
    journal: DataFrame,
    tiebreak: Sequence[str] = SOURCE_ORDER,
    more: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate the journal by activity and start date, adding any aggregates in ``more``.

    ``days`` assumes each row is followed by one with the same start date. A row contributes the
    nights it spans, plus 1 if it ends a chain.
    """
    nights = _nights_spanned()
    return (
        filter_valid_intervals(journal)
        .groupBy(F.to_date("start_ts").alias("day"), "activity_id")
        .agg(
            F.min(F.struct("start_ts", *tiebreak, "geounit")).alias("first_row"),
            F.max(F.struct("start_ts", *tiebreak, "end_ts")).alias("last_row"),
            F.sum(nights + _indicator(nights != 0)).alias("days"),
            *more,
        )
    )


def merge_days(summaries: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Merge partial daily summaries from separate batches of a journal.

    ``keep`` lists extra columns to retain, which must be constant within an activity. An activity
    has at most one summary per day and batch, so it is safe to partition by activity, which
    ``merge_daily_summaries`` also requires.
    """
    return (
        summaries.repartition("activity_id")
        .groupBy("day", "activity_id", *keep)
        .agg(
            F.min("first_row").alias("first_row"),
            F.max("last_row").alias("last_row"),
            F.sum("days").alias("days"),
        )
    )


def merge_daily_summaries(summaries: DataFrame, **first_row_fields: str) -> DataFrame:
    """Roll up daily summaries (at most one per activity and day) to one row per activity.

    Each keyword argument maps an output column to a tiebreak column of the activity's first row.
    """
    extra_aggs = [
        F.min_by(f"first_row.{field}", "day").alias(name)
        for name, field in first_row_fields.items()
    ]
    return (
        summaries.withColumn("days", _boundary_adjusted_days())
        .groupBy("activity_id")
        .agg(
            F.min_by("first_row.geounit", "day").alias("geounit"),
            F.sum("days").alias("operating_days"),
            F.min("first_row.start_ts").alias("oa_start"),
            F.max_by("last_row.end_ts", "day").alias("oa_end"),
            *extra_aggs,
        )
        .select(*ACTIVITIES.columns, *first_row_fields)
    )


def audit_overlaps(
    journal: DataFrame, tiebreak: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """Report overlaps, gaps, reversed rows and operating versus calendar days per activity."""
    nights = _nights_spanned()
    summaries = summarize_days(
        journal,
        tiebreak,
        more=[
            F.count("*").alias("row_count"),
            F.count_if(F.col("end_ts") < F.col("start_ts")).alias("reversed_rows"),
            F.count_if(nights > 0).alias("end_later"),
            F.count_if(nights < 0).alias("end_earlier"),
            F.max(F.to_date("end_ts")).alias("reach"),
        ],
    )
    day = F.col("day")
    last_end = _last_end_date()
    next_day = _next_start_date()
    preceding_window = _activity_day_window().rowsBetween(Window.unboundedPreceding, -1)
    first_uncovered = F.greatest(
        day, F.date_add(F.max("reach").over(preceding_window), 1)
    )
    counts = {
        "row_count": F.col("row_count"),
        "reversed_rows": F.col("reversed_rows"),
        "overlap_rows": F.col("end_later")
        - _indicator(last_end > day)
        + _indicator(last_end > next_day),
        "gap_rows": F.col("end_earlier")
        - _indicator(last_end < day)
        + _indicator(last_end < next_day),
        "operating_days": _boundary_adjusted_days(),
        "calendar_days": F.greatest(inclusive_days(first_uncovered, "reach"), F.lit(0)),
    }
    return (
        summaries.withColumns(counts)
        .groupBy("activity_id")
        .agg(*[F.sum(name).alias(name) for name in counts])
        .withColumn("excess_days", F.col("operating_days") - F.col("calendar_days"))
    )


def interval_chains(
    journal: DataFrame, tiebreak: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """Return one row per chain, numbered from 1 within its activity.

    Listing chains requires sorted rows. The journal is range-partitioned into slices, chain
    segments are found within each slice, and segments that connect across a slice boundary get
    the same chain number.
    """
    sort_cols = ["start_ts", *tiebreak]
    intervals = filter_valid_intervals(journal).select(
        "activity_id", *sort_cols, F.to_date("end_ts").alias("end_date")
    )
    slice_window = Window.partitionBy(SLICE_COLUMN, "activity_id").orderBy(*sort_cols)
    starts_segment = (
        ~F.lag("end_date").over(slice_window).eqNullSafe(F.to_date("start_ts"))
    )
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    segments = materialize(
        with_range_slice(intervals, ["activity_id", *sort_cols])
        .withColumns(
            {
                "opens": _indicator(starts_segment),
                "place": F.row_number().over(slice_window),
            }
        )
        .withColumn("piece_no", F.sum("opens").over(running_window))
        .groupBy(SLICE_COLUMN, "activity_id", "piece_no")
        .agg(
            F.to_date(F.min("start_ts")).alias("start_date"),
            F.max_by("end_date", "place").alias("end_date"),
            F.count("*").alias("row_count"),
        )
    )
    chain_no = F.col("piece_no") + F.coalesce("chains_before", F.lit(0))
    return (
        segments.join(
            F.broadcast(_count_chains_before_slices(segments)),
            [SLICE_COLUMN, "activity_id"],
            "left",
        )
        .groupBy("activity_id", chain_no.alias("chain_no"))
        .agg(
            F.min("start_date").alias("start_date"),
            F.max_by("end_date", SLICE_COLUMN).alias("end_date"),
            F.sum("row_count").alias("row_count"),
        )
        .withColumn("chain_days", inclusive_days("start_date", "end_date"))
    )


def _count_chains_before_slices(segments: DataFrame) -> DataFrame:
    """Count the chains already completed by the activity, if any, that spans into each slice."""
    window = Window.partitionBy("activity_id").orderBy(SLICE_COLUMN)
    return (
        segments.groupBy(SLICE_COLUMN, "activity_id")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max_by("end_date", "piece_no").alias("end_date"),
            F.count("*").alias("pieces"),
        )
        .withColumn("continues", F.lag("end_date").over(window) == F.col("start_date"))
        .withColumn(
            "chains",
            F.sum(F.col("pieces") - _indicator(F.col("continues"))).over(window),
        )
        .filter(F.col("continues").isNotNull())
        .select(
            SLICE_COLUMN,
            "activity_id",
            (F.col("chains") - F.col("pieces")).alias("chains_before"),
        )
    )


def _boundary_adjusted_days() -> Column:
    """Adjust a summary's days by comparing its last row with the actual next start date."""
    assumed_chain_end = _last_end_date() != F.col("day")
    actual_chain_end = ~_last_end_date().eqNullSafe(_next_start_date())
    return F.col("days") - _indicator(assumed_chain_end) + _indicator(actual_chain_end)


def _nights_spanned() -> Column:
    return F.datediff(F.to_date("end_ts"), F.to_date("start_ts"))


def _last_end_date() -> Column:
    return F.to_date("last_row.end_ts")


def _next_start_date() -> Column:
    return F.lead("day").over(_activity_day_window())


def _activity_day_window() -> WindowSpec:
    return Window.partitionBy("activity_id").orderBy("day")


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)
