"""Row numbers, running sums and top-k for data too large to sort in one task.

Spark sorts each window partition in a single task. These functions instead range-partition the
data into slices of similar size, compute within each slice, and then add offsets from the other
slices. The offsets take at most two rows per slice, so they are broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigtally.functions import ColumnLike
from rigtally.sources.scratch import materialize

SLICE_COLUMN = "_slice"


def with_range_slice(df: DataFrame, order_by: Sequence[ColumnLike]) -> DataFrame:
    """Range-partition by ``order_by`` and add the partition ID as ``SLICE_COLUMN``.

    Spark resamples the partition boundaries on each run, so materialize the result before reading
    its slices more than once.
    """
    return df.repartitionByRange(*order_by).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    output_col: str,
    total: str | None = None,
) -> DataFrame:
    """Add a global 1-based row number in one shuffle. ``total`` names a row count column to add."""
    position_cols = {
        SLICE_COLUMN: F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols))
    running_window = Window.orderBy(SLICE_COLUMN)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        sorted_df.groupBy(SLICE_COLUMN)
        .agg(F.count("*").alias("_rows"), F.max("_place").alias("_last"))
        .select(
            SLICE_COLUMN,
            (F.sum("_rows").over(running_window) - F.col("_last")).alias("_shift"),
            F.sum("_rows").over(full_window).alias(total or "_total"),
        )
    )
    return (
        sorted_df.join(F.broadcast(offsets), SLICE_COLUMN)
        .withColumn(output_col, F.col("_place") + F.col("_shift"))
        .drop(SLICE_COLUMN, "_place", "_shift", "_total")
    )


def with_ordered_sums(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    running: Mapping[str, ColumnLike],
    totals: Mapping[str, ColumnLike] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add cumulative sums (``running``) and group totals (``totals``) within each ``by`` group.

    Both map an output column name to the non-null expression to sum. The order must have no ties.
    """
    totals = totals or {}
    sum_cols = {**running, **totals}
    group_key = F.struct(*by) if by else F.lit(0)
    sliced = materialize(with_range_slice(df, [*by, *order_by]))
    last_slice = sliced.agg(F.max(SLICE_COLUMN)).first()[0] or 0
    repartitioned = sliced.repartitionById(last_slice + 1, SLICE_COLUMN)

    slice_window = Window.partitionBy(SLICE_COLUMN, *by).orderBy(*order_by)
    group_window = Window.partitionBy("_group").orderBy(SLICE_COLUMN)
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    frames = {
        name: running_frame if name in running else full_frame for name in sum_cols
    }

    def sum_other_slices(name: str) -> Column:
        inclusive_sum = F.sum(name).over(group_window.rowsBetween(*frames[name]))
        return (inclusive_sum - F.col(name)).alias(name)

    local_sums = {
        name: F.sum(sum_cols[name]).over(slice_window.rowsBetween(*frames[name]))
        for name in sum_cols
    }
    if not last_slice:
        return repartitioned.withColumns(local_sums).drop(SLICE_COLUMN)
    offsets = (
        sliced.groupBy(SLICE_COLUMN, group_key.alias("_group"))
        .agg(*[F.sum(value).alias(name) for name, value in sum_cols.items()])
        .select(
            SLICE_COLUMN,
            "_group",
            F.struct(*map(sum_other_slices, sum_cols)).alias("_carry"),
            F.count("*").over(group_window.rowsBetween(*full_frame)).alias("_slices"),
        )
        .filter(F.col("_slices") > 1)
    )
    return (
        repartitioned.withColumn("_group", group_key)
        .join(F.broadcast(offsets), [SLICE_COLUMN, "_group"], "left")
        .withColumns(
            {
                name: local_sums[name] + F.zeroifnull(F.col("_carry")[name])
                for name in sum_cols
            }
        )
        .drop(SLICE_COLUMN, "_group", "_carry", "_slices")
    )


def rank_summary(
    df: DataFrame, order_by: Sequence[ColumnLike], output_col: str = "rank_no"
) -> DataFrame:
    """Rank rows in a single task. Use only for bounded summaries, such as one row per geounit."""
    return df.withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))


def get_top_rows(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    limit: int,
    output_col: str = "rank_no",
) -> DataFrame:
    """Return the top ``limit`` rows, ranked from 1. Each task keeps only its local top rows."""
    return rank_summary(
        df.orderBy(*order_by).limit(limit), order_by, output_col
    ).select(output_col, *df.columns)
