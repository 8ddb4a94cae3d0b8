"""Approximate statistics from fixed-size sketches, for tables too large to profile exactly."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from rigtally.functions import ColumnLike
from rigtally.functions.calendar import month_label, quarter_label
from rigtally.functions.money import nan_to_null
from rigtally.operators.profiling import QUARTILES, unpivot_columns

ALL_PERIODS = "ALL"

# Each scan task builds one sketch per group. Sketches are merged in two stages, first into this
# many buckets, so that no single task receives the sketches from every other task.
NUM_MERGE_BUCKETS = 512

# A theta sketch with 2^14 entries is exact up to that many values, with about 0.8% error beyond.
_THETA_LG_NOM_ENTRIES = 14


def approx_quartiles(
    df: DataFrame, measure: str, group_cols: Sequence[str], rank_error: float = 0.0002
) -> DataFrame:
    """Compute approximate quartiles and the exact count, min and max for each group.

    Each quartile is one of the input values. With 99% confidence, it is within ``rank_error * n``
    ranks of the true quartile.
    """
    # A KLL sketch of size k has a rank error below 3.3 / k, and is exact up to k values.
    sketch_size = math.ceil(3.3 / rank_error)
    merged_sketch = F.kll_merge_agg_double("sketch", sketch_size)
    quartiles = F.kll_sketch_get_quantile_double(
        merged_sketch, F.lit(list(QUARTILES.values()))
    )
    return (
        _group_by_merge_bucket(
            df.filter(nan_to_null(measure).isNotNull()).dropna(subset=list(group_cols)),
            *group_cols,
        )
        .agg(
            F.count("*").alias("n"),
            F.min(measure).alias("min_value"),
            F.kll_sketch_agg_double(F.col(measure).cast("double"), sketch_size).alias(
                "sketch"
            ),
            F.max(measure).alias("max_value"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n"),
            F.min("min_value").alias("min_value"),
            *[quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
            F.max("max_value").alias("max_value"),
        )
    )


def approx_distinct_by_period(
    df: DataFrame,
    distinct_cols: Mapping[str, str],
    group_cols: Sequence[str],
    month_col: str,
) -> DataFrame:
    """Compute row counts and approximate distinct counts per group by month, quarter and overall.

    ``distinct_cols`` maps each output column to the input column it counts. The input is scanned
    once into monthly sketches, which are merged for the longer periods. Theta sketches keep the
    smallest hashes, so estimates are unaffected by row order or duplicates.
    """
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    sketches = [
        F.theta_sketch_agg(F.xxhash64(column), _THETA_LG_NOM_ENTRIES).alias(name)
        for name, column in distinct_cols.items()
    ]
    monthly_df = _group_by_merge_bucket(df, *group_cols, month_col).agg(
        F.count("*").alias("rows"), *sketches
    )
    periods = F.array(
        month_label(month_col), quarter_label(month_col), F.lit(ALL_PERIODS)
    )
    return (
        monthly_df.withColumn("period_label", F.explode(periods))
        .groupBy(*group_cols, "period_label")
        .agg(
            F.sum("rows").alias("rows"),
            *[
                F.theta_sketch_estimate(
                    F.theta_union_agg(name, _THETA_LG_NOM_ENTRIES)
                ).alias(name)
                for name in distinct_cols
            ],
        )
    )


def approx_frequent_values(
    df: DataFrame,
    columns: Mapping[str, ColumnLike],
    min_support: float = 0.01,
    error: float = 0.0025,
) -> DataFrame:
    """Find values that make up more than ``min_support`` of a string column's ``n`` non-null rows.

    Counts are accurate to within ``error * n``. There are no false negatives, and no value with
    a relative frequency below ``min_support - 2 * error`` is reported.
    """
    threshold = min_support - error
    # A frequent-items sketch with m counters has a maximum error of 3.5 * n / m.
    num_counters = math.ceil(3.5 / error)
    max_items = math.ceil(1 / (threshold - error))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("column_value"), F.lit(num_counters)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
    )
    top_items = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(max_items)
    )
    return (
        _group_by_merge_bucket(
            unpivot_columns(df, columns).dropna(subset="column_value"), "column_name"
        )
        .agg(F.count("*").alias("n"), sketch.alias("sketch"))
        .groupBy("column_name")
        .agg(F.sum("n").alias("n"), top_items.alias("top"))
        .select(
            "column_name", "n", F.inline("top").alias("column_value", "estimated_rows")
        )
        .filter(F.col("estimated_rows") >= threshold * F.col("n"))
        .select("column_name", "column_value", "n", "estimated_rows")
    )


def _group_by_merge_bucket(df: DataFrame, *group_cols: str) -> GroupedData:
    return df.withColumn("_lot", F.spark_partition_id() % NUM_MERGE_BUCKETS).groupBy(
        *group_cols, "_lot"
    )
