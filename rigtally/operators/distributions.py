"""Histograms and kernel density estimates for distribution charts."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rigtally.operators.profiling import describe_counts, value_counts
from rigtally.sources.scratch import materialize

GRID_POINTS = 200
MIN_DENSITY = 1e-12

# Truncation radius in bandwidths. Beyond it, a Gaussian kernel is below 1e-31 of its peak.
_KERNEL_CUTOFF = 12

_INTEGER_DECIMAL_TYPE = "decimal(24,0)"


def compute_histogram(
    df: DataFrame,
    measures: Sequence[str],
    ticks_per_unit: Mapping[str, int] | None = None,
) -> DataFrame:
    """Count rows in equal-width bins over each measure's range, omitting empty bins.

    The bin count is the larger of the Sturges and Freedman-Diaconis estimates. A value on an edge
    goes to the upper bin. Bin assignment is exact for integer columns, so pass durations as
    integer ticks and use ``ticks_per_unit`` to report the edges in larger units.
    """
    integer_cols = [
        name for name in measures if isinstance(df.schema[name].dataType, IntegralType)
    ]
    unit = F.lit(1.0)
    for name, ticks in (ticks_per_unit or {}).items():
        unit = F.when(F.col("measure") == name, ticks).otherwise(unit)
    counts = materialize(value_counts(df, measures))
    bins = describe_counts(counts).select("measure", *_bin_layout_exprs(unit))
    offset = F.col("value") - F.col("low")
    span = F.col("span")
    bin_count = F.col("bin_count")
    exact_index = F.call_function(
        "div",
        offset.cast(_INTEGER_DECIMAL_TYPE) * bin_count,
        span.cast(_INTEGER_DECIMAL_TYPE),
    )
    approx_index = F.floor(offset * bin_count / span)
    bin_index = F.when(F.col("measure").isin(integer_cols), exact_index).otherwise(
        approx_index
    )

    def bin_edge(index: Column) -> Column:
        return (F.col("low") + span * index / bin_count) / unit

    return (
        counts.join(F.broadcast(bins), "measure")
        .withColumn("bin_no", F.least(bin_index + 1, bin_count))
        .groupBy("measure", "bin_no", "bin_count", "low", "span")
        .agg(
            bin_edge(F.col("bin_no") - 1).alias("lower_edge"),
            bin_edge(F.col("bin_no")).alias("upper_edge"),
            F.sum("weight").alias("rows"),
        )
        .drop("low", "span")
    )


def density(
    df: DataFrame, measures: Sequence[str], num_points: int = GRID_POINTS
) -> DataFrame:
    """Estimate each measure's Gaussian kernel density on a uniform grid, using Scott's rule.

    Each distinct value contributes only to grid points within the kernel cutoff, and contributions
    are partially aggregated before the shuffle. A constant measure produces no rows.
    """
    value = F.col("value")
    weight = F.col("weight")
    bandwidth = F.col("bandwidth")
    counts = materialize(value_counts(df, measures))
    grids = _build_density_grids(counts, num_points)

    def grid_position(offset: Column) -> Column:
        return (value + offset - F.col("low")) / F.col("step")

    first_point = F.greatest(
        F.floor(grid_position(-_KERNEL_CUTOFF * bandwidth)), F.lit(0)
    )
    last_point = F.least(
        F.ceil(grid_position(_KERNEL_CUTOFF * bandwidth)), F.lit(num_points - 1)
    )
    kernel_points = counts.join(F.broadcast(grids), "measure").withColumn(
        "point", F.explode(F.sequence(first_point, last_point))
    )
    all_points = grids.withColumn(
        "point", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
    )

    grid_value = F.col("low") + F.col("point") * F.col("step")
    kernel = F.exp(-0.5 * F.pow((grid_value - value) / bandwidth, 2)) / math.sqrt(
        2 * math.pi
    )
    estimate = F.sum(weight * kernel / (F.col("n") * bandwidth))
    return (
        kernel_points.unionByName(all_points, allowMissingColumns=True)
        .groupBy("measure", (F.col("point") + 1).cast("int").alias("point_no"))
        .agg(
            F.max(grid_value).alias("grid_value"),
            F.max(bandwidth).alias("bandwidth"),
            F.when(estimate >= MIN_DENSITY, estimate).otherwise(0.0).alias("density"),
        )
    )


def _bin_layout_exprs(unit: Column) -> list[Column]:
    n, low = F.col("n"), F.col("min_value")
    span = F.col("max_value") - low
    iqr = F.col("p75") - F.col("p25")
    # The bit length of n - 1 gives ceil(log2(n)) without floating-point error at powers of two.
    sturges = F.length(F.bin(n - 1)) + 1
    freedman_diaconis = F.ceil(F.try_divide(span * F.cbrt(n), 2 * iqr))
    is_constant = span == 0
    return [
        F.when(is_constant, low - unit / 2).otherwise(low).alias("low"),
        F.when(is_constant, unit).otherwise(span).alias("span"),
        F.when(is_constant, 1)
        .otherwise(F.greatest(sturges, freedman_diaconis))
        .alias("bin_count"),
    ]


def _build_density_grids(counts: DataFrame, num_points: int) -> DataFrame:
    value = F.col("value")
    weight = F.col("weight")
    n = F.sum("weight")
    means = counts.groupBy("measure").agg((F.sum(value * weight) / n).alias("mean"))
    variance = F.try_divide(F.sum(weight * F.pow(value - F.col("mean"), 2)), n - 1)
    return (
        counts.join(F.broadcast(means), "measure")
        .groupBy("measure")
        .agg(
            n.alias("n"),
            F.min(value).alias("low"),
            ((F.max(value) - F.min(value)) / (num_points - 1)).alias("step"),
            (F.sqrt(variance) * F.pow(n, -0.2)).alias("bandwidth"),
        )
        .filter(F.col("step") > 0)
    )
