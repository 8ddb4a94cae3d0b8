"""Table profiling: shape, null counts, summary statistics and value frequencies."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StructField, TimestampNTZType

from rigtally.functions import ColumnLike, as_column, named
from rigtally.functions.calendar import epoch_days
from rigtally.functions.money import nan_to_null
from rigtally.operators.ordering import with_ordered_sums
from rigtally.sources.literals import create_literal_df
from rigtally.sources.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_STATISTIC_COLUMNS = ("mean_value", "std_value", "min_value", *QUARTILES, "max_value")


def unpivot_columns(
    rows: DataFrame,
    columns: Sequence[str] | Mapping[str, ColumnLike],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot columns into ``column_name`` and ``column_value`` for single-pass aggregation."""
    if not isinstance(columns, Mapping):
        columns = {name: named(name) for name in columns}
    if not columns:
        # stack() requires at least one column, so use a placeholder to get the result schema.
        return unpivot_columns(rows, {"": F.lit("")}, keep).limit(0)
    stack_args = [
        arg
        for name, value in columns.items()
        for arg in (F.lit(name), as_column(value))
    ]
    stacked = F.stack(F.lit(len(columns)), *stack_args).alias(
        "column_name", "column_value"
    )
    return rows.select(*keep, stacked)


def profile_columns(rows: DataFrame) -> Column:
    """Return an array aggregate of each column's name, position, type and null counts."""

    def build_column_profile(column_no: int, field: StructField) -> Column:
        non_null_count = F.count(_as_numeric_or_placeholder(field))
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(column_no).alias("column_no"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
            non_null_count.alias("non_null"),
            (F.count("*") - non_null_count).alias("null_count"),
        )

    return F.array(
        *[build_column_profile(*entry) for entry in enumerate(rows.schema, start=1)]
    )


def profile(rows: DataFrame) -> DataFrame:
    """Return one row per column with its position, type and null counts, in a single pass."""
    return rows.agg(profile_columns(rows).alias("profiles")).select(
        F.inline("profiles")
    )


def summarize(rows: DataFrame) -> DataFrame:
    """Compute ``profile`` plus exact statistics for numeric and temporal columns in one pass.

    Dates and timestamps are expressed as days since the Unix epoch.
    """
    fields = dict(enumerate(rows.schema, start=1))
    # Column 0 is a non-null constant, so its count is the total row count.
    value_exprs = {"0": F.lit(0.0)} | {
        str(column_no): _as_numeric_or_placeholder(field)
        for column_no, field in fields.items()
    }
    counts_df = value_counts(
        rows.select(*value_exprs.values()).toDF(*value_exprs), list(value_exprs)
    )
    stats_df = describe_counts(counts_df).withColumn(
        "column_no", F.col("measure").cast("int")
    )
    column_metadata = [
        (
            field.name,
            column_no,
            field.dataType.simpleString(),
            _as_number(field) is not None,
        )
        for column_no, field in fields.items()
    ]
    metadata_df = create_literal_df(
        rows.sparkSession,
        [(None, 0, None, False), *column_metadata],
        "column_name string, column_no int, data_type string, is_number boolean",
    )
    non_null_count = F.zeroifnull("n")
    row_count = F.max(non_null_count).over(Window.partitionBy())
    return (
        metadata_df.join(F.broadcast(stats_df), "column_no", "left")
        .select(
            "column_name",
            "column_no",
            "data_type",
            row_count.alias("row_count"),
            non_null_count.alias("non_null"),
            (row_count - non_null_count).alias("null_count"),
            *[
                F.when(F.col("is_number"), F.col(name)).alias(name)
                for name in _STATISTIC_COLUMNS
            ],
        )
        .filter(F.col("column_no") > 0)
        .orderBy("column_no")
    )


def describe_small_groups(
    rows: DataFrame, measures: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute exact summary statistics for groups of bounded size, such as a geounit's months."""
    value = F.col("value")
    return (
        _unpivot_measures(rows, measures, group_cols)
        .groupBy(*group_cols, "measure")
        .agg(F.count(value).alias("n"), *_statistic_exprs(value))
    )


def describe(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute exact count, mean, sample stddev, min, max and interpolated quartiles for any table.

    Dates and timestamps are expressed as days since the Unix epoch and have a null stddev.
    A measure with no values still gets an output row.
    """
    temporal_cols = [
        name
        for name in measures
        if not isinstance(rows.schema[name].dataType, NumericType)
    ]
    measures_df = create_literal_df(
        rows.sparkSession, [(name,) for name in measures], "measure string"
    )
    return (
        measures_df.join(
            F.broadcast(describe_counts(value_counts(rows, measures))),
            "measure",
            "left",
        )
        .withColumn("n", F.coalesce("n", F.lit(0)))
        .withColumn(
            "std_value",
            F.when(~F.col("measure").isin(temporal_cols), F.col("std_value")),
        )
    )


def value_counts(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the row count (``weight``) for each non-missing ``value`` of each ``measure``."""
    return (
        _unpivot_measures(rows, measures)
        .filter(F.col("value").isNotNull())
        .groupBy("measure", "value")
        .agg(F.count("*").alias("weight"))
    )


def describe_counts(counts_df: DataFrame) -> DataFrame:
    """Compute exact summary statistics from the output of ``value_counts``.

    Spark's ``percentile`` collects every distinct value in one task. To avoid that, compute
    cumulative counts in sort order and interpolate each quartile between its two adjacent values.
    """
    value = F.col("value")
    weight = F.col("weight")
    n = F.col("n")
    cumulative_df = with_ordered_sums(
        counts_df,
        order_by=["value"],
        running={"end": weight},
        totals={"n": weight, "sum": value * weight},
        by=["measure"],
    )
    sum_of_squares = F.sum(weight * F.pow(value - F.col("sum") / n, 2))
    # A single distinct value has exactly zero variance, regardless of rounding error in the mean.
    sum_of_squares = F.when(F.count("*") > 1, sum_of_squares).otherwise(0.0)
    return cumulative_df.groupBy("measure", "n").agg(
        (F.sum(value * weight) / n).alias("mean_value"),
        F.sqrt(F.try_divide(sum_of_squares, n - 1)).alias("std_value"),
        F.min(value).alias("min_value"),
        *[
            quantile_from_counts(value, F.col("end"), n, q).alias(name)
            for name, q in QUARTILES.items()
        ],
        F.max(value).alias("max_value"),
    )


def quantile_from_counts(
    value: Column, cumulative_count: Column, n: Column, q: float
) -> Column:
    """Return an aggregate expression for the interpolated quantile ``q`` of ``n`` values.

    Expects one row per distinct value. ``cumulative_count`` includes the current row's count,
    and ``n`` must be a grouping column.
    """
    position = q * (n - 1)
    lower = F.min(F.when(cumulative_count > F.floor(position), value))
    upper = F.min(F.when(cumulative_count > F.ceil(position), value))
    return lower + F.nanvl(upper - lower, F.lit(0.0)) * (position - F.floor(position))


def frequency(rows: DataFrame, column: str, count_name: str = "rows") -> DataFrame:
    """Return the row count, percentage and descending frequency rank of each non-null value.

    Percentages are relative to all rows, including nulls, and are rounded half to even.
    """
    count = F.col(count_name)
    ranked_df = with_ordered_sums(
        rows.groupBy(column).agg(F.count("*").alias(count_name)),
        order_by=[F.col(column).isNull(), count.desc(), column],
        running={"rank_no": F.lit(1)},
        totals={"all_rows": count},
    )
    return ranked_df.filter(F.col(column).isNotNull()).select(
        column,
        count,
        (F.rint(count * 10_000.0 / F.col("all_rows")) / 100).alias("share_pct"),
        F.col("rank_no").cast("int"),
    )


def distinct_values(
    rows: DataFrame, columns: Sequence[str], count_name: str = "rows"
) -> DataFrame:
    """Return each string column's non-null values and its distinct count, which includes null."""
    counts_df = materialize(
        unpivot_columns(rows, columns)
        .groupBy("column_name", "column_value")
        .agg(F.count("*").alias(count_name))
    )
    cardinality_df = counts_df.groupBy("column_name").agg(
        F.count("*").alias("distinct_values")
    )
    return counts_df.dropna(subset="column_value").join(
        F.broadcast(cardinality_df), "column_name"
    )


def _as_number(field: StructField) -> Column | None:
    if isinstance(field.dataType, NumericType):
        return nan_to_null(named(field.name).cast("double"))
    if isinstance(field.dataType, (DateType, TimestampNTZType)):
        return epoch_days(named(field.name))
    return None


def _as_numeric_or_placeholder(field: StructField) -> Column:
    """Convert a column to numeric, using null for missing values and 0 for unsupported types."""
    numeric_expr = _as_number(field)
    return (
        F.when(named(field.name).isNotNull(), 0.0)
        if numeric_expr is None
        else numeric_expr
    )


def _unpivot_measures(
    rows: DataFrame, measures: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    numeric_exprs = {name: _as_number(rows.schema[name]) for name in measures}
    if unsupported_cols := [
        name for name, expr in numeric_exprs.items() if expr is None
    ]:
        raise TypeError(
            f"Neither numbers nor zoneless times: {', '.join(unsupported_cols)}"
        )
    return unpivot_columns(rows, numeric_exprs, group_cols).toDF(
        *group_cols, "measure", "value"
    )


def _statistic_exprs(value: Column) -> list[Column]:
    quartiles = F.percentile(value, list(QUARTILES.values()))
    return [
        F.avg(value).alias("mean_value"),
        F.stddev_samp(value).alias("std_value"),
        F.min(value).alias("min_value"),
        *[quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
        F.max(value).alias("max_value"),
    ]
