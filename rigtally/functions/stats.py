"""Correlation, significance and error metrics. Undefined results are null and never raise."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rigtally.functions import ColumnLike, as_column
from rigtally.functions.money import nan_to_null


def has_multiple_values(column: ColumnLike) -> Column:
    """Return whether a group's values differ, without the rounding error of a variance check."""
    return F.min(column) < F.max(column)


def share_pct(condition: Column) -> Column:
    """Return the percentage of rows in a group that meet the condition."""
    return F.avg(F.when(condition, 100.0).otherwise(0.0))


def pearson(x: ColumnLike, y: ColumnLike) -> Column:
    """Return Pearson's r over a group's complete pairs, or null if either series is constant."""
    x, y = nan_to_null(x), nan_to_null(y)
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    r = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.when(F.abs(r) > 1, F.signum(r)).otherwise(r),
    )


def pearson_p_value(r: ColumnLike, n: ColumnLike) -> Column:
    """Return the two-sided p-value for a correlation ``r`` over ``n`` pairs.

    The tail probability of Student's t with n - 2 degrees of freedom is the regularized incomplete
    beta function I(1 - r^2; (n - 2) / 2, 1 / 2), computed with Spark's bundled Commons Math.
    """
    r, n = as_column(r), as_column(n)
    tail_probability = F.try_reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        (1 - r) * (1 + r),
        (n - 2) / 2.0,
        F.lit(0.5),
    )
    return (
        F.when(r.isNull(), None)
        .when(n == 2, 1.0)
        .when(F.abs(r) == 1, 0.0)
        .otherwise(tail_probability.cast("double"))
    )


def mean_squared_error(actual: ColumnLike, predicted: ColumnLike) -> Column:
    """Return the mean squared error of a group."""
    return F.avg(F.pow(as_column(actual) - as_column(predicted), 2))


def rmse(actual: ColumnLike, predicted: ColumnLike) -> Column:
    """Return the root mean squared error of a group."""
    return F.sqrt(mean_squared_error(actual, predicted))


def r_squared(actual: ColumnLike, predicted: ColumnLike) -> Column:
    """Return the coefficient of determination (R^2) of a group, which can be negative."""
    unexplained_ratio = F.try_divide(
        mean_squared_error(actual, predicted), F.var_pop(actual)
    )
    return F.when(has_multiple_values(actual), 1 - unexplained_ratio)
