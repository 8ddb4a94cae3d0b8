"""Aggregation, rounding and formatting of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rigtally.functions import ColumnLike, as_column


def nan_to_null(amount: ColumnLike) -> Column:
    """Replace NaN with null."""
    return F.nanvl(amount, F.lit(None).cast("double"))


def total(amount: ColumnLike) -> Column:
    """Sum a column, ignoring null and NaN. Returns 0 if there are no values."""
    return F.coalesce(F.sum(nan_to_null(amount)), F.lit(0.0))


def money_total(amount: ColumnLike) -> Column:
    """Sum a column like ``total``, but exactly for whole-cent amounts.

    Whole cents are integers, which doubles add without error up to 90 trillion dollars. The sum
    is therefore independent of row order, and a credit note offsets its charge to exactly 0.
    Fractional cents are summed separately and added back.
    """
    dollars = as_column(amount).cast("double")
    cents = F.rint(dollars * 100)
    return total(cents) / 100 + total(dollars - cents / 100)


def round_even(value: ColumnLike, decimals: int = 2) -> Column:
    """Scale, round half to even and scale back. The result is never negative zero."""
    scale = 10.0**decimals
    return F.rint(as_column(value) * scale) / scale + 0.0


def percent(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is 0."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def percent_difference(value: ColumnLike, base: ColumnLike) -> Column:
    """Return the percentage change from ``base`` to ``value``, or null if ``base`` is 0."""
    return percent(as_column(value) - as_column(base), base)


def format_dollars(amount: ColumnLike) -> Column:
    """Format an amount as dollars, e.g. ``$1,234.50`` or ``$-7.00``."""
    return F.concat(F.lit("$"), F.format_number(round_even(amount), 2))


def format_percent(value: ColumnLike) -> Column:
    """Format a percentage with two decimal places, e.g. ``-12.50%``."""
    return F.concat(
        round_even(value).try_cast("decimal(38,2)").cast("string"), F.lit("%")
    )
