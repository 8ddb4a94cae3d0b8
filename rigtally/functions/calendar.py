"""Fiscal calendar and date arithmetic. All results are independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from rigtally.functions import ColumnLike, as_column
from rigtally.presets import FISCAL_CLOSE_DAY, DateRange

MICROS_PER_DAY = 86_400_000_000


def after_close(time: ColumnLike, close_day: int = FISCAL_CLOSE_DAY) -> Column:
    """Return whether ``time`` falls after its month's fiscal close day."""
    return F.dayofmonth(F.to_date(time)) > close_day


def fiscal_month(time: ColumnLike, close_day: int = FISCAL_CLOSE_DAY) -> Column:
    """Return the first day of the fiscal month. Dates after the close roll into the next month."""
    return F.add_months(month_start(time), after_close(time, close_day).cast("int"))


def in_fiscal_months(
    fiscal_months: DateRange, time: str, close_day: int = FISCAL_CLOSE_DAY
) -> Column:
    """Build a plain range predicate on a ``timestamp_ntz`` column for the given fiscal months."""

    def get_cutoff(month: date) -> Column:
        day_after_close = month.replace(day=1) + timedelta(days=close_day)
        return F.lit(day_after_close.isoformat()).cast("timestamp_ntz")

    in_range = F.col(time).isNotNull()
    if fiscal_months.first is not None:
        in_range &= F.col(time) >= get_cutoff(fiscal_months.first - timedelta(days=1))
    if fiscal_months.last is not None:
        in_range &= F.col(time) < get_cutoff(fiscal_months.last)
    return in_range


def fiscal_timestamp(time: ColumnLike, close_day: int = FISCAL_CLOSE_DAY) -> Column:
    """Shift a timestamp to the first day of its fiscal month, preserving the time of day."""
    offset_days = F.datediff(fiscal_month(time, close_day), F.to_date(time))
    return as_column(time) + F.make_dt_interval(offset_days)


def month_start(time: ColumnLike) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(F.to_date(time), "month")


def days_in_month(date_col: ColumnLike) -> Column:
    """Return the number of days in the calendar month."""
    return F.dayofmonth(F.last_day(date_col))


def cell_months(days: ColumnLike, month: ColumnLike) -> Column:
    """Return operating days as a fraction of the month, which can exceed 1 with multiple crews."""
    return as_column(days) / days_in_month(month)


def month_label(date_col: ColumnLike) -> Column:
    """Format a date as a month label, e.g. ``2024-05``."""
    return F.substring_index(F.to_date(date_col).cast("string"), "-", 2)


def quarter_label(date_col: ColumnLike) -> Column:
    """Format a date as a quarter label, e.g. ``2024Q2``."""
    return F.concat(
        F.year(date_col).cast("string"), F.lit("Q"), F.quarter(date_col).cast("string")
    )


def months_apart(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of calendar months from start to end, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def inclusive_days(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of calendar days from start to end, inclusive."""
    return F.datediff(F.to_date(end), F.to_date(start)).cast("bigint") + 1


def elapsed_micros(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the exact number of microseconds between two ``timestamp_ntz`` values."""
    one_microsecond = F.expr("INTERVAL '0.000001' SECOND")
    return F.call_function("div", as_column(end) - as_column(start), one_microsecond)


def elapsed_days(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the fractional days (86,400 seconds each) between two ``timestamp_ntz`` values."""
    return elapsed_micros(start, end) / MICROS_PER_DAY


def epoch_days(time: ColumnLike) -> Column:
    """Convert a date or ``timestamp_ntz`` to fractional days since 1970-01-01."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return elapsed_days(epoch, as_column(time).cast("timestamp_ntz"))
