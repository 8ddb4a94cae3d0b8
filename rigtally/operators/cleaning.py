"""Fill missing values and filter tables to the rows in scope."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigtally.functions import named
from rigtally.functions.calendar import in_fiscal_months
from rigtally.functions.money import nan_to_null
from rigtally.presets import BUSINESS_LINE, GL_CATEGORY, UNKNOWN, DateRange
from rigtally.schemas import TICKETS


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, dtype in df.dtypes if dtype == "string"]


def fill_missing_text(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Fill nulls with ``Unknown`` in the given string columns that exist (default: all)."""
    string_cols = text_columns(df)
    fill_cols = (
        string_cols
        if columns is None
        else [name for name in columns if name in string_cols]
    )
    return df.withColumns(
        {name: F.coalesce(named(name), F.lit(UNKNOWN)) for name in fill_cols}
    )


def fill_missing_numbers(df: DataFrame) -> DataFrame:
    """Replace null and NaN with 0 in every numeric column."""
    return df.fillna(0)


def clean_tickets(tickets: DataFrame) -> DataFrame:
    """Fill missing text and amounts so grouping drops no tickets. Timestamps are unchanged."""
    return fill_missing_numbers(fill_missing_text(tickets, TICKETS.text_columns))


def in_ledger_scope(
    business_line: str = BUSINESS_LINE, gl_category: str = GL_CATEGORY
) -> Column:
    """Return a predicate for ledger lines with exactly this business line and GL category."""
    return (F.col("business_line") == business_line) & (
        F.col("gl_category") == gl_category
    )


def filter_ledger_scope(
    ledger: DataFrame,
    business_line: str = BUSINESS_LINE,
    gl_category: str = GL_CATEGORY,
) -> DataFrame:
    """Filter the ledger to one business line and GL category, by default those tickets post to."""
    return ledger.filter(in_ledger_scope(business_line, gl_category))


def clean_ledger(ledger: DataFrame) -> DataFrame:
    """Fill missing text. Missing revenue becomes null, not 0, because it is a model target."""
    return fill_missing_text(ledger).withColumn("revenue", nan_to_null("revenue"))


def in_slice(
    geounits: Sequence[str] | None, date_column: str, date_range: DateRange
) -> Column:
    """Return a geounit and date range predicate. ``geounits=None`` matches any non-null geounit."""
    geounit = F.col("geounit")
    in_geounits = geounit.isNotNull() if geounits is None else geounit.isin(*geounits)
    return in_geounits & date_range.contains(date_column)


def ticket_in_slice(geounits: Sequence[str] | None, fiscal_months: DateRange) -> Column:
    """Return a predicate for tickets that feed the facts of these geounits and fiscal months.

    The predicate uses the stored columns so that it can be pushed down to the scan.
    """
    in_period = in_fiscal_months(fiscal_months, "end_ts")
    if geounits is None:
        return in_period
    geounit = F.col("geounit")
    return in_period & (
        geounit.isin(*geounits) | (geounit.isNull() & F.lit(UNKNOWN in geounits))
    )
