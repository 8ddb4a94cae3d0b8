"""Read and write CSV files with a header row, doubled-quote escaping and literal backslashes."""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rigtally.functions import named
from rigtally.functions.text import (
    AMOUNT_PATTERN,
    INTEGER_PATTERN,
    MISSING_TOKENS,
    matches,
    null_if_missing,
    parse_timestamp,
)
from rigtally.schemas import Field, Table

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to NUL, which the reader would then strip from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads an unquoted empty field as null regardless of nullValue. Setting nullValue to a
# sentinel that never occurs in the data stops quoted empty strings from becoming null too.
_NULL_SENTINEL = uuid.uuid4().hex


@dataclass(frozen=True)
class CsvDialect:
    """CSV format options for a source system.

    ``time_format`` and ``date_format`` are Spark datetime patterns and default to ISO formats.
    ``multi_line`` allows line breaks in quoted fields, at the cost of one task per file; when it
    is disabled, such records fail the read. Spark auto-detects ``line_end`` if it is unset.
    """

    time_format: str | None = None
    date_format: str | None = None
    multi_line: bool = False
    line_end: str | None = None
    missing_tokens: tuple[str, ...] = MISSING_TOKENS

    def pattern_for(self, field: Field) -> str | None:
        """Return the configured pattern for a date or timestamp field, if any."""
        return {"timestamp_ntz": self.time_format, "date": self.date_format}.get(
            field.format
        )


DEFAULT_CSV_DIALECT = CsvDialect()


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV to a new directory, with nulls as empty fields and empty strings as ``""``.

    A null in a single-column table fails the write: it would be a blank line, which readers skip.
    """
    columns = [
        named(name).cast("string") if type_name == "timestamp_ntz" else named(name)
        for name, type_name in df.dtypes
    ]
    if len(columns) == 1:
        null_error = F.raise_error("A CSV file of one column cannot hold a null")
        columns = [F.coalesce(columns[0], null_error).alias(df.columns[0])]
    df.select(*columns).write.options(**_CSV_OPTIONS).csv(folder)


def read_written_csv(
    spark: SparkSession, folders: list[str], table: Table
) -> DataFrame:
    """Read ``write_csv`` output losslessly, preserving strings such as ``N/A``."""
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        folders,
        schema=StructType([StructField(name, StringType()) for name in table.columns]),
        multiLine=True,
        lineSep="\n",
        nullValue=_NULL_SENTINEL,
        mode="FAILFAST",
    )
    return raw_df.select(
        *[named(field.name).cast(field.type) for field in table.fields]
    )


def rename_to_source_headers(df: DataFrame, table: Table) -> DataFrame:
    """Select the columns that the source system exports and rename them to its CSV headers."""
    return df.select(
        *[F.col(field.name).alias(field.header) for field in table.delivered_fields]
    )


def read_source_text(
    spark: SparkSession, location: str, dialect: CsvDialect
) -> DataFrame:
    """Read a source system export as string columns with their original headers.

    Fails on records with the wrong field count and on files with mismatched headers. Load such
    files with ``operators.deliveries``, which quarantines malformed records.
    """
    # With column pruning enabled, Spark would not detect records with too few fields.
    return spark.read.options(**_CSV_OPTIONS, columnPruning=False).csv(
        location,
        multiLine=dialect.multi_line,
        lineSep=dialect.line_end,
        enforceSchema=False,
        mode="FAILFAST",
    )


def apply_declared_schema(
    raw_df: DataFrame, table: Table, dialect: CsvDialect, *leading_cols: Column
) -> DataFrame:
    """Rename and cast string columns to the table's schema, prepending any ``leading_cols``.

    Columns are matched by header, and undeclared ones pass through as strings. Missing-value
    tokens become null. A value that cannot be cast to its declared type fails the read.
    """
    fields_by_header = {field.header: field for field in table.delivered_fields}
    headers = [name for name, type_name in raw_df.dtypes if type_name == "string"]
    typed_cols = [
        _parse_or_raise(named(name), fields_by_header.get(name, Field(name)), dialect)
        for name in headers
    ]
    return raw_df.select(*leading_cols, *typed_cols)


def read_csv_inferred(
    spark: SparkSession, location: str, dialect: CsvDialect
) -> DataFrame:
    """Read a CSV file and infer its schema, which requires an extra pass over the data.

    A column is inferred as ``bigint`` or ``double`` if all its non-missing values match that type.
    """
    raw_df = read_source_text(spark, location, dialect)
    columns = {
        name: null_if_missing(named(name), dialect.missing_tokens)
        for name in raw_df.columns
    }

    def infer_type(column: Column) -> Column:
        return (
            F.when(F.every(matches(column, INTEGER_PATTERN)), "bigint")
            .when(F.every(matches(column, AMOUNT_PATTERN)), "double")
            .otherwise("string")
        )

    dtypes = raw_df.agg(*map(infer_type, columns.values())).first()
    return raw_df.select(
        *[columns[name].cast(dtype).alias(name) for name, dtype in zip(columns, dtypes)]
    )


def _parse_or_raise(raw_col: Column, field: Field, dialect: CsvDialect) -> Column:
    text = null_if_missing(raw_col, dialect.missing_tokens)
    if field.type == "string":
        return text.alias(field.name)
    pattern = dialect.pattern_for(field)
    parsed = (parse_timestamp(text, pattern) if pattern else text).try_cast(field.type)
    error_msg = F.concat(
        F.lit(f"Unreadable {field.type} in column '{field.header}': "), text
    )
    return F.when(text.isNotNull(), F.coalesce(parsed, F.raise_error(error_msg))).alias(
        field.name
    )
