"""Read input tables and validate them against their declared schemas.

An input directory contains each table as ``<name>.parquet`` or ``<name>.csv`` (file or directory).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigtally.schemas import Table
from rigtally.sources import filesystem, row_order
from rigtally.sources.csv_files import (
    DEFAULT_CSV_DIALECT,
    CsvDialect,
    apply_declared_schema,
    read_source_text,
    read_csv_inferred,
)


class SchemaError(ValueError):
    """Raised when an input is missing a required column."""


def locate_table(spark: SparkSession, input_dir: str, table: Table) -> str:
    """Return the table's path in an input directory, preferring Parquet to CSV."""
    for extension in ("parquet", "csv"):
        location = f"{input_dir}/{table.name}.{extension}"
        if filesystem.exists(spark, location):
            return location
    raise FileNotFoundError(
        f"No {table.name}.parquet or {table.name}.csv in {input_dir}"
    )


def validate_columns(
    spark: SparkSession,
    location: str,
    table: Table,
    csv: CsvDialect = DEFAULT_CSV_DIALECT,
) -> None:
    """Raise ``SchemaError`` if a required column is missing, without scanning the data."""
    _require_columns(_read_source(spark, location, table, csv), location, table, None)


def read_table(
    spark: SparkSession,
    location: str,
    table: Table,
    needed: Sequence[str] | None = None,
    *,
    csv: CsvDialect = DEFAULT_CSV_DIALECT,
    lines_before: int = 0,
) -> DataFrame:
    """Read Parquet, or CSV if the location ends in ``.csv``, and cast to the declared types.

    Fails fast if a column in ``needed`` (default: all non-optional columns) is missing.
    Undeclared columns pass through. If ``line_no`` is declared but missing from the CSV, rows are
    numbered from ``lines_before + 1``, ordered by file name and then by position in the file.
    """
    df = _read_source(spark, location, table, csv, lines_before)
    source_types = dict(_require_columns(df, location, table, needed).dtypes)
    casts = {
        field.name: F.col(field.name).cast(field.type)
        for field in table.fields
        if source_types.get(field.name, field.type) != field.type
    }
    return df.withColumns(casts) if casts else df


def load(
    spark: SparkSession,
    input_dir: str,
    table: Table,
    needed: Sequence[str] | None = None,
    *,
    csv: CsvDialect = DEFAULT_CSV_DIALECT,
    lines_before: int = 0,
) -> DataFrame:
    """Read a table from an input directory; see ``read_table``."""
    location = locate_table(spark, input_dir, table)
    return read_table(
        spark, location, table, needed, csv=csv, lines_before=lines_before
    )


def read_inferred(
    spark: SparkSession, location: str, csv: CsvDialect = DEFAULT_CSV_DIALECT
) -> DataFrame:
    """Read a Parquet or CSV table with an inferred schema."""
    if _is_csv(location):
        return read_csv_inferred(spark, location, csv)
    return spark.read.parquet(location)


def _read_source(
    spark: SparkSession,
    location: str,
    table: Table,
    csv: CsvDialect,
    lines_before: int | None = None,
) -> DataFrame:
    """Read source files using the table's column names.

    Row numbering requires an extra pass, so it runs only if ``lines_before`` is given.
    """
    if not _is_csv(location):
        return spark.read.parquet(location)
    raw_df = read_source_text(spark, location, csv)
    if "line_no" not in table.columns or "line_no" in raw_df.columns:
        return apply_declared_schema(raw_df, table, csv)
    if lines_before is None:
        return apply_declared_schema(raw_df, table, csv, F.lit(None).alias("line_no"))
    df = row_order.with_source_row_number(raw_df, "line_no", per_file=False).drop(
        row_order.PATH_COLUMN
    )
    return apply_declared_schema(
        df, table, csv, (F.col("line_no") + lines_before).alias("line_no")
    )


def _require_columns(
    df: DataFrame, location: str, table: Table, needed: Sequence[str] | None
) -> DataFrame:
    if needed is None:
        needed = [field.name for field in table.fields if not field.optional]
    if missing := [name for name in needed if name not in df.columns]:
        raise SchemaError(
            f"{table.name} at {location} lacks the columns: {', '.join(missing)}"
        )
    return df


def _is_csv(location: str) -> bool:
    return location.rstrip("/").endswith(".csv")
