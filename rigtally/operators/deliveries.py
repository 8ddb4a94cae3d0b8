"""Parse the lines of delivered CSV files into typed records.

Deliveries have schema drift (reordered, extra or missing columns) and malformed lines. Each file is
therefore parsed using its own header, and every record gets an ``outcome`` instead of failing the
load. The input schema is ``schemas.EXPORT_LINES``; a file's lowest-numbered line is its header.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigtally.functions import text
from rigtally.operators.joins import lookup_join
from rigtally.schemas import Field, Table
from rigtally.sources.csv_files import DEFAULT_CSV_DIALECT, CsvDialect
from rigtally.sources.scratch import materialize

# Outcomes in order of precedence: the file lacks a time, month or amount column; the quoting is
# invalid or the field count differs from the header; a value fails to parse; the record is valid.
MISSING_COLUMN = "missing_column"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"
ACCEPTED = "accepted"

_FILE_KEY = ("feed", "file_name")
_PARSERS = {
    "double": text.parse_amount,
    "date": text.parse_date,
    "timestamp_ntz": text.parse_timestamp,
    "year_month": text.parse_year_month,
}


def build_record_table(table: Table) -> Table:
    """Build the table schema for a feed's classified records, partitioned by outcome."""
    value_fields = [
        Field(field.name, "date" if field.format == "year_month" else field.type)
        for field in table.delivered_fields
    ]
    return Table(
        f"{table.name}_records",
        (
            Field("file_name"),
            Field("line_no", "bigint"),
            *value_fields,
            Field("line"),
            Field("outcome"),
        ),
        partition_by=("outcome",),
    )


def classify_records(
    lines: DataFrame, table: Table, dialect: CsvDialect = DEFAULT_CSV_DIALECT
) -> DataFrame:
    """Parse and classify each record of the table's feed. Rejected records keep their raw line."""
    lines = lines.filter(F.col("feed") == table.name)
    return _parse_and_classify(lines, _parse_file_headers(lines), table, dialect)


def accepted(records: DataFrame) -> DataFrame:
    """Return the accepted records with their typed values, file name and line number."""
    return records.filter(F.col("outcome") == ACCEPTED).drop("line", "outcome")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the file name, line number, reason and raw line of each rejected record."""
    return records.filter(F.col("outcome") != ACCEPTED).select(
        "file_name", "line_no", F.col("outcome").alias("reason"), "line"
    )


def get_all_rejected_records(lines: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Union ``get_rejected_records`` across the tables' feeds, adding a ``feed`` column."""
    headers = _parse_file_headers(lines)
    rejected_dfs = [
        get_rejected_records(_parse_and_classify(lines, headers, table)).select(
            F.lit(table.name).alias("feed"), "*"
        )
        for table in tables
    ]
    return reduce(DataFrame.unionByName, rejected_dfs)


def validate_files(lines: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Count the records in each file of the tables' feeds, in total and by outcome."""
    headers = _parse_file_headers(
        lines.filter(F.col("feed").isin([table.name for table in tables]))
    )
    outcome_dfs = [
        _parse_and_classify(lines, headers, table).select(
            F.lit(table.name), "file_name", "outcome"
        )
        for table in tables
    ]
    # Add a null-outcome row per file so that files with no records still appear in the result.
    files = headers.select(*_FILE_KEY, F.lit(None).cast("string").alias("outcome"))
    return (
        reduce(DataFrame.union, outcome_dfs, files)
        .groupBy(*_FILE_KEY)
        .agg(
            F.count("outcome").alias("records"),
            *[
                F.count_if(F.col("outcome") == outcome).alias(outcome)
                for outcome in (ACCEPTED, MISSING_COLUMN, MALFORMED, BAD_VALUE)
            ],
        )
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file from its well-formed records.

    Integer columns with missing values are inferred as ``double``, and dates as ``string``.
    """
    headers = _parse_file_headers(lines)
    header_names = headers.select(
        *_FILE_KEY, F.posexplode("names").alias("place", "header_name")
    )
    value = F.col("value")
    column_stats = (
        _split_records(lines, headers)
        .select(
            *_FILE_KEY,
            F.posexplode(F.when(_is_well_formed(), F.col("fields"))).alias(
                "place", "raw"
            ),
        )
        .withColumn("value", text.null_if_missing("raw"))
        .withColumn("number", F.when(text.matches(value, text.AMOUNT_PATTERN), value))
        .groupBy(*_FILE_KEY, "place")
        .agg(
            F.count("*").alias("records"),
            F.count(value).alias("non_null"),
            F.count("number").alias("numbers"),
            F.count_if(text.matches("number", text.INTEGER_PATTERN)).alias("integers"),
        )
    )
    inferred_type = (
        F.when(F.col("integers") == F.col("records"), "bigint")
        .when(F.col("numbers") == F.col("non_null"), "double")
        .otherwise("string")
    )
    return header_names.join(column_stats, [*_FILE_KEY, "place"], "left").select(
        *_FILE_KEY,
        (F.col("place") + 1).alias("column_no"),
        "header_name",
        inferred_type.alias("inferred_type"),
        *[F.zeroifnull(name).alias(name) for name in ("records", "non_null")],
    )


def _parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's line count and header ``names`` (empty if the header is invalid)."""
    header_names = F.transform(
        text.split_record(F.nullif("header", F.lit(""))), text.unescape
    )
    return materialize(
        lines.groupBy(*_FILE_KEY)
        .agg(
            F.count("*").alias("line_count"),
            F.min("line_no").alias("header_no"),
            F.min_by("line", "line_no").alias("header"),
        )
        .withColumn("names", F.coalesce(header_names, F.array()))
        .drop("header")
    )


def _split_records(
    lines: DataFrame, headers: DataFrame, *layout_cols: Column
) -> DataFrame:
    """Split non-empty data lines into ``fields`` and attach their file's ``layout_cols``."""
    layouts = headers.select(
        *_FILE_KEY, "header_no", F.size("names").alias("width"), *layout_cols
    )
    line_counts = headers.select(*_FILE_KEY, "line_count")
    return (
        lookup_join(
            lines.filter(F.col("line") != ""),
            layouts,
            _FILE_KEY,
            "inner",
            key_rows=line_counts,
        )
        .filter(F.col("line_no") > F.col("header_no"))
        .withColumn("fields", text.split_record("line"))
    )


def _parse_and_classify(
    lines: DataFrame,
    headers: DataFrame,
    table: Table,
    dialect: CsvDialect = DEFAULT_CSV_DIALECT,
) -> DataFrame:
    fields = table.delivered_fields
    parsed_names = [field.name for field in fields if field.format in _PARSERS]
    index_exprs, raw_exprs, value_exprs = [], {}, {}
    for field in fields:
        index_col = f"{field.name}_place"
        raw_col = f"{field.name}_text"
        index_exprs.append(
            (F.array_position("names", field.header) - 1).cast("int").alias(index_col)
        )
        raw_exprs[raw_col] = text.null_if_missing(
            text.unescape(F.get("fields", index_col)), dialect.missing_tokens
        )
        if pattern := dialect.pattern_for(field):
            value_exprs[field.name] = text.parse_timestamp(raw_col, pattern).cast(
                field.type
            )
        else:
            value_exprs[field.name] = _PARSERS.get(field.format, F.col)(raw_col)

    missing_column_checks = [F.col(f"{name}_place") < 0 for name in parsed_names]
    bad_value_checks = [
        F.col(f"{name}_text").isNotNull() & F.col(name).isNull()
        for name in parsed_names
    ]
    outcome = (
        F.when(reduce(or_, missing_column_checks), MISSING_COLUMN)
        .when(~_is_well_formed(), MALFORMED)
        .when(reduce(or_, bad_value_checks), BAD_VALUE)
        .otherwise(ACCEPTED)
    )
    in_feed = F.col("feed") == table.name
    return (
        _split_records(lines.filter(in_feed), headers.filter(in_feed), *index_exprs)
        .withColumns(raw_exprs)
        .withColumns(value_exprs)
        # Wrap the outcome in a generator to block predicate pushdown. Otherwise, filters on it
        # would split and parse the line again for every column they reference.
        .withColumn("outcome", F.explode(F.array(outcome)))
        .withColumn("line", F.when(F.col("outcome") != ACCEPTED, F.col("line")))
        .select(*build_record_table(table).columns)
    )


def _is_well_formed() -> Column:
    return F.array_size("fields").eqNullSafe(F.col("width"))
