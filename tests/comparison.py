"""Helpers for comparing Spark results with DuckDB results or expected rows."""

import importlib
import math
from pathlib import Path

import duckdb

from rigtally.plans.catalog import QUERIES
from rigtally.schemas import EXPORT_LINES, RAW_TABLES

SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def load_reference_sql(name):
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    sql_module = importlib.import_module(f"{QUERIES[name].__module__}_sql")
    return getattr(sql_module, name.upper(), None)


def run_sql(input_dir, sql):
    """Run SQL in DuckDB over the tables in ``input_dir`` and return the dtypes and rows."""
    with duckdb.connect() as connection:
        for table in (*RAW_TABLES, EXPORT_LINES):
            path = Path(input_dir, f"{table.name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table.name)
        result = connection.sql(sql)
        types = [SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(df, input_dir, sql):
    dtypes, expected = run_sql(input_dir, sql)
    assert df.dtypes == dtypes
    assert_same_rows(df.collect(), expected)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert rows match in any order, with floats within 1e-9 relative or ``tolerance`` absolute."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, (int, float)):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance)
    return a == b


def _sort_key(row):
    numbers = [value for value in row if isinstance(value, (int, float))]
    non_numeric = [repr(value) for value in row if not isinstance(value, (int, float))]
    return non_numeric, [
        (math.isnan(n), 0 if math.isnan(n) else round(n, 5)) for n in numbers
    ]
