"""DuckDB SQL for the exact queries in ``profiles``."""

from rigtally.plans.inputs_sql import nan_to_null
from rigtally.schemas import RAW_TABLES, Field, Table


def _column_profile_sql(table: Table, column_no: int, field: Field) -> str:
    value = nan_to_null(field.name) if field.type == "double" else field.name
    return f"""
    SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, {column_no} AS column_no,
        '{field.type}' AS data_type, count(*) AS row_count, count({value}) AS non_null,
        count(*) - count({value}) AS null_count
    FROM {table.name}
    """


TABLE_PROFILE = "UNION ALL".join(
    _column_profile_sql(table, column_no, field)
    for table in RAW_TABLES
    for column_no, field in enumerate(table.fields, start=1)
)

JOB_TYPE_FREQUENCY = """
SELECT job_type, count(*) AS ticket_rows,
    round_even(10000 * count(*) / (SELECT count(*) FROM tickets), 0) / 100 AS share_pct,
    row_number() OVER (ORDER BY count(*) DESC, job_type)::INT AS rank_no
FROM tickets WHERE job_type IS NOT NULL GROUP BY job_type
"""

TICKET_DIMENSION_VALUES = """
SELECT column_name, column_value, count(*) AS ticket_rows,
    count(*) OVER (PARTITION BY column_name) AS distinct_values
FROM (
    SELECT * EXCLUDE (ticket_id, activity_id, start_ts, end_ts, net_value, received_on) FROM tickets
) UNPIVOT INCLUDE NULLS (column_value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name, column_value
QUALIFY column_value IS NOT NULL
"""
