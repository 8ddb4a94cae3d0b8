"""DuckDB SQL for the queries in ``deliveries``."""

from rigtally.plans.inputs_sql import FACTS, nan_to_null
from rigtally.schemas import (
    CAPACITY,
    JOURNAL,
    LEDGER,
    RAW_TABLES,
    TICKETS,
    Field,
    Table,
)

_NULL_TOKENS = "('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None')"
_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_AMOUNT_PATTERN = "-?[0-9]+([.][0-9]+)?"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + "( ([01][0-9]|2[0-3])(:[0-5][0-9]){2})?"

# Maps each field format to its validation regex and SQL conversion template.
_FORMATS = {
    "double": (_AMOUNT_PATTERN, "try_cast({} AS DOUBLE)"),
    "date": (_DATE_PATTERN, "try_cast({} AS DATE)"),
    "timestamp_ntz": (_TIMESTAMP_PATTERN, "try_cast({} AS TIMESTAMP)"),
    "year_month": ("[0-9]{4}/[0-9]{1,2}", "try_strptime({}, '%Y/%m')::DATE"),
}

_RECORD_CTES = f"""
split AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY feed, file_name) AS is_header,
        CASE WHEN line <> '' AND regexp_full_match(line, '({_FIELD_PATTERN})(,({_FIELD_PATTERN}))*') THEN [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || line, ',({_FIELD_PATTERN})', 1)
        ] END AS fields
    FROM export_lines
),
headers AS (SELECT feed, file_name, fields AS names FROM split WHERE is_header),
records AS (
    SELECT feed, file_name, line_no, line, names,
        coalesce(len(fields) = len(names), false) AS sound,
        [CASE WHEN field NOT IN {_NULL_TOKENS} THEN field END FOR field IN fields] AS texts
    FROM split JOIN headers USING (feed, file_name)
    WHERE NOT is_header AND line <> ''
)
"""


def _text(field: Field) -> str:
    return f"texts[list_position(names, '{field.header}')]"


def _parse_field_sql(field: Field) -> str:
    if field.format not in _FORMATS:
        return _text(field)
    pattern, conversion = _FORMATS[field.format]
    text = _text(field)
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {conversion.format(text)} END"


def _classified_records_sql(table: Table) -> str:
    typed_fields = [
        field for field in table.delivered_fields if field.format in _FORMATS
    ]
    has_parse_error = " OR ".join(
        f"({_text(f)} IS NOT NULL AND {_parse_field_sql(f)} IS NULL)"
        for f in typed_fields
    )
    return f"""
    SELECT feed, file_name, line_no, line,
        {", ".join(f"{_parse_field_sql(field)} AS {field.name}" for field in table.delivered_fields)},
        CASE WHEN list_has_all(names, {[field.header for field in typed_fields]}) IS NOT TRUE
                THEN 'missing_column'
            WHEN NOT sound THEN 'malformed'
            WHEN {has_parse_error} THEN 'bad_value'
            ELSE 'accepted' END AS outcome
    FROM records WHERE feed = '{table.name}'
    """


def _accepted_records_sql(table: Table) -> str:
    return f"""
    WITH {_RECORD_CTES}
    SELECT * EXCLUDE (feed, line, outcome) FROM ({_classified_records_sql(table)}) WHERE outcome = 'accepted'
    """


_OUTCOMES = " UNION ALL ".join(
    f"SELECT feed, file_name, line_no, line, outcome FROM ({_classified_records_sql(table)})"
    for table in RAW_TABLES
)

TICKET_CSV_LOAD = _accepted_records_sql(TICKETS)
JOURNAL_CSV_LOAD = _accepted_records_sql(JOURNAL)
LEDGER_CSV_LOAD = _accepted_records_sql(LEDGER)
CAPACITY_CSV_LOAD = _accepted_records_sql(CAPACITY)

EXPORT_VALIDATION = f"""
WITH {_RECORD_CTES}
SELECT feed, file_name, count(outcome) AS records,
    count(*) FILTER (outcome = 'accepted') AS accepted,
    count(*) FILTER (outcome = 'missing_column') AS missing_column,
    count(*) FILTER (outcome = 'malformed') AS malformed,
    count(*) FILTER (outcome = 'bad_value') AS bad_value
FROM headers LEFT JOIN ({_OUTCOMES}) USING (feed, file_name)
WHERE feed IN ('tickets', 'journal', 'ledger', 'capacity')
GROUP BY feed, file_name
"""

REJECTED_RECORDS = f"""
WITH {_RECORD_CTES}
SELECT feed, file_name, line_no, outcome AS reason, line
FROM ({_OUTCOMES}) WHERE outcome <> 'accepted'
"""

EXPORT_SCHEMA_INFERENCE = f"""
WITH {_RECORD_CTES}
SELECT feed, file_name, column_no::INT AS column_no, header_name,
    CASE WHEN count(line_no) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(coalesce(texts[column_no], ''), '-?[0-9]{{1,18}}'))
            THEN 'bigint'
        WHEN bool_and(regexp_full_match(coalesce(texts[column_no], '0'), '{_AMOUNT_PATTERN}')) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(line_no) AS records, count(texts[column_no]) AS non_null
FROM (
    SELECT feed, file_name, unnest(names) AS header_name, generate_subscripts(names, 1) AS column_no
    FROM headers
)
LEFT JOIN (SELECT * FROM records WHERE sound) USING (feed, file_name)
GROUP BY 1, 2, 3, 4
"""

EXPORTS_TO_FACTS = f"""
WITH tickets AS ({TICKET_CSV_LOAD}),
journal AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY file_name, line_no) AS line_no)
    FROM ({JOURNAL_CSV_LOAD})
)
{FACTS}
"""

_ROUND_TRIP_TEXT_EXPRS = [
    f"if({name} IN {_NULL_TOKENS}, NULL, {name}) AS {name}"
    for name in TICKETS.text_columns
]

TICKET_CSV_ROUND_TRIP = f"""
SELECT {", ".join(_ROUND_TRIP_TEXT_EXPRS)}, start_ts, end_ts, {nan_to_null("net_value")} AS net_value
FROM tickets
"""
