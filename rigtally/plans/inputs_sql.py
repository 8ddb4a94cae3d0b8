"""DuckDB SQL for derived tables and expressions shared by multiple queries."""

DIMENSIONS = """geounit, country, job_group, job_type, billing_account, rig_name, rig_type,
    rig_environment, well_type, well_environment"""

FACT_KEYS = f"fiscal_month, {DIMENSIONS}"

# Fiscal months end on the 25th, so subtract 25 days, truncate to the month and add one month.
FISCAL_MONTH = "(date_trunc('month', end_ts::DATE - 25) + INTERVAL 1 MONTH)::DATE"


def nan_to_null(column: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


def amount(column: str) -> str:
    """Return SQL that replaces null and NaN with 0."""
    return f"coalesce({nan_to_null(column)}, 0)"


def money_sum(column: str) -> str:
    """Return SQL for the exact decimal sum of an amount, or 0 if there are no values."""
    return f"coalesce(sum(({amount(column)})::DECIMAL(28, 6)), 0)::DOUBLE"


def dollar_label(column: str) -> str:
    """Return SQL that formats an amount in dollars, e.g. ``$1,234.50``."""
    return f"'$' || format('{{:,.2f}}', {column} + 0.0)"


def quarter_label(column: str) -> str:
    """Return SQL that formats a date as its year and quarter, e.g. ``2024Q2``."""
    return f"year({column}) || 'Q' || quarter({column})"


def pearson(x: str, y: str) -> str:
    """Return SQL for the Pearson correlation, which is null if either series is constant."""
    return f"CASE WHEN count(DISTINCT {x}) > 1 AND count(DISTINCT {y}) > 1 THEN corr({x}, {y}) END"


def summary_stats(value: str) -> str:
    """Return SQL for count, mean, sample standard deviation, min, max and exact quartiles."""
    value = f"({value})::DOUBLE"
    return f"""count({value}) AS n, avg({value}) AS mean_value, stddev_samp({value}) AS std_value,
        min({value}) AS min_value, quantile_cont({value}, 0.25) AS p25,
        quantile_cont({value}, 0.5) AS p50, quantile_cont({value}, 0.75) AS p75,
        max({value}) AS max_value"""


def describe_query(query: str, *measures: str) -> str:
    """Return SQL that produces one row of ``summary_stats`` per measure in a query's result."""
    selects = [
        f"SELECT '{name}' AS measure, {summary_stats(name)} FROM described"
        for name in measures
    ]
    return f"WITH described AS ({query}) " + " UNION ALL ".join(selects)


def fill_unknown(columns: str) -> str:
    """Return SQL that fills nulls with ``Unknown`` in a comma-separated list of string columns."""
    names = [name.strip() for name in columns.split(",")]
    return ", ".join(f"coalesce({name}, 'Unknown') AS {name}" for name in names)


ORDERED_INTERVALS = """
SELECT *, start_ts::DATE AS start_date, end_ts::DATE AS end_date,
    row_number() OVER activity AS place,
    lag(end_ts::DATE) OVER activity AS previous_end
FROM journal
WHERE activity_id IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL
WINDOW activity AS (PARTITION BY activity_id ORDER BY start_ts, line_no)
"""

CHAINS = f"""
SELECT activity_id, chain_no,
    first(geounit ORDER BY place) AS geounit,
    first(start_ts ORDER BY place) AS start_ts,
    last(end_ts ORDER BY place) AS end_ts,
    count(*) AS row_count,
    last(end_date ORDER BY place) - first(start_date ORDER BY place) + 1 AS chain_days
FROM (
    SELECT *, sum((previous_end IS DISTINCT FROM start_date)::INT)
        OVER (PARTITION BY activity_id ORDER BY place ROWS UNBOUNDED PRECEDING)::BIGINT AS chain_no
    FROM ({ORDERED_INTERVALS})
)
GROUP BY activity_id, chain_no
"""

ACTIVITIES = f"""
SELECT first(geounit ORDER BY chain_no) AS geounit, activity_id,
    sum(chain_days)::BIGINT AS operating_days,
    first(start_ts ORDER BY chain_no) AS oa_start,
    last(end_ts ORDER BY chain_no) AS oa_end
FROM ({CHAINS})
GROUP BY activity_id
"""

CLEAN_TICKETS = f"""
SELECT * REPLACE (
    {fill_unknown(DIMENSIONS)},
    {fill_unknown("ticket_id, activity_id, well_name, well_geometry, booking_status, ticket_status")},
    {amount("net_value")} AS net_value
)
FROM tickets
"""

TICKET_ALLOCATIONS = f"""
SELECT t.*, {FISCAL_MONTH} AS fiscal_month,
    count(*) OVER (PARTITION BY t.activity_id) AS ticket_rows,
    a.operating_days AS activity_days,
    a.operating_days / count(*) OVER (PARTITION BY t.activity_id) AS share
FROM ({CLEAN_TICKETS}) t
LEFT JOIN ({ACTIVITIES}) a ON a.activity_id = t.activity_id
"""

FACT_MEASURES = f"""count(DISTINCT well_name) AS well_count,
    {money_sum("net_value")} AS tickets_revenue,
    coalesce(sum(share), 0) AS operating_days,
    coalesce(sum(share / day(last_day(fiscal_month))), 0) AS operating_cell_month"""

FACTS = f"""
SELECT {FACT_KEYS}, {FACT_MEASURES}
FROM ({TICKET_ALLOCATIONS}) WHERE end_ts IS NOT NULL GROUP BY {FACT_KEYS}
"""

SCOPED_LEDGER = """
SELECT * FROM ledger WHERE business_line = 'WLES' AND gl_category = 'Service Revenue'
"""
