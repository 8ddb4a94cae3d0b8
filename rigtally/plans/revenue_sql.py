"""DuckDB SQL for the queries in ``revenue``."""

from rigtally.plans.inputs_sql import (
    FISCAL_MONTH,
    SCOPED_LEDGER,
    amount,
    describe_query,
    money_sum,
)

TICKET_MONTHLY_REVENUE = f"""
SELECT geounit, {FISCAL_MONTH} AS fiscal_month, {money_sum("net_value")} AS tickets_revenue
FROM tickets WHERE geounit IS NOT NULL AND end_ts IS NOT NULL GROUP BY 1, 2
"""

GEOUNIT_REVENUE_STATS = f"""
SELECT geounit, count(*) AS month_count,
    round_even(avg(round(tickets_revenue * 100, 4)), 0) / 100 AS mean_revenue,
    round_even(median(round(tickets_revenue * 100, 4)), 0) / 100 AS median_revenue,
    round(min(tickets_revenue), 2) AS min_revenue, round(max(tickets_revenue), 2) AS max_revenue
FROM ({TICKET_MONTHLY_REVENUE}) GROUP BY geounit
"""

LEDGER_MONTHLY_REVENUE = f"""
SELECT geounit, last_day(month_date) AS month_end, {money_sum("revenue")} AS ledger_revenue
FROM ({SCOPED_LEDGER}) WHERE geounit IS NOT NULL AND month_date IS NOT NULL GROUP BY 1, 2
"""

LEDGER_RANKED_TOTALS = f"""
SELECT *, row_number() OVER (ORDER BY ledger_revenue DESC, geounit)::INT AS rank_no
FROM (
    SELECT geounit, round(sum(ledger_revenue), 2) AS ledger_revenue
    FROM ({LEDGER_MONTHLY_REVENUE}) GROUP BY geounit
)
"""

LEDGER_REVENUE_MATRIX = f"""
WITH monthly AS ({LEDGER_MONTHLY_REVENUE}),
cells AS (
    SELECT month_end, unnest((SELECT list(DISTINCT geounit) FROM monthly)) AS geounit
    FROM (SELECT DISTINCT month_end FROM monthly)
)
SELECT month_end, geounit, dense_rank() OVER (ORDER BY geounit)::INT AS column_no, ledger_revenue
FROM cells LEFT JOIN monthly USING (month_end, geounit)
"""

MONTHLY_REVENUE_DESCRIBE = describe_query(
    f"{TICKET_MONTHLY_REVENUE} UNION ALL BY NAME {LEDGER_MONTHLY_REVENUE}",
    "tickets_revenue",
    "ledger_revenue",
)

_IS_VALID_MONTH = "regexp_full_match(year_month, '[0-9]{4}/(0?[1-9]|10|11|12)')"

CAPACITY_MONTHLY = f"""
SELECT geounit, try_strptime(year_month, '%Y/%m')::DATE AS month_start,
    sum({amount("cell_month")}) AS cell_month
FROM capacity
WHERE geounit IS NOT NULL AND {_IS_VALID_MONTH}
GROUP BY 1, 2
"""

UNREADABLE_CAPACITY_MONTHS = f"""
SELECT year_month, count(*) AS capacity_rows, sum({amount("cell_month")}) AS cell_month
FROM capacity WHERE NOT {_IS_VALID_MONTH} GROUP BY year_month
"""
