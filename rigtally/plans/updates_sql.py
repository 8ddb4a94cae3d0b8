"""DuckDB SQL for the queries in ``updates``, each of which must match its batch equivalent."""

from rigtally.plans.deliveries_sql import LEDGER_CSV_LOAD
from rigtally.plans.inputs_sql import (
    ACTIVITIES,
    FACT_KEYS,
    FACTS,
    FISCAL_MONTH,
    money_sum,
)
from rigtally.plans.ledger_sql import LEDGER_SCOPE
from rigtally.plans.panel_sql import MONTHLY_PANEL
from rigtally.plans.reconciliation_sql import RECONCILE_MONTHLY, UNMATCHED_TICKET_EXPORT

_JOURNAL_AT_CLOSE = (
    "journal AS (FROM main.journal WHERE received_on <= DATE '2023-12-31')"
)
_TICKETS_AT_CLOSE = (
    "tickets AS (FROM main.tickets WHERE received_on <= DATE '2023-12-31')"
)

FULL_REFRESH = f"""
SELECT 'journal_operating_days' AS job_name, count(*) AS row_count,
    coalesce(sum(operating_days), 0)::DOUBLE AS control_total
FROM ({ACTIVITIES})
UNION ALL
SELECT 'ticket_facts', count(*), {money_sum("tickets_revenue")} FROM ({FACTS})
UNION ALL
SELECT 'reconcile_monthly', count(*), {money_sum("ledger_revenue")} FROM ({RECONCILE_MONTHLY})
UNION ALL
SELECT 'monthly_panel', count(*), coalesce(sum(operating_cell_month), 0) FROM ({MONTHLY_PANEL})
UNION ALL
SELECT 'ledger_features', count(*), {money_sum("revenue")} FROM ({LEDGER_SCOPE})
UNION ALL
SELECT 'unmatched_ticket_export', count(*), count(*) FILTER (side = 'ledger_only')
FROM ({UNMATCHED_TICKET_EXPORT})
"""

ACTIVITIES_UPSERT = f"""
SELECT today.*, at_close.operating_days AS previous_days,
    CASE WHEN at_close.activity_id IS NULL THEN 'inserted'
        WHEN today IS NOT DISTINCT FROM at_close THEN 'unchanged'
        ELSE 'updated' END AS change_kind
FROM ({ACTIVITIES}) today
LEFT JOIN (WITH {_JOURNAL_AT_CLOSE} {ACTIVITIES}) at_close USING (activity_id)
"""

TICKET_FACTS_REFRESH = f"""
SELECT today.*, at_close.tickets_revenue AS previous_revenue,
    at_close.operating_days AS previous_days
FROM ({FACTS}) today
LEFT JOIN (WITH {_JOURNAL_AT_CLOSE}, {_TICKETS_AT_CLOSE} {FACTS}) at_close USING ({FACT_KEYS})
"""

LEDGER_EXPORT_MERGE = f"""
SELECT geounit, last_day(month_date) AS month_end, {money_sum("revenue")} AS ledger_revenue,
    CASE WHEN count(*) > count(file_name) THEN {money_sum("if(file_name IS NULL, revenue, 0)")} END
        AS previous_revenue,
    count(file_name) AS added_lines
FROM (FROM ledger UNION ALL BY NAME FROM ({LEDGER_CSV_LOAD}))
WHERE business_line = 'WLES' AND gl_category = 'Service Revenue'
    AND geounit IS NOT NULL AND month_date IS NOT NULL
GROUP BY 1, 2
"""

STREAM_TICKET_MONTHLY_REVENUE = f"""
SELECT geounit, {FISCAL_MONTH} AS fiscal_month, count(*) AS ticket_rows,
    {money_sum("net_value")} AS tickets_revenue
FROM tickets WHERE geounit IS NOT NULL AND end_ts IS NOT NULL GROUP BY 1, 2
"""

STREAM_RECONCILE_MONTHLY = RECONCILE_MONTHLY
STREAM_UNMATCHED_TICKETS = UNMATCHED_TICKET_EXPORT
STREAM_OPERATING_DAYS = ACTIVITIES
STREAM_TICKET_FACTS = FACTS
