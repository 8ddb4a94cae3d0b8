"""DuckDB SQL for the queries in ``reconciliation``."""

from rigtally.plans.inputs_sql import (
    FISCAL_MONTH,
    SCOPED_LEDGER,
    dollar_label,
    money_sum,
    pearson,
    summary_stats,
)
from rigtally.plans.revenue_sql import LEDGER_MONTHLY_REVENUE, TICKET_MONTHLY_REVENUE

_SOURCE_CTES = f"""
billed AS (
    SELECT ticket_id, regexp_extract(ticket_id, '^[^.]*([.][^.]*)?') AS base_ticket, geounit,
        {FISCAL_MONTH} AS month_start, net_value AS value
    FROM tickets
),
booked AS (
    SELECT ticket_number AS ticket_id,
        regexp_extract(ticket_number, '^[^.]*([.][^.]*)?') AS base_ticket,
        geounit, date_trunc('month', month_date)::DATE AS month_start, revenue AS value
    FROM ({SCOPED_LEDGER})
)
"""

RECONCILE_MONTHLY = f"""
SELECT geounit, month_start, coalesce(tickets_revenue, 0) AS tickets_revenue,
    coalesce(ledger_revenue, 0) AS ledger_revenue
FROM (SELECT *, fiscal_month AS month_start FROM ({TICKET_MONTHLY_REVENUE}))
FULL JOIN (
    SELECT *, date_trunc('month', month_end)::DATE AS month_start FROM ({LEDGER_MONTHLY_REVENUE})
) USING (geounit, month_start)
WHERE month_start >= DATE '2022-10-01'
"""

SOURCE_VARIANCE = f"""
SELECT *, 100 * difference / nullif(tickets_revenue, 0) AS difference_pct,
    {dollar_label("difference")} AS difference_label,
    row_number() OVER (ORDER BY difference DESC, geounit)::INT AS rank_no,
    greatest(max(tickets_revenue) OVER (), max(ledger_revenue) OVER ()) AS greatest_total
FROM (
    SELECT *, round(ledger_revenue - tickets_revenue, 2) AS difference
    FROM (
        SELECT geounit, round(sum(tickets_revenue), 2) AS tickets_revenue,
            round(sum(ledger_revenue), 2) AS ledger_revenue
        FROM ({RECONCILE_MONTHLY}) GROUP BY geounit
    )
)
"""

SOURCE_CORRELATION = f"""
WITH monthly AS ({RECONCILE_MONTHLY})
SELECT 'geounit' AS grain, geounit, count(*) AS n, {pearson("tickets_revenue", "ledger_revenue")} r
FROM monthly GROUP BY geounit
UNION ALL
SELECT 'overall', 'ALL', count(*), {pearson("tickets_revenue", "ledger_revenue")} FROM monthly
"""

RECONCILIATION_DESCRIBE = f"""
SELECT geounit, measure, {summary_stats("revenue")}
FROM ({RECONCILE_MONTHLY}) UNPIVOT (revenue FOR measure IN (tickets_revenue, ledger_revenue))
GROUP BY geounit, measure
"""

UNMATCHED_TICKET_EXPORT = f"""
WITH {_SOURCE_CTES}
SELECT 'ledger_only' AS side, base_ticket, min(ticket_id) AS ticket_id
FROM booked ANTI JOIN billed USING (base_ticket) WHERE base_ticket IS NOT NULL GROUP BY base_ticket
UNION ALL
SELECT 'tickets_only', base_ticket, min(ticket_id)
FROM billed ANTI JOIN booked USING (base_ticket) WHERE base_ticket IS NOT NULL GROUP BY base_ticket
"""

TICKET_AMOUNT_RECONCILIATION = f"""
WITH {_SOURCE_CTES}
SELECT base_ticket, coalesce(t.n, 0) AS ticket_rows, coalesce(l.n, 0) AS ledger_lines,
    round(coalesce(t.total, 0), 2) AS tickets_revenue,
    round(coalesce(l.total, 0), 2) AS ledger_revenue,
    round(ledger_revenue - tickets_revenue, 2) AS difference,
    CASE WHEN l.n IS NULL THEN 'tickets_only' WHEN t.n IS NULL THEN 'ledger_only'
        WHEN difference = 0 THEN 'matched' ELSE 'differs' END AS status
FROM (SELECT base_ticket, count(*) n, {money_sum("value")} AS total FROM billed GROUP BY 1) t
FULL JOIN (SELECT base_ticket, count(*) n, {money_sum("value")} AS total FROM booked GROUP BY 1) l
    USING (base_ticket)
WHERE base_ticket IS NOT NULL
"""


def _variance_causes_sql(
    source: str, other_source: str, sign: int, unmatched_cause: str
) -> str:
    return f"""
    SELECT geounit, month_start, {sign} * value AS gap, CASE
        WHEN base_ticket IS NULL THEN 'unkeyed'
        WHEN EXISTS (
            FROM {other_source} o WHERE o.base_ticket = s.base_ticket AND o.geounit = s.geounit
                AND o.month_start = s.month_start
        ) THEN 'repriced'
        WHEN EXISTS (FROM {other_source} o WHERE o.base_ticket = s.base_ticket) THEN 'shifted'
        ELSE '{unmatched_cause}' END AS cause
    FROM {source} s
    """


VARIANCE_BREAKDOWN = f"""
WITH {_SOURCE_CTES}
SELECT geounit, month_start, round({money_sum("gap")}, 2) AS difference,
    round({money_sum("if(cause = 'unkeyed', gap, 0)")}, 2) AS unkeyed,
    round({money_sum("if(cause = 'tickets_only', gap, 0)")}, 2) AS tickets_only,
    round({money_sum("if(cause = 'ledger_only', gap, 0)")}, 2) AS ledger_only,
    round({money_sum("if(cause = 'repriced', gap, 0)")}, 2) AS repriced,
    round({money_sum("if(cause = 'shifted', gap, 0)")}, 2) AS shifted
FROM (
    {_variance_causes_sql("billed", "booked", -1, "tickets_only")}
    UNION ALL
    {_variance_causes_sql("booked", "billed", 1, "ledger_only")}
)
WHERE geounit IS NOT NULL AND month_start >= DATE '2022-10-01'
GROUP BY geounit, month_start
"""

POSTING_LAG = f"""
WITH {_SOURCE_CTES}
SELECT date_diff('month', t.first_month, l.first_month)::INT AS lag_months, count(*) AS bases,
    100 * count(*) / sum(count(*)) OVER () AS share_pct, {money_sum("total")} AS tickets_revenue
FROM (
    SELECT base_ticket, min(month_start) AS first_month, {money_sum("value")} AS total
    FROM billed WHERE month_start IS NOT NULL GROUP BY base_ticket
) t
JOIN (
    SELECT base_ticket, min(month_start) AS first_month
    FROM booked WHERE month_start IS NOT NULL GROUP BY base_ticket
) l USING (base_ticket)
GROUP BY lag_months
"""
