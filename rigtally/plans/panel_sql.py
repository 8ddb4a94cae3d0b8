"""DuckDB SQL for the queries in ``panel``, except p-values, as DuckDB has no t-distribution."""

from rigtally.plans.inputs_sql import (
    FACTS,
    FISCAL_MONTH,
    SCOPED_LEDGER,
    pearson,
    quarter_label,
)
from rigtally.plans.reconciliation_sql import UNMATCHED_TICKET_EXPORT
from rigtally.plans.revenue_sql import CAPACITY_MONTHLY, LEDGER_MONTHLY_REVENUE

_UNFILTERED_PANEL = f"""
SELECT geounit, month_start, {quarter_label("month_start")} AS quarter_label,
    coalesce(tickets_revenue, 0) AS tickets_revenue,
    coalesce(operating_cell_month, 0) AS operating_cell_month,
    coalesce(ledger_revenue, 0) AS ledger_revenue, coalesce(cell_month, 0) AS cell_month
FROM (
    SELECT geounit, fiscal_month AS month_start, sum(tickets_revenue) AS tickets_revenue,
        sum(operating_cell_month) AS operating_cell_month
    FROM ({FACTS}) GROUP BY 1, 2
)
FULL JOIN (
    SELECT *, date_trunc('month', month_end)::DATE AS month_start FROM ({LEDGER_MONTHLY_REVENUE})
) USING (geounit, month_start)
FULL JOIN ({CAPACITY_MONTHLY}) USING (geounit, month_start)
"""

MONTHLY_PANEL = f"""
FROM ({_UNFILTERED_PANEL})
WHERE geounit IN ('APG', 'QTG', 'ECP', 'NAO')
    AND month_start BETWEEN DATE '2023-04-01' AND DATE '2024-06-01'
"""

_SELECTIONS = """unnest(CASE WHEN geounit IN ('BVK', 'QTG', 'ZEV') AND year(month_start) = 2023
    THEN ['all', 'picked'] WHEN month_start IS NOT NULL THEN ['all'] END) AS selection"""

GEOUNIT_REVIEW = f"""
WITH monthly AS (
    SELECT {_SELECTIONS}, *, round(tickets_revenue, 2) AS billed, round(ledger_revenue, 2) AS booked
    FROM ({_UNFILTERED_PANEL})
), ids AS (
    SELECT {_SELECTIONS}, geounit, regexp_extract(id, '^[^.]*([.][^.]*)?') AS base_ticket
    FROM (
        SELECT ticket_id AS id, coalesce(geounit, 'Unknown') AS geounit, {FISCAL_MONTH} month_start
        FROM tickets
        UNION ALL SELECT ticket_number, geounit, month_date FROM ({SCOPED_LEDGER})
    )
), unmatched AS (
    SELECT selection, geounit,
        count(DISTINCT base_ticket) FILTER (side = 'tickets_only') AS tickets_only,
        count(DISTINCT base_ticket) FILTER (side = 'ledger_only') AS ledger_only
    FROM ids JOIN ({UNMATCHED_TICKET_EXPORT}) USING (base_ticket) GROUP BY selection, geounit
)
SELECT selection, geounit, count(*) AS month_count, round(sum(billed), 2) AS tickets_revenue,
    round(sum(booked), 2) AS ledger_revenue, round(sum(booked) - sum(billed), 2) AS difference,
    sum(operating_cell_month) AS operating_cell_month, sum(cell_month) AS cell_month,
    {pearson("billed", "booked")} AS revenue_r,
    coalesce(max(tickets_only), 0) AS tickets_only, coalesce(max(ledger_only), 0) AS ledger_only
FROM monthly LEFT JOIN unmatched USING (selection, geounit) GROUP BY selection, geounit
"""

QUARTERLY_PANEL = f"""
SELECT geounit, quarter_label, count(*) AS month_count, sum(tickets_revenue) AS tickets_revenue,
    sum(operating_cell_month) AS operating_cell_month, sum(ledger_revenue) AS ledger_revenue,
    sum(cell_month) AS cell_month
FROM ({MONTHLY_PANEL}) GROUP BY geounit, quarter_label
"""

PANEL_CORRELATIONS = f"""
SELECT *, row_number() OVER (ORDER BY tickets_vs_operating DESC NULLS LAST, geounit)::INT rank_no
FROM (
    SELECT geounit,
        {pearson("tickets_revenue", "operating_cell_month")} AS tickets_vs_operating,
        {pearson("ledger_revenue", "operating_cell_month")} AS ledger_vs_operating,
        {pearson("tickets_revenue", "cell_month")} AS tickets_vs_capacity,
        {pearson("ledger_revenue", "cell_month")} AS ledger_vs_capacity
    FROM ({MONTHLY_PANEL}) GROUP BY geounit
)
"""
