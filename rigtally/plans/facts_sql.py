"""DuckDB SQL for the queries in ``facts``."""

from rigtally.plans import inputs_sql
from rigtally.plans.inputs_sql import (
    ACTIVITIES,
    DIMENSIONS,
    FACT_KEYS,
    FACT_MEASURES,
    FACTS,
    FISCAL_MONTH,
    TICKET_ALLOCATIONS,
    describe_query,
    dollar_label,
    money_sum,
    quarter_label,
)

TICKET_FACTS = FACTS

TICKET_FACTS_BY_END_TIME = f"""
SELECT fiscal_month + end_ts::TIME AS adjusted_ts, {DIMENSIONS}, {FACT_MEASURES}
FROM ({TICKET_ALLOCATIONS}) WHERE end_ts IS NOT NULL GROUP BY adjusted_ts, {DIMENSIONS}
"""

CLEAN_TICKETS = inputs_sql.CLEAN_TICKETS

TICKET_FISCAL_CALENDAR = f"""
SELECT ticket_id, end_ts, {FISCAL_MONTH} AS fiscal_month, day(end_ts) >= 26 AS moved,
    fiscal_month + end_ts::TIME AS adjusted_ts, year(fiscal_month)::INT AS fiscal_year,
    strftime(fiscal_month, '%Y-%m') AS month_label,
    {quarter_label("fiscal_month")} AS quarter_label,
    day(last_day(fiscal_month))::INT AS days_in_month
FROM tickets
"""

ALLOCATE_DAYS = f"""
SELECT ticket_id, activity_id, fiscal_month, ticket_rows, activity_days, share AS operating_days,
    share / day(last_day(fiscal_month)) AS operating_cell_month
FROM ({TICKET_ALLOCATIONS})
"""

TICKET_FACTS_DESCRIBE = describe_query(
    FACTS, "well_count", "tickets_revenue", "operating_days", "operating_cell_month"
)

TICKET_FACTS_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY {FACT_KEYS})::INT AS row_no, *
FROM ({FACTS}) QUALIFY row_no <= 5
"""

CONSERVATION_AUDIT = f"""
WITH facts AS ({FACTS})
SELECT count(*) AS ticket_rows, count(*) - count(end_ts) AS undated_rows,
    (SELECT count(*) FROM facts) AS fact_rows,
    {money_sum("net_value")} AS revenue_before,
    (SELECT {money_sum("tickets_revenue")} FROM facts) AS revenue_after,
    round(0 - {money_sum("if(end_ts IS NULL, net_value, 0)")}, 2) AS difference
FROM tickets
"""

ZERO_REVENUE_AUDIT = f"""
SELECT * EXCLUDE (tickets_revenue), count(*) OVER () AS zero_groups
FROM ({FACTS}) WHERE abs(tickets_revenue) < 0.005
"""

PERIOD_TOTAL = f"""
SELECT 'APG' AS geounit, DATE '2022-11-01' AS fiscal_month, *,
    {dollar_label("tickets_revenue")} AS revenue_label
FROM (
    SELECT count(*) AS fact_rows, round({money_sum("tickets_revenue")}, 2) AS tickets_revenue
    FROM ({FACTS}) WHERE geounit = 'APG' AND fiscal_month = DATE '2022-11-01'
)
"""

DAY_ALLOCATION_AUDIT = f"""
SELECT coalesce(geounit, 'Unknown') AS geounit, count(*) AS activities,
    sum(operating_days)::BIGINT AS journal_days,
    coalesce(sum(dated), 0) AS allocated_days, coalesce(sum(undated), 0) AS undated_days,
    coalesce(sum(operating_days) FILTER (billed IS NULL), 0)::BIGINT AS unbilled_days
FROM ({ACTIVITIES})
LEFT JOIN (
    SELECT activity_id, true AS billed, sum(share) FILTER (end_ts IS NOT NULL) AS dated,
        sum(share) FILTER (end_ts IS NULL) AS undated
    FROM ({TICKET_ALLOCATIONS}) GROUP BY activity_id
) USING (activity_id)
GROUP BY 1
"""

UNBILLED_ACTIVITIES = f"""
SELECT * FROM ({ACTIVITIES}) WHERE activity_id NOT IN (SELECT activity_id FROM ({CLEAN_TICKETS}))
"""

JOURNAL_COVERAGE = f"""
SELECT geounit, fiscal_month, count(*) AS ticket_rows,
    count(*) - count(activity_days) AS unmatched_rows,
    {money_sum("if(activity_days IS NULL, net_value, 0)")} AS unmatched_revenue,
    100 * count(activity_days) / count(*) AS matched_pct
FROM ({TICKET_ALLOCATIONS}) WHERE end_ts IS NOT NULL GROUP BY geounit, fiscal_month
"""
