"""DuckDB SQL for the queries in ``detail``."""

from rigtally.plans.inputs_sql import FISCAL_MONTH, describe_query, money_sum

_KEYS = """fiscal_month, geounit, country, activity_id, rig_name, rig_type, well_type,
    well_environment, billing_account, rig_environment"""

ACTIVITY_DETAIL = f"""
SELECT * FROM (
    SELECT {_KEYS}, {money_sum("net_value")} AS tickets_revenue, count(DISTINCT well_name) well_count
    FROM (SELECT *, {FISCAL_MONTH} AS fiscal_month FROM tickets)
    GROUP BY {_KEYS}
)
WHERE COLUMNS(*) IS NOT NULL
"""

ACTIVITY_DETAIL_DESCRIBE = describe_query(
    ACTIVITY_DETAIL, "tickets_revenue", "well_count"
)

DUPLICATE_ACTIVITY_ROWS = f"""
SELECT *, count(*) OVER (PARTITION BY activity_id) AS occurrences
FROM ({ACTIVITY_DETAIL}) QUALIFY occurrences > 1
"""

TOP_SPLIT_ACTIVITIES = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, activity_id)::INT AS rank_no, activity_id,
    count(*) AS occurrences
FROM ({ACTIVITY_DETAIL}) GROUP BY activity_id QUALIFY rank_no <= 10
"""

MOST_SPLIT_ACTIVITY_ROWS = f"""
SELECT * EXCLUDE (occurrences) FROM ({DUPLICATE_ACTIVITY_ROWS})
QUALIFY rank() OVER (ORDER BY occurrences DESC, activity_id) = 1
"""
