"""DuckDB SQL for the queries in ``ledger``, except the random split and the model."""

from rigtally.plans.inputs_sql import (
    SCOPED_LEDGER,
    describe_query,
    fill_unknown,
    nan_to_null,
)
from rigtally.schemas import LEDGER

_TEXT_COLUMNS = ", ".join(LEDGER.text_columns)

LEDGER_SCOPE = f"""
SELECT * REPLACE ({fill_unknown(_TEXT_COLUMNS)}, {nan_to_null("revenue")} AS revenue)
FROM ({SCOPED_LEDGER})
"""

LEDGER_DESCRIBE = describe_query(LEDGER_SCOPE, "revenue")

LEDGER_LABEL_CODES = f"""
SELECT column_name, column_value,
    row_number() OVER (PARTITION BY column_name ORDER BY column_value) - 1 AS code,
    count(*) AS ledger_lines
FROM ({LEDGER_SCOPE}) UNPIVOT (column_value FOR column_name IN ({_TEXT_COLUMNS}))
GROUP BY column_name, column_value
"""

LEDGER_FEATURE_SCORES = f"""
WITH binned AS (
    SELECT *, 16 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS bin
    FROM ({LEDGER_SCOPE}) WHERE revenue IS NOT NULL
),
cells AS (
    SELECT feature, text, bin, count(*) OVER (PARTITION BY feature, text) AS frequency
    FROM binned UNPIVOT (text FOR feature IN ({_TEXT_COLUMNS}))
),
joint AS (
    SELECT feature, class, bin, count(*) AS lines
    FROM (
        SELECT *,
            least(dense_rank() OVER (PARTITION BY feature ORDER BY frequency DESC, text), 32) class
        FROM cells
    )
    GROUP BY feature, class, bin
),
terms AS (
    SELECT feature, lines, sum(lines) OVER (PARTITION BY feature) AS n,
        sum(lines) OVER (PARTITION BY feature, class) * sum(lines) OVER (PARTITION BY feature, bin)
            AS margins
    FROM joint
)
SELECT *, row_number() OVER (ORDER BY round(score, 9) DESC, feature)::INT AS rank_no,
    rank_no <= 4 AS selected
FROM (
    SELECT feature, coalesce(sum(lines / n * ln(lines * n / margins)), 0) AS score
    FROM (SELECT unnest({LEDGER.text_columns}) AS feature) LEFT JOIN terms USING (feature)
    GROUP BY feature
)
"""

LEDGER_FEATURES = f"""
SELECT string_agg(column_name, ',' ORDER BY rank_no) AS features,
    max(code) FILTER (rank_no = 1) AS code_1, max(code) FILTER (rank_no = 2) AS code_2,
    max(code) FILTER (rank_no = 3) AS code_3, max(code) FILTER (rank_no = 4) AS code_4,
    revenue
FROM (
    SELECT * FROM (SELECT row_number() OVER () AS line, * FROM ({LEDGER_SCOPE}))
        UNPIVOT (column_value FOR column_name IN ({_TEXT_COLUMNS}))
)
JOIN ({LEDGER_LABEL_CODES}) USING (column_name, column_value)
JOIN ({LEDGER_FEATURE_SCORES}) ON feature = column_name AND selected
GROUP BY line, revenue
"""
