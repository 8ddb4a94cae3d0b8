"""DuckDB SQL for the queries in ``forecasts`` that do not train a model."""

from rigtally.forecasting.encoding import PRIOR_WEIGHT
from rigtally.plans.inputs_sql import DIMENSIONS, FACT_KEYS, FACTS

MODEL_FRAME = f"""
SELECT fiscal_month, geounit, country, billing_account, rig_name, well_type, well_count,
    tickets_revenue, operating_cell_month, if(year(fiscal_month) = 2023, 'train', 'test') data_split
FROM ({FACTS})
WHERE geounit IN ('APG', 'QTG', 'ECP', 'NAO')
    AND fiscal_month BETWEEN DATE '2023-01-01' AND DATE '2024-06-01'
"""

BASELINE_FORECAST_METRICS = f"""
WITH targets AS (
    FROM ({MODEL_FRAME}) UNPIVOT (y FOR target IN (tickets_revenue, operating_cell_month))
),
means AS (
    SELECT target, geounit, count(*) AS train_rows, avg(y) AS train_mean
    FROM targets WHERE data_split = 'train' GROUP BY target, geounit
)
SELECT target, geounit, train_rows, count(*) AS test_rows, train_mean,
    sqrt(avg(pow(y - train_mean, 2))) AS rmse,
    CASE WHEN min(y) < max(y) THEN 1 - avg(pow(y - train_mean, 2)) / var_pop(y) END AS r2
FROM targets JOIN means USING (target, geounit)
WHERE data_split = 'test'
GROUP BY target, geounit, train_rows, train_mean
"""

ORDERED_HOLDOUT = f"""
SELECT {FACT_KEYS}, row_number() OVER (ORDER BY {FACT_KEYS}) AS row_no,
    if(row_no <= count(*) OVER () * 4 // 5, 'fit', 'validate') AS data_split
FROM ({FACTS}) WHERE fiscal_month BETWEEN DATE '2022-10-01' AND DATE '2023-12-01'
"""

CATEGORY_ENCODING = f"""
WITH facts AS (
    SELECT {DIMENSIONS}, CASE WHEN year(fiscal_month) < 2024 THEN tickets_revenue END AS y
    FROM ({FACTS}) WHERE fiscal_month BETWEEN DATE '2022-10-01' AND DATE '2024-06-01'
)
SELECT *, (train_rows * coalesce(value_mean, 0) + prior_weight * overall_mean)
    / (train_rows + prior_weight) AS encoded
FROM (
    SELECT feature, feature_value, count(y) AS train_rows, avg(y) AS value_mean,
        (SELECT avg(y) FROM facts) AS overall_mean, {PRIOR_WEIGHT}::DOUBLE AS prior_weight
    FROM facts UNPIVOT (feature_value FOR feature IN ({DIMENSIONS}))
    GROUP BY feature, feature_value
)
"""
