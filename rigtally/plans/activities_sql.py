"""DuckDB SQL for the queries in ``activities``."""

from rigtally.plans.inputs_sql import (
    ACTIVITIES,
    CHAINS,
    ORDERED_INTERVALS,
    pearson,
    summary_stats,
)

JOURNAL_OPERATING_DAYS = ACTIVITIES

INTERVAL_CHAINS = f"""
SELECT activity_id, chain_no, start_ts::DATE AS start_date, end_ts::DATE AS end_date,
    row_count, chain_days
FROM ({CHAINS})
"""

JOURNAL_OVERLAP_AUDIT = f"""
WITH intervals AS ({ORDERED_INTERVALS}),
counts AS (
    SELECT activity_id, count(*) AS row_count,
        count(*) FILTER (end_ts < start_ts) AS reversed_rows,
        count(*) FILTER (start_date < previous_end) AS overlap_rows,
        count(*) FILTER (start_date > previous_end) AS gap_rows
    FROM intervals GROUP BY activity_id
),
covered AS (
    SELECT activity_id, count(DISTINCT covered_day) AS days
    FROM (
        SELECT activity_id,
            unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS covered_day
        FROM intervals
    )
    GROUP BY activity_id
)
SELECT counts.*, operating_days, coalesce(days, 0) AS calendar_days,
    operating_days - coalesce(days, 0) AS excess_days
FROM counts JOIN ({ACTIVITIES}) USING (activity_id) LEFT JOIN covered USING (activity_id)
"""

ACTIVITY_DURATIONS = f"""
SELECT activity_id, geounit, operating_days,
    (epoch_us(oa_end) - epoch_us(oa_start)) / 86400e6 AS elapsed_days,
    operating_days > elapsed_days AS exceeds
FROM ({ACTIVITIES})
"""

ACTIVITY_DURATION_REPORT = f"""
SELECT count(*) AS activities, coalesce(sum(operating_days), 0)::BIGINT AS total_days,
    avg(operating_days) AS mean_days, avg(elapsed_days) AS mean_elapsed,
    {pearson("operating_days", "elapsed_days")} AS correlation,
    100 * avg(exceeds::INT) AS exceeds_pct
FROM ({ACTIVITY_DURATIONS})
"""

ACTIVITIES_DESCRIBE = f"""
WITH activities AS ({ACTIVITIES}),
times AS (
    SELECT 'oa_start' AS measure, {summary_stats("epoch_us(oa_start) / 86400e6")} FROM activities
    UNION ALL
    SELECT 'oa_end', {summary_stats("epoch_us(oa_end) / 86400e6")} FROM activities
)
SELECT 'operating_days' AS measure, {summary_stats("operating_days")} FROM activities
UNION ALL
SELECT * REPLACE (NULL AS std_value) FROM times
"""

GEOUNIT_DAY_STATS = f"""
SELECT *, row_number() OVER (ORDER BY mean_days DESC, geounit)::INT AS rank_no,
    rank_no <= 10 AS top_ten
FROM (
    SELECT geounit, count(*) AS activities, sum(operating_days) / count(*) AS mean_days,
        median(operating_days) AS median_days,
        min(operating_days) AS min_days, max(operating_days) AS max_days
    FROM ({ACTIVITIES}) WHERE geounit IS NOT NULL GROUP BY geounit
)
"""

EXTREME_ACTIVITIES = f"""
WITH activities AS ({ACTIVITIES})
SELECT 'top' AS side, row_number() OVER (ORDER BY operating_days DESC, activity_id)::INT rank_no, *
FROM activities QUALIFY rank_no <= 10
UNION ALL
SELECT 'bottom', row_number() OVER (ORDER BY operating_days, activity_id)::INT AS rank_no, *
FROM activities QUALIFY rank_no <= 10
"""

MONTHLY_OPERATING_DAYS = f"""
SELECT date_trunc('month', oa_start)::DATE AS month_start, count(*) AS activities,
    sum(operating_days)::BIGINT AS operating_days
FROM ({ACTIVITIES}) GROUP BY month_start
"""

_DURATION_MICROS = f"""
SELECT unnest(['operating_days', 'elapsed_days']) AS measure,
    unnest([operating_days::HUGEINT * 86400000000, epoch_us(oa_end) - epoch_us(oa_start)]) AS micros
FROM ({ACTIVITIES})
"""

ACTIVITY_HISTOGRAMS = f"""
WITH durations AS ({_DURATION_MICROS}),
spread AS (
    SELECT measure, count(*) AS n, min(micros) AS low, max(micros) - min(micros) AS span,
        quantile_cont(micros::DOUBLE, 0.75) - quantile_cont(micros::DOUBLE, 0.25) AS iqr
    FROM durations GROUP BY measure
),
bins AS (
    SELECT measure, low, span, ceil(greatest(
        log2(n) + 1, CASE WHEN iqr > 0 THEN span * cbrt(n) / (2 * iqr) END
    ))::BIGINT AS bin_count
    FROM spread WHERE span > 0
    UNION ALL
    SELECT measure, low - 43200000000, 86400000000, 1 FROM spread WHERE span = 0
)
SELECT measure, bin_no, bin_count,
    (low + span * (bin_no - 1) / bin_count) / 86400e6 AS lower_edge,
    (low + span * bin_no / bin_count) / 86400e6 AS upper_edge,
    count(*) AS activities
FROM (
    SELECT *, least((micros - low) * bin_count // span + 1, bin_count)::BIGINT AS bin_no
    FROM durations JOIN bins USING (measure)
)
GROUP BY measure, bin_no, bin_count, low, span
"""

ACTIVITY_DENSITY = f"""
WITH durations AS (SELECT measure, micros / 86400e6 AS days FROM ({_DURATION_MICROS})),
grid AS (
    SELECT measure, point_no, low + (high - low) * (point_no - 1) / 199 AS grid_value, bandwidth
    FROM (
        SELECT measure, min(days) AS low, max(days) AS high, unnest(range(1, 201))::INT AS point_no,
            stddev_samp(days) * pow(count(*), -0.2) AS bandwidth
        FROM durations GROUP BY measure HAVING min(days) < max(days)
    )
)
SELECT * REPLACE (CASE WHEN density < 1e-12 THEN 0 ELSE density END AS density)
FROM (
    SELECT measure, point_no, grid_value, bandwidth,
        avg(exp(-pow((grid_value - days) / bandwidth, 2) / 2)) / bandwidth / sqrt(2 * pi()) density
    FROM grid JOIN durations USING (measure)
    GROUP BY measure, point_no, grid_value, bandwidth
)
"""
