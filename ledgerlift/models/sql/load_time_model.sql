WITH fitted AS (
    SELECT table_name, seconds, row_count,
           regr_intercept(seconds, row_count) OVER (PARTITION BY table_name) AS base,
           regr_slope(seconds, row_count) OVER (PARTITION BY table_name) AS slope
    FROM {{log_table_loads}}
    WHERE seconds >= 0 AND row_count IS NOT NULL
)
SELECT table_name, count(*) AS examples, max(base) AS base_seconds, max(slope) AS seconds_per_row,
       sqrt(avg((seconds - base - slope * row_count) ** 2)) AS rmse,
       max(base + slope * 100000) AS predicted_seconds
FROM fitted
GROUP BY ALL
HAVING count(DISTINCT row_count) > 1
