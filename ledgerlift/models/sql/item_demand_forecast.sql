WITH sold AS (
    SELECT tenant, kod, (datum::DATE - DATE '2025-01-06') // 7 + 1 AS week, sum(quantity) AS quantity
    FROM {{uncancelled_lines}} JOIN source_databases USING (db_id)
    WHERE is_sale AND slot = 0 AND kod IS NOT NULL
      AND datum::DATE BETWEEN DATE '2025-01-06' AND DATE '2025-06-29'
    GROUP BY ALL
), fitted AS (
    SELECT tenant, kod, sum(quantity) AS total_quantity,
           regr_intercept(coalesce(quantity, 0), week) AS intercept,
           regr_slope(coalesce(quantity, 0), week) AS weekly_trend
    FROM (SELECT DISTINCT tenant, kod, unnest(range(1, 26)) AS week FROM sold)
    LEFT JOIN sold USING (tenant, kod, week)
    GROUP BY ALL
)
SELECT *, list_sum([greatest(intercept + weekly_trend * w, 0) FOR w IN [26, 27, 28, 29]]) AS forecast
FROM fitted
