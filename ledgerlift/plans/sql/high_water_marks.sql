SELECT tenant, fetched_at, count(DISTINCT row_id) AS row_count,
       count(DISTINCT row_id) FILTER (parsed_datum IS NOT NULL) AS valid_dates,
       coalesce(max(parsed_datum), fetched_at)::DATE AS last_max_date
FROM {{parsed_fetched_rows}}
GROUP BY tenant, fetched_at
