SELECT tenant, datdod, count(*) AS open_lines, count(*) - count(parsed_kc) AS unreadable,
       coalesce(sum(parsed_kc), 0) AS amount
FROM {{newest_fetched_rows}}
WHERE vyrizeno IS NOT TRUE
GROUP BY ALL
