SELECT install_id, rotation, line_no, tenant, db_name, table_name,
       lag(started_at) OVER (PARTITION BY install_id, tenant, db_name, table_name ORDER BY place)
           AS previous_at,
       started_at, days_back,
       date_diff('second', previous_at, started_at) - days_back * 86400 AS uncovered_seconds
FROM {{log_table_loads}}
JOIN {{log_events}} USING (install_id, rotation, line_no, table_name)
JOIN {{marked_lines}} USING (install_id, rotation, line_no)
WHERE event = 'table_started' AND finished AND started_at IS NOT NULL
  AND regexp_matches(table_started, '\(mode=incremental,[^(]*$')
QUALIFY uncovered_seconds > 0
