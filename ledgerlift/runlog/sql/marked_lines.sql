-- Every log line with its place, time and run, and the text of each marker that it holds.
WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY install_id ORDER BY rotation DESC, line_no) AS place,
           CASE WHEN log_line NOT LIKE '0000%' AND regexp_matches(
                    log_line, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN try_cast(log_line[:19] AS TIMESTAMP) END AS line_time,
           regexp_extract_all(log_line,
               'START synchronizace|\[[^\[\]]+\] START \(backfill=')[1] AS run_start,
           regexp_extract_all(log_line,
               'Synchronizace tabulky: [\pL\d_]+|\[[^\[\]]+\] [^ ]+ / [\pL\d_]+ '
               || '\(mode=[\pL\d_]+, backfill=[\pL\d_]+, days_back=\d{1,12}\)')[1] AS table_started,
           regexp_extract_all(log_line,
               '✓ Tabulka [\pL\d_]+ úspěšně nahrána'
               || '|\[[^\[\]]+\] ✓ [^ ]+ / [\pL\d_]+: \d{1,12} řádků')[1] AS table_loaded,
           regexp_extract_all(log_line,
               '✓ Synchronizace dokončena úspěšně za \d+(\.\d+)? sekund'
               || '|\[[^\[\]]+\] ✓ Hotovo za \d+(\.\d+)?s')[1] AS success,
           regexp_extract_all(log_line,
               '✗ Synchronizace selhala po \d+(\.\d+)? sekundách'
               || '|\[[^\[\]]+\] ✗ Selhalo po \d+(\.\d+)?s')[1] AS failure,
           regexp_extract_all(log_line, '(?s)ERROR - (.+)', 1)[1] AS error_text
    FROM run_log
)
SELECT *, count(run_start) OVER (PARTITION BY install_id ORDER BY place) AS run_no,
       count(run_start) OVER (PARTITION BY install_id) AS run_count,
       nullif(regexp_extract(table_started, '([\pL\d_]+)( \(mode=[^(]*\))?$', 1), '')
           AS started_name,
       nullif(regexp_extract(table_loaded, '([\pL\d_]+)( úspěšně nahrána|: \d+ řádků)$', 1), '')
           AS loaded_name,
       try_cast(regexp_extract(table_started, 'days_back=(\d+)\)$', 1) AS BIGINT) AS logged_days,
       try_cast(regexp_extract(table_loaded, '(\d+) řádků$', 1) AS BIGINT) AS logged_rows,
       try_cast(regexp_extract(coalesce(failure, success), '([\d.]+) ?s\pL*$', 1) AS DOUBLE)
           AS logged_seconds
FROM lines
