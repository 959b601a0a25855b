SELECT install_id, row_number() OVER (PARTITION BY install_id ORDER BY place) AS error_no,
       left(error_text, 100) AS message, count(*) OVER (PARTITION BY install_id) AS error_count,
       greatest(error_count - 5, 0) AS left_out
FROM {{marked_lines}}
WHERE run_no = run_count AND run_no > 0 AND error_text IS NOT NULL
QUALIFY error_no > left_out
