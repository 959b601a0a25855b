SELECT *, sum(received - issued) OVER (PARTITION BY db_id, refsklad, kod ORDER BY move_date)
              AS balance
FROM (
    SELECT db_id, refsklad, kod, datum::DATE AS move_date,
           sum(if(agenda = 'SKPP', quantity, 0)) AS received,
           sum(if(agenda = 'SKPV', quantity, 0)) AS issued
    FROM {{uncancelled_lines}}
    WHERE agenda IN ('SKPP', 'SKPV') AND kod IS NOT NULL AND datum IS NOT NULL
    GROUP BY ALL
)
