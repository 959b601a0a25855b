WITH RECURSIVE moves AS MATERIALIZED (
    SELECT db_id, kod, agenda = 'SKPV' AS is_issue, quantity, kcjedn::DOUBLE AS price,
           row_number() OVER (PARTITION BY db_id, kod ORDER BY datum, agenda, id) AS turn
    FROM {{uncancelled_lines}}
    WHERE datum IS NOT NULL AND kod IS NOT NULL AND quantity > 0
      AND (agenda = 'SKPV' OR (agenda = 'SKPP' AND kcjedn >= 0))
), states AS (
    SELECT db_id, kod, 0::BIGINT AS movements, 0::DECIMAL(38, 4) AS closing_stock,
           0::DOUBLE AS average_cost, 0::DOUBLE AS issued_cost
    FROM moves WHERE turn = 1
    UNION ALL
    SELECT s.db_id, s.kod, turn, closing_stock + if(is_issue, -quantity, quantity),
           CASE WHEN is_issue THEN average_cost WHEN closing_stock <= 0 THEN price
                ELSE (closing_stock * average_cost + quantity * price) / (closing_stock + quantity)
           END,
           issued_cost + if(is_issue, quantity * average_cost, 0)
    FROM states s JOIN moves m ON m.db_id = s.db_id AND m.kod = s.kod AND turn = movements + 1
)
SELECT * FROM states QUALIFY movements = max(movements) OVER (PARTITION BY db_id, kod)
