SELECT tenant, id AS ID, row_id::TEXT AS row_id,
       strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS fetched_at, kod AS Kod, pozn AS Pozn,
       cena::DOUBLE AS Cena, sleva::TEXT AS Sleva
FROM {{newest_fetched_rows}}
