-- The main columns of the order line table, taken from fetched rows in a relation named chosen.
SELECT tenant, id AS ID, row_id::TEXT AS row_id, kod AS Kod, pozn AS Pozn, cena::DOUBLE AS Cena,
       sleva::TEXT AS Sleva
FROM chosen
