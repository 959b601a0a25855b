SELECT tenant, c.id AS card_id, ids, nazev, sklad_zkratka AS store_code,
       (minlim - stavz)::DECIMAL(38, 4) AS shortfall, coalesce(sum(quantity), 0) AS issued,
       CASE WHEN issued > 0 THEN 30 * greatest(stavz, 0)::DOUBLE / issued END AS days_of_cover
FROM {{described_cards}} c
LEFT JOIN {{uncancelled_lines}} l ON l.db_id = c.db_id AND kod = ids AND l.refsklad = c.refsklad
     AND agenda = 'SKPV' AND strftime(datum, '%Y-%m') = '2025-06'
WHERE slot = 0 AND stavz < minlim
GROUP BY tenant, c.id, ids, nazev, sklad_zkratka, minlim, stavz
