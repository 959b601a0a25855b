SELECT tenant,
       ['store_category', 'store', 'category', 'tenant'][grouping(sklad_zkratka, kategorie) + 1]
           AS grain,
       sklad_zkratka AS store_code, kategorie AS category, count(*) AS card_count,
       count(*) - count(stavz * vnakup) AS unvalued_cards,
       coalesce(sum(round(stavz * vnakup, 4)), 0) AS stock_value
FROM {{described_cards}}
WHERE slot = 0
GROUP BY tenant, CUBE (sklad_zkratka, kategorie)
