SELECT tenant, sklad_zkratka AS Sklad, count(*)::DOUBLE AS Pocet, sum(stavz)::DOUBLE AS Mnozstvi
FROM {{described_cards}}
WHERE slot = 0
GROUP BY ALL
