SELECT tenant, ids AS IDS, ean AS EAN, nazev AS Nazev, stavz::TEXT AS StavZ, minlim::TEXT AS MinLim,
       sklad_zkratka, sklad_nazev
FROM {{described_cards}}
WHERE slot = 0
QUALIFY id = max(id) OVER (PARTITION BY tenant, ean)
