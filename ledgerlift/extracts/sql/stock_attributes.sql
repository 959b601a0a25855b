SELECT tenant, ids AS IDS, ean AS EAN, nazev AS Nazev, stavz::TEXT AS StavZ, minlim::TEXT AS MinLim,
       sklad_zkratka, sklad_nazev, typ, znacka, kategorie, druh, velikost_baleni,
       CASE vprviditelnostbi WHEN true THEN 'True' WHEN false THEN 'False' END AS viditelnost_bi,
       vnakup::TEXT AS VNakup
FROM {{described_cards}}
WHERE slot = 0
