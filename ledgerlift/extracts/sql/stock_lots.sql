SELECT tenant, ids AS IDS, ean AS EAN, nazev AS Nazev, sklad_zkratka, sklad_nazev, vcislo AS sarze,
       datexp::DATE::TEXT AS datum_expirace, stavvc::TEXT AS stav_vc,
       stavodlozvc::TEXT AS stav_odloz_vc
FROM {{described_cards}} c
JOIN card_lots l ON l.db_id = c.db_id AND l.refag = c.id
WHERE slot = 0 AND stavvc <> 0 AND datexp IS NOT NULL
