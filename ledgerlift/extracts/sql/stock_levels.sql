SELECT tenant, IDS, EAN, Nazev, StavZ, MinLim, sklad_zkratka, sklad_nazev FROM {{stock_attributes}}
