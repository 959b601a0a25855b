SELECT db_id, id, refvprzastyp, refvprzasznacka, refvprzaskategor, refvprzasdruh, refvprdistbal,
       typ, znacka, kategorie, druh, velikost_baleni
FROM {{described_cards}}
