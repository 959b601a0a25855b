"""The four stock extracts: levels, attributes, prices and lots.

These are full snapshots: they ignore the lookback, have no ID, and normally overwrite their target.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgerlift.extracts.base import (
    HAS_NO_LINES,
    Extract,
    Scope,
    join_scopes,
    project_columns,
)
from ledgerlift.operators.enrich import look_up, with_card_details
from ledgerlift.operators.filters import is_active_lot, is_visible_card
from ledgerlift.sources.tables import Source

# Custom stock card attributes: each output column name mapped to its foreign key column.
ATTRIBUTES = {
    "typ": "refvprzastyp",
    "znacka": "refvprzasznacka",
    "kategorie": "refvprzaskategor",
    "druh": "refvprzasdruh",
    "velikost_baleni": "refvprdistbal",
}

Stage = Callable[[DataFrame, Source], DataFrame]


def _identity_stage(rows: DataFrame, source: Source) -> DataFrame:
    return rows


@dataclass(frozen=True, eq=False)
class StockExtract(Extract):
    """An extract of stock cards joined to their store.

    ``expand`` determines the output rows, and ``describe`` enriches them with extract-specific
    lookups. ``own_tables`` lists the additional tables these stages read.
    """

    table: str
    layout: Mapping[str, str]
    expand: Stage = _identity_stage
    describe: Stage = _identity_stage
    own_tables: Sequence[str] = ()

    @property
    def source_tables(self) -> Sequence[str]:
        return "SKz", "sSklad", *self.own_tables

    def columns(self, source: Source) -> list[str]:
        return list(self.layout)

    def rows(self, source: Source, scopes: Sequence[Scope]) -> DataFrame:
        cards = join_scopes(source.cards, scopes).withColumnRenamed("id", "refag")
        cards_with_store = look_up(
            cards, source.code_lists, "refsklad", code="store_code", label="store"
        )
        enriched_df = self.describe(self.expand(cards_with_store, source), source)
        return project_columns(
            enriched_df.withColumn(HAS_NO_LINES, lit(False)), self.layout
        )


def with_attributes(cards: DataFrame, source: Source) -> DataFrame:
    """Add the labels of the five stock card attributes from their shared code list."""
    for name, foreign_key in ATTRIBUTES.items():
        cards = look_up(cards, source.code_lists, foreign_key, label=name)
    return cards


def with_price_list(prices: DataFrame, source: Source) -> DataFrame:
    """Add the price list code to each price."""
    return look_up(prices, source.code_lists, "refskceny", code="price_list")


def visible_cards_with_prices(cards: DataFrame, source: Source) -> DataFrame:
    """Left join visible stock cards to their prices, keeping cards that have none."""
    return with_card_details(
        cards.where(is_visible_card()), source.prices, keep_bare_cards=True
    )


def cards_with_live_lots(cards: DataFrame, source: Source) -> DataFrame:
    """Inner join stock cards to lots that have a balance and an expiry date."""
    return with_card_details(cards, source.lots.where(is_active_lot()))


# Output column names mapped to source expressions. Reports depend on this order and spelling.
_CARD_COLUMNS = {"IDS": "ids", "EAN": "ean", "Nazev": "nazev"}
_STORE_COLUMNS = {"sklad_zkratka": "store_code", "sklad_nazev": "store"}
_LEVEL_COLUMNS = {
    **_CARD_COLUMNS,
    "StavZ": "stavz",
    "MinLim": "minlim",
    **_STORE_COLUMNS,
}

STOCK_LEVELS = StockExtract("SKz", _LEVEL_COLUMNS)
STOCK_ATTRIBUTES = StockExtract(
    "SKzExtended",
    {
        **_LEVEL_COLUMNS,
        **{name: name for name in ATTRIBUTES},
        "viditelnost_bi": "vprviditelnostbi",
        "VNakup": "vnakup",
    },
    describe=with_attributes,
    own_tables=("sVPULpol",),
)
STOCK_PRICES = StockExtract(
    "SKzCeny",
    {
        **_CARD_COLUMNS,
        **_STORE_COLUMNS,
        "typ_ceny": "price_list",
        "prodejni_cena": "prodejc",
        "rabat": "rabat",
    },
    expand=visible_cards_with_prices,
    describe=with_price_list,
    own_tables=("SKzCn", "SkCeny"),
)
STOCK_LOTS = StockExtract(
    "SKzSarze",
    {
        **_CARD_COLUMNS,
        **_STORE_COLUMNS,
        "sarze": "vcislo",
        "datum_expirace": "to_date(datexp)",
        "stav_vc": "stavvc",
        "stav_odloz_vc": "stavodlozvc",
    },
    expand=cards_with_live_lots,
    own_tables=("SKzVC",),
)

STOCK_EXTRACTS = (STOCK_LEVELS, STOCK_ATTRIBUTES, STOCK_PRICES, STOCK_LOTS)
