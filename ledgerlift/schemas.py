"""Declared schemas of the source tables.

Tables from all accounting databases are unioned into stacked tables. ``db_id`` identifies the
database, ``agenda`` one of the four document types, and ``list_name`` one of the eight code lists.
"""

from __future__ import annotations

from dataclasses import dataclass

MONEY = "decimal(19,4)"

SCHEMAS = {
    "source_databases": """
        db_id bigint, tenant string, slot int, linked_server string, db_name string""",
    "sync_tasks": """
        tenant string, task_no int, sql_file string, load_mode string, key_column string,
        days_back int, tenant_days_back int, backfill_days_back int""",
    "sync_metadata": """
        tenant string, table_name string, last_sync_timestamp timestamp_ntz, last_max_date date,
        records_synced bigint, sync_mode string, created_at timestamp_ntz,
        updated_at timestamp_ntz""",
    "code_lists": """
        id bigint, db_id bigint, list_name string, ids string, stext string""",
    "partners": """
        id bigint, db_id bigint, dic string, firma string, firma2 string, refzeme bigint""",
    "doc_headers": """
        id bigint, db_id bigint, agenda string, cislo string, datum timestamp_ntz,
        datcreate timestamp_ntz, datsave timestamp_ntz, refcin bigint, refstr bigint, refad bigint,
        relstorn int, reltpfak int, relforuh bigint, refkasa bigint, pozn string, pozn2 string,
        firma string, jmeno string, stext string, refsklad bigint, aucet string""",
    "doc_lines": f"""
        id bigint, db_id bigint, agenda string, refag bigint, refcin bigint, refstr bigint,
        kod string, stext string, vcislo string, mnozstvi double, prenes {MONEY}, kcjedn {MONEY},
        sleva {MONEY}, kc {MONEY}, aucet string""",
    "stock_cards": f"""
        id bigint, db_id bigint, ids string, ean string, nazev string, stavz {MONEY},
        minlim {MONEY}, vnakup {MONEY}, vprviditelnostbi boolean, refsklad bigint,
        refvprzastyp bigint, refvprzasznacka bigint, refvprzaskategor bigint,
        refvprzasdruh bigint, refvprdistbal bigint""",
    "card_prices": f"""
        refag bigint, db_id bigint, refskceny bigint, prodejc {MONEY}, rabat {MONEY}""",
    "card_lots": f"""
        refag bigint, db_id bigint, vcislo string, datexp timestamp_ntz, stavvc {MONEY},
        stavodlozvc {MONEY}""",
    "fetched_rows": f"""
        row_id bigint, tenant string, fetched_at timestamp_ntz, id string, guid binary,
        datum string, kod string, pozn string, mnozstvi string, pocet double, cena {MONEY},
        sleva {MONEY}, kc string, relstorn int, vyrizeno boolean, datdod date,
        datsave timestamp_ntz""",
    "run_log": """
        install_id bigint, rotation int, line_no bigint, log_line string""",
}

# Maps each foreign key column to the code list it references.
CODE_LIST_BY_COLUMN = {
    "refcin": "sCin",
    "refstr": "sStr",
    "refsklad": "sSklad",
    "refkasa": "Kasa",
    "relforuh": "sFormUh",
    "refzeme": "sZeme",
    "refskceny": "SkCeny",
    "refvprzastyp": "sVPULpol",
    "refvprzasznacka": "sVPULpol",
    "refvprzaskategor": "sVPULpol",
    "refvprzasdruh": "sVPULpol",
    "refvprdistbal": "sVPULpol",
}


@dataclass(frozen=True)
class DatabaseTable:
    """Mapping from an accounting database table to the stacked table it is unioned into.

    ``tag`` is the discriminator column and value that identify its rows. ``lacks`` lists the
    columns of the stacked table that this source table does not have.
    """

    name: str
    stacked_in: str
    tag: tuple[str, str] | None = None
    lacks: tuple[str, ...] = ()


_INVOICE_ONLY = ("reltpfak",)
_TILL_ONLY = ("relforuh", "refkasa", "pozn", "pozn2", "firma", "jmeno", "stext")
_STORE_ONLY = ("refsklad", "aucet")

DATABASE_TABLES = (
    DatabaseTable("FA", "doc_headers", ("agenda", "FA"), _TILL_ONLY + _STORE_ONLY),
    DatabaseTable("PH", "doc_headers", ("agenda", "PH"), _INVOICE_ONLY + _STORE_ONLY),
    DatabaseTable(
        "SKPP", "doc_headers", ("agenda", "SKPP"), _INVOICE_ONLY + _TILL_ONLY
    ),
    DatabaseTable(
        "SKPV", "doc_headers", ("agenda", "SKPV"), _INVOICE_ONLY + _TILL_ONLY
    ),
    DatabaseTable("FApol", "doc_lines", ("agenda", "FA"), ("aucet",)),
    DatabaseTable("PHpol", "doc_lines", ("agenda", "PH"), ("prenes", "aucet")),
    DatabaseTable("SKPPpol", "doc_lines", ("agenda", "SKPP")),
    DatabaseTable("SKPVpol", "doc_lines", ("agenda", "SKPV")),
    DatabaseTable("AD", "partners"),
    DatabaseTable("SKz", "stock_cards"),
    DatabaseTable("SKzCn", "card_prices"),
    DatabaseTable("SKzVC", "card_lots"),
    DatabaseTable("sCin", "code_lists", ("list_name", "sCin")),
    DatabaseTable("sStr", "code_lists", ("list_name", "sStr")),
    DatabaseTable("sSklad", "code_lists", ("list_name", "sSklad")),
    DatabaseTable("Kasa", "code_lists", ("list_name", "Kasa")),
    DatabaseTable("sFormUh", "code_lists", ("list_name", "sFormUh"), ("stext",)),
    DatabaseTable("sZeme", "code_lists", ("list_name", "sZeme"), ("stext",)),
    DatabaseTable("SkCeny", "code_lists", ("list_name", "SkCeny"), ("stext",)),
    DatabaseTable("sVPULpol", "code_lists", ("list_name", "sVPULpol"), ("ids",)),
)

STACKED_TABLES = tuple(dict.fromkeys(table.stacked_in for table in DATABASE_TABLES))
