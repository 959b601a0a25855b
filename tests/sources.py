"""Helpers for writing small source directories of synthetic test data."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerlift.functions.accounting import AGENDAS
from ledgerlift.schemas import CODE_LIST_BY_COLUMN, MONEY, SCHEMAS
from ledgerlift.settings import AS_OF

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(19, 4),
}

# Source table schemas, plus a later snapshot whose invoices have two undeclared columns.
TABLES = {
    **SCHEMAS,
    **{
        f"later_{name}": SCHEMAS[name]
        for name in ("code_lists", "partners", "doc_lines")
    },
    "later_doc_headers": f"{SCHEMAS['doc_headers']}, datsplat timestamp_ntz, kclikv {MONEY}",
}


def write_table(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write source table rows to a single Parquet file, filling missing columns with null."""
    tokens = TABLES[table].split()
    types = [_ARROW_TYPES[token.rstrip(",")] for token in tokens[1::2]]
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(zip(tokens[::2], types, strict=True))
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_source(source_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write a complete source directory. Omitted tables are written with no rows."""
    assert set(tables) <= set(TABLES)
    for table in TABLES:
        write_table(source_dir / f"{table}.parquet", table, tables.get(table, ()))
    return str(source_dir)


def database(db_id: int, tenant: str, slot: int = 0, name: str | None = None) -> dict:
    name = name or f"erp_{2025 - slot}"
    return dict(
        db_id=db_id,
        tenant=tenant,
        slot=slot,
        linked_server="host.invalid",
        db_name=name,
    )


def task(tenant: str, task_no: int, sql_file: str, **options) -> dict:
    return dict(tenant=tenant, task_no=task_no, sql_file=sql_file, **options)


def make_header(db_id: int, agenda: str, header_id: int, **overrides) -> dict:
    """Build a document header row whose save timestamp defaults to ``AS_OF``."""
    return dict(db_id=db_id, agenda=agenda, id=header_id, datsave=AS_OF) | overrides


def make_line(
    db_id: int, agenda: str, line_id: int, header_id: int, **overrides
) -> dict:
    return (
        dict(db_id=db_id, agenda=agenda, id=line_id, refag=header_id, kod="item")
        | overrides
    )


def make_card(card_id: int, **overrides) -> dict:
    return dict(db_id=1, id=card_id, ids="item") | overrides


def make_code_entry(
    list_name: str, entry_id: int, short_code: str | None = None, **overrides
) -> dict:
    return dict(db_id=1, list_name=list_name, id=entry_id, ids=short_code) | overrides


def money(amount: int | str) -> Decimal:
    return Decimal(amount).quantize(Decimal("0.0001"))


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables with frequent boundary values, nulls, ties and dangling foreign keys."""
    rng = random.Random(seed)

    def random_row(choices: Mapping[str, list], **overrides) -> dict:
        sampled = {name: rng.choice(values) for name, values in choices.items()}
        with_nulls = {
            name: None if rng.random() < 0.1 else value
            for name, value in sampled.items()
        }
        return with_nulls | overrides

    db_ids = [db["db_id"] for db in _DATABASES if db["tenant"] != "empty"] + [
        _UNREGISTERED_DB_ID
    ]
    db_agendas = [(db_id, agenda) for db_id in db_ids for agenda in (*AGENDAS, "OBJ")]
    tenants = sorted({db["tenant"] for db in _DATABASES})
    fetched_rows = [
        random_row(
            _FETCHED_VALUES,
            row_id=n,
            tenant=rng.choice(tenants[:3]),
            fetched_at=rng.choice(_BATCH_TIMESTAMPS),
        )
        for n in range(300)
    ]
    tables = {
        "source_databases": _DATABASES,
        "sync_tasks": _TASKS,
        "sync_metadata": [
            random_row(_LEDGER_VALUES, tenant=tenant, table_name=table)
            for tenant in (*tenants, "gone")
            for table in rng.sample([*AGENDAS, "SKz", "fa", "FA "], 5)
        ],
        "code_lists": [
            random_row(_CODE_ENTRY_VALUES, db_id=db_id, list_name=name, id=entry_id)
            for db_id in db_ids
            for name in sorted(set(CODE_LIST_BY_COLUMN.values()))
            for entry_id in rng.sample(range(4), 3)
        ],
        "partners": [
            random_row(_PARTNER_VALUES, db_id=db_id, id=partner_id)
            for db_id in db_ids
            for partner_id in rng.sample(range(-1, 16), 10)
        ],
        "doc_headers": [
            random_row(_HEADER_VALUES, db_id=db_id, agenda=agenda, id=header_id)
            for db_id, agenda in db_agendas
            for header_id in rng.sample(range(30), 26)
        ],
        "doc_lines": [
            random_row(_LINE_VALUES, db_id=db_id, agenda=agenda, id=line_id)
            for db_id, agenda in db_agendas
            for line_id in rng.sample(range(-2, 110), 90)
        ],
        "stock_cards": [
            random_row(_CARD_VALUES, db_id=db_id, id=card_id)
            for db_id in db_ids
            for card_id in rng.sample(range(20), 16)
        ],
        "card_prices": [
            random_row(_PRICE_VALUES, db_id=db_id)
            for db_id in db_ids
            for _ in range(25)
        ]
        * 2,
        "card_lots": [
            random_row(_LOT_VALUES, db_id=db_id) for db_id in db_ids for _ in range(25)
        ]
        * 2,
        "fetched_rows": fetched_rows + rng.choices(fetched_rows, k=40),
        "run_log": [
            dict(
                install_id=install_id,
                rotation=rotation,
                line_no=line_no,
                log_line=_generate_log_line(rng),
            )
            for install_id, line_count in enumerate([1, 1, 2, 3, 5, 8, 40, 150])
            for rotation in rng.sample(range(12), 2)
            for line_no in rng.sample(range(300_000), line_count)
        ],
    }

    def next_snapshot(table: str, choices: Mapping[str, list]) -> list[dict]:
        """Copy a table, dropping about a sixth of its rows and resampling one value in a third of the rest."""
        rows = [dict(original) for original in tables[table] if rng.random() > 1 / 6]
        for row in rng.sample(rows, len(rows) // 3):
            column = rng.choice(list(choices))
            row[column] = random_row(choices)[column]
        return rows

    new_lines = [
        random_row(_LINE_VALUES, db_id=db_id, agenda=agenda, id=200)
        for db_id, agenda in db_agendas
    ]
    return tables | {
        "later_code_lists": next_snapshot("code_lists", _CODE_ENTRY_VALUES),
        "later_partners": next_snapshot("partners", _PARTNER_VALUES),
        "later_doc_headers": [
            header | random_row(_UNPAID_VALUES)
            for header in next_snapshot("doc_headers", _HEADER_VALUES)
        ],
        "later_doc_lines": next_snapshot("doc_lines", _LINE_VALUES) + new_lines,
    }


def _generate_log_line(rng: random.Random) -> str:
    messages = rng.choices(_MESSAGES, k=rng.choice([1, 1, 1, 2]))
    level = rng.choice(["INFO", "INFO", "ERROR", "error"])
    return f"{rng.choice(_LOG_TIMES)} - sync - {level} - {' '.join(messages)}"


_MICROSECOND = timedelta(microseconds=1)
_CUTOFFS = [AS_OF - timedelta(days=days) for days in (0, 7, 14, 4000)]
_CHANGE_TIMESTAMPS = [
    cutoff + offset * _MICROSECOND for cutoff in _CUTOFFS for offset in (-1, 0, 1)
]
_DST_TRANSITION = datetime(2025, 3, 30, 2, 30, 0, 500)
_DAYS = [
    datetime(2025, 1, 6),
    datetime(2025, 6, 1),
    datetime(2025, 6, 30),
    datetime(2025, 7, 1),
]
_OUTLIER_DAYS = [datetime(2024, 7, 1), datetime(2052, 2, 29)]
_DATES = [
    *_DAYS,
    *(day - _MICROSECOND for day in _DAYS),
    _DST_TRANSITION,
    *_OUTLIER_DAYS,
]
_AMOUNTS = [
    Decimal(text)
    for text in ("0", "0.0001", "0.4995", "-0.5", "1", "-3", "12.3456", "99999.99")
]
_FOREIGN_KEYS = [0, 1, 2, 3, 9]
_TEXTS = ["", " ", "a", "A", "a ", "žluťoučký", "two\nlines", "\U0001f600", "Ａ"]
_CODES = ["", "a", "A", "a ", "\U0001f600", "Ａ"]

_UNREGISTERED_DB_ID = 99
_DATABASES = [
    database(5, "plain"),
    database(2, "plain", 1),
    database(9, "plain", 4, "erp_2024"),
    database(3, "../ž *=%2F", 0, "erp_2024"),
    database(4, "../ž *=%2F", 1),
    database(6, "no current", 1),
    database(7, ""),
    database(8, "empty"),
]
_TASKS = [
    task("plain", 1, "FA.sql", load_mode="full", days_back=0),
    task("plain", 2, "SKzCeny.sql", key_column="EAN"),
    task(
        "plain",
        5,
        "FA.sql",
        key_column="Kod",
        tenant_days_back=14,
        backfill_days_back=7,
    ),
    task("../ž *=%2F", 1, "PH.sql"),
    task("../ž *=%2F", 2, "ph.sql"),
    task("../ž *=%2F", 3, "SKz.sql", load_mode="full"),
    task("no current", 1, "PH.sql"),
    task("no current", 2, "FA.sql", load_mode="Full"),
    task("no database", 1, "nothing.sql"),
    task("", 1, "PH.sql", key_column="id"),
    task("empty", 1, "PH.sql"),
]
_LEDGER_VALUES = dict(
    last_sync_timestamp=_CUTOFFS,
    last_max_date=[day.date() for day in _DAYS],
    records_synced=[0, 7],
    sync_mode=["full", "incremental"],
    created_at=_CUTOFFS,
    updated_at=_CUTOFFS[:2],
)
_CODE_ENTRY_VALUES = dict(ids=_CODES, stext=_TEXTS)
_PARTNER_VALUES = dict(
    dic=[
        "",
        "  ",
        "cz 1",
        "CZ1",
        "čz1",
        "ČZ1",
        *(f"CZ{number}" for number in range(2, 25)),
    ],
    firma=_TEXTS,
    firma2=_TEXTS,
    refzeme=_FOREIGN_KEYS,
)
_HEADER_VALUES = dict(
    cislo=[
        "",
        "F",
        "7",
        "010",
        "F1",
        "F02",
        "F9",
        "f4",
        "F1\n",
        "\n3",
        "F" + "9" * 18,
        "F" + "0" * 19,
    ],
    datum=_DATES,
    datcreate=_CHANGE_TIMESTAMPS,
    datsave=[*_CHANGE_TIMESTAMPS, None, None],
    refad=list(range(16)),
    relstorn=[0, 0, 0, 0, 0, 1, -1],
    reltpfak=[1, 1, 1, 8, 8, 4, 5, 11, 14, 15, 18, 0],
    **dict.fromkeys(
        ["refcin", "refstr", "relforuh", "refkasa", "refsklad"], _FOREIGN_KEYS
    ),
    **dict.fromkeys(["pozn", "pozn2", "firma", "jmeno", "stext", "aucet"], _TEXTS),
)
_UNPAID_VALUES = dict(
    datsplat=[
        datetime(2025, 7, 2) - timedelta(days) - n * _MICROSECOND
        for days in (0, 30, 90)
        for n in (0, 1)
    ],
    kclikv=_AMOUNTS,
)
_LINE_VALUES = dict(
    refag=list(range(22)),
    kod=_CODES,
    vcislo=_CODES[:3],
    mnozstvi=[
        0.0,
        -0.0,
        1.0,
        1.0,
        2.5,
        -1.0,
        0.00004,
        0.12346,
        1e7,
        float("nan"),
        float("inf"),
    ],
    **dict.fromkeys(["refcin", "refstr"], _FOREIGN_KEYS),
    **dict.fromkeys(["stext", "aucet"], _TEXTS),
    **dict.fromkeys(["prenes", "kcjedn", "sleva", "kc"], _AMOUNTS),
)
_CARD_VALUES = dict(
    ids=_CODES,
    ean=_CODES,
    nazev=_TEXTS,
    vprviditelnostbi=[True, True, False],
    **dict.fromkeys(["stavz", "minlim", "vnakup"], _AMOUNTS),
    **{
        name: _FOREIGN_KEYS
        for name in CODE_LIST_BY_COLUMN
        if name in SCHEMAS["stock_cards"]
    },
)
_PRICE_VALUES = dict(
    refag=list(range(22)), refskceny=_FOREIGN_KEYS[:3], prodejc=_AMOUNTS, rabat=_AMOUNTS
)
_LOT_VALUES = dict(
    refag=list(range(22)),
    vcislo=_CODES,
    datexp=[
        _DAYS[-1] + timedelta(days) - offset * _MICROSECOND
        for days in (0, 31, 91)
        for offset in (0, 1)
    ],
    stavvc=_AMOUNTS,
    stavodlozvc=_AMOUNTS,
)

_BATCH_TIMESTAMPS = [
    _DST_TRANSITION,
    *(datetime(2025, 6, 24) + offset * _MICROSECOND for offset in (-1, 0, 1)),
    AS_OF,
]
_NUMBER_TEXTS = [
    "7.",
    ".5",
    "+4",
    "-1e3",
    "\t2.50\n",
    "1,5",
    "1 250.00",
    "",
    " ",
    ".",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x10",
    "1_000",
    " 1",
    "٣",
]
_FETCHED_VALUES = dict(
    id=[*_CODES, *map(str, range(12))],
    guid=[b"", b"\x0a\xff", bytes(range(16)), bytes(range(240, 256)), bytes(17)],
    datum=[
        "2025-01-15",
        " 2024-02-29\t",
        "2025-03-30T02:30:00",
        "2099-01-01 23:59:59.123456",
        "",
        "2025-02-30",
        "2025-1-5",
        "2025",
        "15.01.2025",
        "2025-01-15 24:00:00",
        "2025-01-15 10:00",
        "2025-01-15 10:00:00.1234567",
        "2025-01-15T10:00:00Z",
        "0000-01-01",
    ],
    kod=_CODES[:2],
    pozn=_TEXTS,
    mnozstvi=_NUMBER_TEXTS,
    kc=_NUMBER_TEXTS,
    pocet=[0.0, 1.5, float("nan"), float("-inf")],
    cena=_AMOUNTS,
    sleva=_AMOUNTS,
    relstorn=[0, -1],
    vyrizeno=[True, False, False],
    datdod=[date(2025, 7, 1), date(1999, 12, 31)],
    datsave=[_DST_TRANSITION, *_CHANGE_TIMESTAMPS],
)

# Log fragments, some deliberately malformed.
_LOG_TIMES = [
    "2025-03-30 01:59:59",
    "2025-03-30 02:30:00",
    "2025-03-30 03:00:00",
    "2025-04-06 02:30:00",
    "2025-04-06 02:30:01",
    "2025-06-01 00:00:00,123",
    "2025-02-30 02:00:00",
    "2025-06-01T02:00:00",
    "",
]
_MESSAGES = [
    "START synchronizace",
    "[a] START (backfill=False)",
    "[[b c] START (backfill=",
    "[] START (backfill=False)",
    "Synchronizace tabulky: FA",
    "Synchronizace tabulky: ",
    *["[a] db / FA (mode=incremental, backfill=False, days_back=7)"] * 4,
    "[a] d]b / PH (mode=full, backfill=True, days_back=999999999999)",
    "[a] db / FA (mode=incremental, backfill=False, days_back=1234567890123)",
    "✓ Tabulka FA úspěšně nahrána",
    *(f"[a] ✓ db / FA: {row_count} řádků (incremental)" for row_count in (0, 12, 7000)),
    "[a] ✓ db / PH: 5 řádků",
    "[a] ✓ db / FA: 5 řád",
    "✓ Synchronizace dokončena úspěšně za 12.9 sekund",
    "[a] ✓ Hotovo za 3s",
    "[a] ✓ Hotovo za 3.s",
    "✗ Synchronizace selhala po 1.5 sekundách",
    "[b c] ✗ Selhalo po 0.25s: kód 17",
    "ERROR - ERROR -  twice 007 more",
    "[a] " + "\U0001f600" * 120,
    "",
]
