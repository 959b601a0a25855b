from __future__ import annotations

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from ledgerlift.llm.bpe import resolve_tokenizer_path
from tests.llm.corpus import (
    CLASHING_NAMES,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
)


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that builds a DataFrame of English documents from texts, with ids starting at 0."""
    return lambda *texts: table(
        DOCUMENT_SCHEMA,
        *((doc_id, text, "en", "a") for doc_id, text in enumerate(texts)),
    )


@pytest.fixture(scope="session")
def odd_rows():
    """Return edge-case rows: nulls in every column, empty and very long texts, and duplicate texts and rows."""
    rows = [(doc_id, text, "en", "a") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate_row = (-5, generate_text(1, 60), "en", "a")
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (2**62, generate_text(1, 60), None, None),
        (None, generate_text(2, 60), "en", "a"),
    ]


@pytest.fixture(scope="session")
def odd_documents(table, odd_rows):
    """Build a DataFrame of the edge-case rows, with extra columns that collide with operator column names."""
    extra_columns = dict.fromkeys(CLASHING_NAMES, lit("extra"))
    return table(DOCUMENT_SCHEMA, *odd_rows).withColumns(extra_columns).coalesce(3)


@pytest.fixture(scope="session")
def tokenizer_file():
    try:
        return resolve_tokenizer_path()
    except KeyError:
        pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="session")
def library_ids(tokenizer_file):
    """Return a function that encodes text to reference token ids using the tokenizers library."""
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
