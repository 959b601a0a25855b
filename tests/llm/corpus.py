"""Helpers for generating small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing sh wh".split(),
    "de": "sch ung ei ver lich keit ü ä ö tz pf ge".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}

# Names that operators use for their output or intermediate columns.
CLASHING_NAMES = (
    """score kept n_tokens n_words label row host line content start length words
bucket features probability original found file part component_id""".split()
)


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate words from random syllables. Different seeds produce almost no shared phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def edit_words(text: str, *positions: int) -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{position}x{len(positions)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_ASCII_LOWER))


def to_string_array(*texts: str) -> pa.Array:
    return pa.array(texts, pa.string())


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12 345 --- !!!",
    "Tab\tand\r\nBREAK\n\nand\xa0no-break space\x00 ŽLUŤ 😀 漢字 İ",
    "again and " * 30,
    "x" * 5000,
    generate_text(99, 40_000),
]
