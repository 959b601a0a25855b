"""Per-document text metrics implemented as native Spark column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerlift.llm.words import WORD_PATTERN

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def text_statistics(text: Column) -> Column:
    """Return a struct of (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words).

    ``text`` must not be null. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by an 8-gram that occurs more than once in the text.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_metrics(words: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": bind_once(lines, _count_duplicates),
            "n_repeat_words": bind_once(
                _ngram_hashes(words), _count_words_in_repeated_ngrams
            ),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in metrics.items())
        )

    return bind_once(extract_words(text), compute_metrics)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _ngram_hashes(words: Column) -> Column:
    def hash_windows(hashes: Column) -> Column:
        first_hashes = F.slice(
            hashes, 1, greatest(size(hashes) - (REPEAT_WINDOW - 1), lit(0))
        )
        return transform(
            first_hashes,
            lambda first, i: xxhash64(
                first, *(hashes[i + k] for k in range(1, REPEAT_WINDOW))
            ),
        )

    return bind_once(transform(words, lambda word: xxhash64(word)), hash_windows)


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count words covered by repeated n-grams, sorting by hash to avoid quadratic comparisons."""

    def find_duplicate_positions(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                *(get(sorted_windows, i + step)["hash"] for step in (-1, 1))
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["place"])

    def count_covered_words(positions: Column) -> Column:
        increments = transform(
            positions,
            lambda pos, i: least(pos - get(positions, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    indexed = transform(
        windows, lambda value, i: struct(value.alias("hash"), i.alias("place"))
    )
    word_count = bind_once(
        bind_once(sort_array(indexed), find_duplicate_positions), count_covered_words
    )
    return when(_count_duplicates(windows) > 0, word_count).otherwise(0)
