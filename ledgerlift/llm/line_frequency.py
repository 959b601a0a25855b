"""Quality rules that remove per-host boilerplate lines and reject documents with too little left.

Only native Spark functions are used. Lines are shuffled as hashes. Full texts are shuffled only if
the caller selects the cleaned text, and then by document, never by host or line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerlift.functions.names import quoted
from ledgerlift.llm.text_statistics import bind_once, text_statistics, extract_words
from ledgerlift.operators.joins import join_summary
from ledgerlift.scratch import ScratchSpace
from ledgerlift.session import materialize


@dataclass(frozen=True)
class BoilerplateRules:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is boilerplate if it appears in more than ``host_share`` of its host's distinct documents.
    This threshold is clamped between ``lowest_limit`` documents, which protects small hosts, and
    ``highest_limit``.
    """

    host_share: float = 0.005
    lowest_limit: int = 3
    highest_limit: int = 1000
    min_words: int = 20
    max_repeat_percent: int = 30
    min_words_left: int = 10
    min_percent_left: int = 25


def evaluate_documents(
    documents: DataFrame,
    host_col: str = "source",
    rules: BoilerplateRules = BoilerplateRules(),
) -> DataFrame:
    """Return the metrics, cleaned text and quality flags for each (doc_id, text, host) row.

    The output columns are doc_id, the ``text_statistics`` fields, base_failed (too short or
    repetitive before cleaning), kept, depleted (too little text remains after cleaning),
    n_lines_removed, n_words_left and clean_text.

    Line comparison ignores case, whitespace and numeric values. Documents with identical text are
    counted once and get the same result, so duplicate rows and exact copies do not turn their own
    lines into boilerplate. A line exactly at the threshold is retained. Rows with a null host are
    treated as one host, a null text is treated as empty and fails, and rows with a null id are
    evaluated normally. Texts are never truncated, and other columns are ignored.
    """
    return _apply_quality_rules(documents, host_col, rules).drop("original")


def remove_boilerplate(
    documents: DataFrame,
    host_col: str = "source",
    rules: BoilerplateRules = BoilerplateRules(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_documents``, with all columns and the cleaned text."""
    valid_documents = _apply_quality_rules(documents, host_col, rules).where("kept")
    return valid_documents.select(
        *(
            (col("clean_text") if name == "text" else col("original")[name]).alias(name)
            for name in documents.columns
        )
    )


def _apply_quality_rules(
    documents: DataFrame, host_col: str, rules: BoilerplateRules
) -> DataFrame:
    text = coalesce(col("text").cast("string"), lit(""))
    keyed_docs = documents.select(
        struct(*(quoted(name) for name in documents.columns if name != "text")).alias(
            "original"
        ),
        "doc_id",
        xxhash64(quoted(host_col)).alias("host"),
        xxhash64(quoted(host_col), text).alias("content"),
        text.alias("text"),
    )
    removals = _find_lines_to_remove(keyed_docs, rules).withColumnsRenamed(
        {"doc_id": "of_id", "content": "of_text"}
    )
    with_stats = keyed_docs.select("*", inline(array(text_statistics(col("text")))))
    join_condition = col("doc_id").eqNullSafe(col("of_id")) & (
        col("content") == col("of_text")
    )
    joined = with_stats.join(removals, join_condition, "left")

    n_words = col("n_words")
    removed_indices = coalesce("removed_lines", array())
    n_words_left = n_words - coalesce("removed_words", lit(0))
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    too_few_words_left = (n_words_left < n_words) & (
        (n_words_left < rules.min_words_left)
        | (100 * n_words_left < rules.min_percent_left * n_words)
    )
    return joined.select(
        "doc_id",
        *with_stats.columns[len(keyed_docs.columns) :],
        base_failed.alias("base_failed"),
        (~base_failed & ~too_few_words_left).alias("kept"),
        too_few_words_left.alias("depleted"),
        size(removed_indices).cast("bigint").alias("n_lines_removed"),
        n_words_left.alias("n_words_left"),
        _remove_lines(col("text"), removed_indices).alias("clean_text"),
        "original",
    )


def _find_lines_to_remove(documents: DataFrame, rules: BoilerplateRules) -> DataFrame:
    """Return (doc_id, content, removed_lines, removed_words) for documents with boilerplate."""
    with ScratchSpace(documents.sparkSession) as scratch:
        lines = scratch.store("lines", _hash_lines(documents))
        frequent_lines = scratch.store("frequent", _find_frequent_lines(lines, rules))
        boilerplate_lines = lines.join(frequent_lines, ["host", "line"], "left_semi")
        lines_by_document = boilerplate_lines.groupBy("doc_id", "content").agg(
            collect_set(struct("number", "words")).alias("lines")
        )
        n_words_removed = aggregate(
            "lines.words", lit(0), lambda acc, count: acc + count
        )
        return materialize(
            lines_by_document.select(
                "doc_id",
                "content",
                col("lines.number").alias("removed_lines"),
                n_words_removed.alias("removed_words"),
            )
        )


def _hash_lines(documents: DataFrame) -> DataFrame:
    key_cols = ["doc_id", "host", "content"]
    normalized = regexp_replace(lower("text"), "[0-9]+", "0")
    words_per_line = transform(
        split(normalized, "\n"), lambda line: extract_words(line)
    )
    lines = documents.select(
        *key_cols, posexplode(words_per_line).alias("number", "words")
    )
    return lines.where(size("words") > 0).select(
        *key_cols,
        "number",
        xxhash64("words").alias("line"),
        size("words").alias("words"),
    )


def _find_frequent_lines(lines: DataFrame, rules: BoilerplateRules) -> DataFrame:
    """Return the (host, line) pairs whose document frequency exceeds the threshold.

    Distinct counts shuffle by content hash first, which avoids skew from a hot host or line.
    """
    host_counts = lines.groupBy("host").agg(
        count_distinct("content").alias("host_documents")
    )
    line_counts = lines.groupBy("host", "line").agg(
        count_distinct("content").alias("documents")
    )
    candidates = join_summary(
        line_counts.where(col("documents") > rules.lowest_limit), host_counts, ["host"]
    )
    threshold = least(
        col("host_documents") * rules.host_share, lit(rules.highest_limit)
    )
    return candidates.where(col("documents") > threshold).select("host", "line")


def _remove_lines(text: Column, removed_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return when(size(removed_indices) == 0, text).otherwise(
        bind_once(split(text, "\n"), join_remaining_lines)
    )
