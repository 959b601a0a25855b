"""Span-level language identification for mixed-language text.

A word's script determines its candidate languages, which are scored by a character n-gram naive
Bayes model. Viterbi decoding then finds the best label sequence for the whole text, applying a
penalty for each language switch.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, lit, struct

from ledgerlift.llm.ragged import RaggedArray, run_starts
from ledgerlift.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    iter_chunk_slices,
    map_texts,
    releasing_memory,
    ship_library,
    sanitize_text,
)
from ledgerlift.llm.words import split_words

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
MIN_SCORE = 0.4
MAX_LANGUAGES = 256

# Code point ranges per script. Letters outside these ranges share one fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x41, 0x2AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
_NOT_A_LETTER = 0
_MIN_SCRIPT_SHARE = 0.01
_NGRAM_CHARACTERS = 4
_NGRAM_BITS = 17
_NUM_NGRAM_BUCKETS = 1 << _NGRAM_BITS
_SMOOTHING = 0.01
_EXCLUDED_SCORE = -1000.0
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """Model parameters with one row per language, in descending order of training data size.

    Each language takes 0.5 MB regardless of corpus size.
    """

    languages: list[str]
    ngram_log_probabilities: np.ndarray
    writes_script: np.ndarray


def train_language_profiles(documents: DataFrame) -> LanguageProfiles:
    """Train language profiles from script and hashed n-gram counts over all (text, lang) rows.

    Rows with a null language or no letters are ignored, and duplicate rows count each time.
    To bound the model size, more than ``MAX_LANGUAGES`` languages raises ``ValueError``.
    """
    labelled_df = documents.select(
        col("lang").cast("string").alias("lang"), sanitize_text()
    ).dropna()
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"cannot tell more than {MAX_LANGUAGES} languages apart")
    partial_counts_df = map_texts(
        labelled_df, _count_features, "lang string, feature int, count bigint"
    )
    totals = (
        partial_counts_df.groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    labels = totals["lang"].combine_chunks().dictionary_encode()
    languages = labels.dictionary.to_pylist()
    counts = np.zeros((len(languages), _NUM_NGRAM_BUCKETS + _NUM_SCRIPTS), np.float32)
    counts[labels.indices.to_numpy(), totals["feature"].to_numpy()] = totals[
        "count"
    ].to_numpy()
    order = sorted(
        range(len(languages)), key=lambda i: (-counts[i].sum(), languages[i])
    )
    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts[order], [_NUM_NGRAM_BUCKETS])
    )
    return LanguageProfiles(
        [languages[i] for i in order],
        np.log((1 - _SMOOTHING) * ngram_freqs + _SMOOTHING / _NUM_NGRAM_BUCKETS),
        script_freqs >= _MIN_SCRIPT_SHARE,
    )


def identify_languages(
    documents: DataFrame,
    profiles: LanguageProfiles,
    switch_penalty: float = SWITCH_PENALTY,
) -> DataFrame:
    """Map each (doc_id, text) row to a (doc_id, lang_pred, score, spans) row.

    ``spans`` lists (lang, start, end) with zero-based, end-exclusive character offsets. ``lang_pred``
    is the language covering the most letters; ties go to the language with more training text.
    ``score`` is the fraction of all letters in that language's spans, with each span weighted by its
    posterior probability. Letters in a script that no trained language uses count toward no language.

    Text that is null or has no letters yields ``und`` with score 0 and no spans, as does every text
    if the profiles are empty. Texts of any length are labelled in full. Duplicate rows and null ids
    pass through, and other columns are ignored.
    """
    prediction = _language_id_column(documents.sparkSession, profiles, switch_penalty)
    return documents.select("doc_id", prediction.alias("found")).select(
        "doc_id", "found.*"
    )


def filter_identified_documents(
    documents: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score``, preserving all columns."""
    prediction = _language_id_column(documents.sparkSession, profiles, SWITCH_PENALTY)
    return documents.where(prediction["score"] >= min_score)


def viterbi(
    scores: np.ndarray, texts: RaggedArray, switch_penalty: float
) -> np.ndarray:
    """Return the best language label for each word, given emission scores ``scores[language, code]``.

    Decoding is vectorized across texts, one word position per step. Texts are sorted by descending
    length, so the active ones always form a prefix.
    """
    lengths = texts.lengths
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
    active_counts = len(texts) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = np.concatenate([[0], np.cumsum(active_counts)])
    positions = (
        step_offsets[RaggedArray.ranges(np.zeros_like(lengths), lengths).values]
        + length_rank[texts.owners]
    )
    codes = np.empty_like(texts.values)
    codes[positions] = texts.values
    steps = list(pairwise(step_offsets.tolist()))

    # Score of the best path ending in each language, relative to the best path overall.
    path_scores = scores.take(codes, axis=1)
    prev_scores = np.zeros((len(scores), len(texts)), scores.dtype)
    for start, end in steps:
        step_scores = path_scores[:, start:end]
        step_scores += np.maximum(prev_scores[:, : end - start], -switch_penalty)
        step_scores -= np.maximum.reduce(step_scores)
        prev_scores = step_scores

    labels = path_scores.argmax(axis=0)
    keep_label = path_scores >= -switch_penalty
    columns = np.arange(len(codes))
    for (start, _), (next_start, next_end) in reversed(list(pairwise(steps))):
        next_labels = labels[next_start:next_end]
        step_slice = slice(start, start + next_end - next_start)
        np.copyto(
            labels[step_slice],
            next_labels,
            where=keep_label[next_labels, columns[step_slice]],
        )
    return labels[positions]


def _language_id_column(
    spark: SparkSession, profiles: LanguageProfiles, penalty: float
) -> Column:
    if not profiles.languages:
        return struct(lit(UNDETERMINED), lit(0.0), array()).cast(
            f"struct<{_RESULT_SCHEMA}>"
        )
    ship_library(spark)
    profiles_bc = spark.sparkContext.broadcast(profiles)
    chunk_bytes = CHUNK_BYTES * 8 // max(8, len(profiles.languages))

    @arrow_udf(_RESULT_SCHEMA)
    def identify(texts: pa.Array) -> pa.Array:
        with releasing_memory():
            return pa.concat_arrays(
                [
                    _identify_batch(texts[chunk], profiles_bc.value, penalty)
                    for chunk in iter_chunk_slices(texts, chunk_bytes)
                ]
            )

    return identify(sanitize_text())


def _identify_batch(
    texts: pa.Array, profiles: LanguageProfiles, penalty: float
) -> pa.StructArray:
    words = split_words(texts, ideographs_apart=True)
    features = _WordFeatures.of(words.vocabulary)
    scores, has_known_script = features.scores(profiles)
    has_letter = features.letters[words.codes.values] > 0
    alpha_words = words.codes.where(has_letter)
    labels = viterbi(scores, alpha_words, penalty)
    text_indices = alpha_words.owners

    span_starts = run_starts(text_indices, labels)
    spans = RaggedArray(alpha_words.values, np.append(span_starts, len(labels)))
    span_text_indices = text_indices[span_starts]
    span_labels = labels[span_starts]
    span_scores = np.array(
        [spans.with_values(row[spans.values]).sums() for row in scores], float
    )
    odds = np.exp(span_scores - span_scores.max(axis=0))
    posterior = odds[span_labels, np.arange(len(spans))] / odds.sum(axis=0)
    span_letter_counts = spans.with_values(
        (features.letters * has_known_script)[spans.values]
    ).sums()

    letter_counts, weighted_counts = np.zeros((2, len(texts), len(scores)))
    np.add.at(letter_counts, (span_text_indices, span_labels), span_letter_counts)
    np.add.at(
        weighted_counts,
        (span_text_indices, span_labels),
        span_letter_counts * posterior,
    )
    best_labels = letter_counts.argmax(axis=1)
    total_letters = words.mapped(features.letters).sums()

    languages = pa.array([*profiles.languages, UNDETERMINED])
    word_indices = np.flatnonzero(has_letter)
    starts, ends = words.character_spans(
        word_indices[span_starts], word_indices[spans.bounds[1:] - 1]
    )
    spans_by_text = pa.ListArray.from_arrays(
        np.searchsorted(span_text_indices, np.arange(len(texts) + 1)),
        pa.StructArray.from_arrays(
            [languages.take(span_labels), starts, ends], ["lang", "start", "end"]
        ),
    )
    predictions = languages.take(np.where(total_letters > 0, best_labels, len(scores)))
    score = weighted_counts[np.arange(len(texts)), best_labels] / np.maximum(
        total_letters, 1
    )
    return pa.StructArray.from_arrays(
        [predictions, score, spans_by_text], ["lang_pred", "score", "spans"]
    )


def _count_features(chunk: pa.RecordBatch) -> Columns:
    languages, features, counts = [], [], []
    for language in chunk["lang"].unique().to_pylist():
        texts = chunk["text"].filter(pc.equal(chunk["lang"], language))
        words = split_words(texts, ideographs_apart=True)
        totals = _WordFeatures.of(words.vocabulary).feature_counts(
            np.bincount(words.codes.values)
        )
        features.append(np.flatnonzero(totals))
        counts.append(totals[features[-1]])
        languages += [language] * len(features[-1])
    return {
        "lang": languages,
        "feature": np.concatenate(features),
        "count": np.concatenate(counts),
    }


@dataclass(frozen=True)
class _WordFeatures:
    """Features per distinct word: letter count, first letter's script and hashed n-grams by length."""

    letters: np.ndarray
    scripts: np.ndarray
    ngrams: list[RaggedArray]

    @classmethod
    def of(cls, words: pa.Array) -> _WordFeatures:
        """Extract features from lowercased words, treating word boundaries and non-letters as padding."""
        lowercased = pc.utf8_lower(words)
        padded = "".join(
            f" {word} " for word in lowercased.to_numpy(zero_copy_only=False)
        )
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
        scripts = RaggedArray.from_lengths(
            _script_table()[code_points], pc.utf8_length(lowercased).to_numpy() + 2
        )
        is_letter = scripts.values != _NOT_A_LETTER
        letters = scripts.where(is_letter)
        first_script = np.append(letters.values, 0)[letters.bounds[:-1]] * (
            letters.lengths > 0
        )

        code_points = np.append(
            code_points * is_letter, np.zeros(_NGRAM_CHARACTERS, np.uint32)
        )
        hashes = np.zeros(len(is_letter), np.uint32)
        ngrams = []
        is_valid_ngram = is_letter
        for length in range(1, _NGRAM_CHARACTERS + 1):
            last_chars = code_points[length - 1 :][: len(hashes)]
            hashes = ((hashes ^ hashes >> 15) + last_chars + np.uint32(1)) * np.uint32(
                0x9E3779B1
            )
            if length == 2:
                is_valid_ngram = is_letter | (last_chars > 0)
            ngrams.append(
                scripts.with_values(hashes >> (32 - _NGRAM_BITS)).where(is_valid_ngram)
            )
            is_valid_ngram = is_valid_ngram & (last_chars > 0)
        return cls(letters.lengths, first_script, ngrams)

    def feature_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return n-gram counts followed by script counts, weighted by word frequency."""
        ngram_counts = sum(
            np.bincount(
                rows.values, np.repeat(word_counts, rows.lengths), _NUM_NGRAM_BUCKETS
            )
            for rows in self.ngrams
        )
        script_counts = np.bincount(
            self.scripts, word_counts * self.letters, _NUM_SCRIPTS
        )
        return np.concatenate([ngram_counts, script_counts]).astype(np.int64)

    def scores(self, profiles: LanguageProfiles) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's log odds relative to its best language, and whether any language uses its script."""
        scores = np.array(
            [
                sum(
                    rows.with_values(log_probs.take(rows.values)).sums()
                    for rows in self.ngrams
                )
                for log_probs in profiles.ngram_log_probabilities
            ]
        )
        # Each letter appears in n-grams of every length, so rescale to avoid overcounting it.
        scores /= _NGRAM_CHARACTERS
        is_candidate = profiles.writes_script[:, self.scripts]
        has_known_script = is_candidate.any(axis=0)
        scores -= scores.max(
            axis=0, where=is_candidate | ~has_known_script, initial=-np.inf
        )
        scores = (
            np.where(
                is_candidate, np.maximum(scores, _EXCLUDED_SCORE / 2), _EXCLUDED_SCORE
            )
            * has_known_script
        )
        return scores.astype(np.float32), has_known_script


@cache
def _script_table() -> np.ndarray:
    """Build a lookup table from code point to script id."""
    table = np.ones(sys.maxunicode + 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=2):
        for first, last in ranges:
            table[first : last + 1] = script_id
    table[~np.char.isalpha(np.arange(len(table), dtype=np.uint32).view("U1"))] = (
        _NOT_A_LETTER
    )
    return table
