"""Detect benchmark items in training documents, including edited or paraphrased copies.

Rare word n-grams from the items serve as seeds. The passage around each seed hit in a document is
aligned with the item using Smith-Waterman. Seeds are joined map-side, one size-bounded block of items
at a time, so the corpus is never shuffled and no item or seed can become a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    col,
    collect_list,
    count_distinct,
    expr,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from ledgerlift.llm.alignment import MATCH, find_alignment_start, best_local_alignment
from ledgerlift.llm.ragged import RaggedArray, run_starts, window_hashes
from ledgerlift.llm.tasks import Columns, select_id_and_text, map_texts, sanitize_text
from ledgerlift.llm.words import TokenizedTexts, split_words, hash_strings
from ledgerlift.operators.joins import union_all, join_summary
from ledgerlift.operators.ordered import OrderedGroups
from ledgerlift.scratch import ScratchSpace
from ledgerlift.session import materialize

BLOCK_WORDS = 2_000_000

_MATCH_SCHEMA = (
    "doc_id bigint, item_id bigint, score bigint, similarity double, start bigint, end bigint, "
    "content bigint"
)


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for selecting seeds and accepting matches.

    An n-gram of ``seed_words`` words is rare unless it occurs in more than ``max_seed_items`` items,
    or each of its words occurs in more than that many and in over ``common_word_share`` of all items.
    An item with no rare n-gram falls back to all of its n-grams, so it can still be detected.

    An alignment matches if it reaches ``min_similarity`` of the item's maximum score, or the score
    of ``sure_words`` matching words. It must always reach the score of ``min_words`` matching
    words; shorter items must appear in full.
    """

    seed_words: int = 3
    max_seed_items: int = 5
    common_word_share: float = 0.05
    min_similarity: float = 0.5
    sure_words: int = 13
    min_words: int = 8

    def needed_score(self, item_length: int) -> float:
        required_words = min(self.min_similarity * item_length, self.sure_words)
        return MATCH * max(required_words, min(self.min_words, item_length))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Find benchmark items (item_id, text) in documents (doc_id, text).

    Returns (doc_id, item_id, score, similarity, start, end) with the best alignment for each matching
    document and item; ties go to the earliest. ``start`` and ``end`` are zero-based character
    offsets into the document, with ``end`` exclusive. Matching ignores case and punctuation.

    Null texts, empty texts and items shorter than a seed never match. Items are deduplicated;
    duplicate documents are each reported, and null ids are preserved. Texts of any length are
    searched in full, other columns are ignored, and an empty input returns no rows.
    """
    return _find_matches(documents, benchmark, rules, block_words).drop("content")


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    matches = materialize(
        _find_matches(documents, benchmark, rules, BLOCK_WORDS)
    ).alias("found")
    same_id = col("rows.doc_id").eqNullSafe(col("found.doc_id"))
    same_text = xxhash64(sanitize_text("rows.text")) == col("found.content")
    return documents.alias("rows").join(matches, same_id & same_text, "left_anti")


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules, block_words: int
) -> DataFrame:
    texts = select_id_and_text(documents).withColumn("content", xxhash64("text"))
    items = _build_seeded_items(benchmark, rules, block_words)
    block_ids = [row.block for row in items.select("block").distinct().collect()]
    block_matches = []
    for block_id in block_ids or [0]:
        index = _SeedIndex.of(items.where(col("block") == block_id).toArrow())
        broadcast_index = texts.sparkSession.sparkContext.broadcast(index)
        matches = map_texts(
            texts,
            lambda chunk: _search_chunk(chunk, broadcast_index.value, rules),
            _MATCH_SCHEMA,
        )
        block_matches.append(materialize(matches))
        broadcast_index.unpersist()
    return union_all(block_matches)


def _build_seeded_items(
    benchmark: DataFrame, rules: MatchRules, block_words: int
) -> DataFrame:
    """Return (item_id, words, seeds, block); a block exceeds ``block_words`` by at most one item."""
    texts = select_id_and_text(benchmark, "item_id").distinct()
    schema = "item_id bigint, words array<bigint>, ngrams array<bigint>"
    hashed = map_texts(
        texts, lambda chunk: _hash_items(chunk, rules.seed_words), schema
    )
    with ScratchSpace(benchmark.sparkSession) as scratch:
        items = scratch.store("items", hashed.withColumn("wording", xxhash64("words")))
        seeds = _select_rare_seeds(items.dropDuplicates(["wording"]), rules)
        seeded_items = scratch.store(
            "seeded", items.join(seeds, "wording").drop("ngrams")
        )
        ordered_items = OrderedGroups.by_range(seeded_items, [], ["wording", "item_id"])
    totals = ordered_items.running_totals({"words_so_far": size("words")})
    return totals.withColumn("block", expr(f"words_so_far div {block_words}"))


def _select_rare_seeds(items: DataFrame, rules: MatchRules) -> DataFrame:
    """Return (wording, seeds) for each distinct item, with seeds as (ngram, place) structs."""
    common_word_threshold = max(
        rules.max_seed_items, rules.common_word_share * items.count()
    )
    occurrences = items.select(
        "wording", posexplode(arrays_zip("words", "ngrams")).alias("place", "at")
    ).selectExpr("wording", "place", "at.words AS word", "at.ngrams AS ngram")

    def with_item_count(df: DataFrame, key: str) -> DataFrame:
        counts = occurrences.groupBy(key).agg(
            count_distinct("wording").alias(f"{key}_items")
        )
        return join_summary(df, counts, [key])

    ngram_window = (
        Window.partitionBy("wording")
        .orderBy("place")
        .rowsBetween(0, rules.seed_words - 1)
    )
    candidates = with_item_count(occurrences, "word").withColumn(
        "rarest", F.min("word_items").over(ngram_window)
    )
    is_rare = (col("ngram_items") <= rules.max_seed_items) & (
        col("rarest") <= common_word_threshold
    )
    seed = struct("ngram", "place")
    rare_seeds = collect_list(when(is_rare, seed))
    seeds = when(bool_or(is_rare), rare_seeds).otherwise(collect_list(seed))
    return (
        with_item_count(candidates, "ngram")
        .groupBy("wording")
        .agg(seeds.alias("seeds"))
    )


def _hash_alphanumeric_words(
    texts: pa.Array,
) -> tuple[RaggedArray, TokenizedTexts, np.ndarray]:
    """Hash the words that contain a letter or digit.

    Returns the hashes, all words, and the indices of the hashed words among all words.
    """
    words = split_words(texts, ideographs_apart=True)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pN\pM]+", ""
    )
    is_alphanumeric = (pc.binary_length(normalized).to_numpy() > 0)[words.codes.values]
    return (
        words.mapped(hash_strings(normalized)).where(is_alphanumeric),
        words,
        np.flatnonzero(is_alphanumeric),
    )


def _hash_items(chunk: pa.RecordBatch, seed_words: int) -> Columns:
    hashes = _hash_alphanumeric_words(chunk["text"])[0]
    words, ngrams = (
        pa.ListArray.from_arrays(ragged.bounds, ragged.values.view(np.int64))
        for ragged in (hashes, window_hashes(hashes, seed_words))
    )
    return {"item_id": chunk["item_id"], "words": words, "ngrams": ngrams}


@dataclass(frozen=True)
class _SeedIndex:
    """Inverted index of the seeds in one block of items.

    Row ``i`` of ``postings`` lists the (item, position) occurrences of seed ``i``.
    """

    item_ids: pa.Array
    words: RaggedArray
    seeds: pd.Index
    postings: RaggedArray

    @classmethod
    def of(cls, items: pa.Table) -> _SeedIndex:
        words = items["words"].combine_chunks()
        seeds = items["seeds"].combine_chunks()
        ngrams, positions = (field.to_numpy() for field in seeds.flatten().flatten())
        order = np.argsort(ngrams)
        starts = run_starts(ngrams[order])
        postings = np.column_stack(
            [seeds.value_parent_indices().to_numpy(), positions]
        )[order]
        return cls(
            items["item_id"].combine_chunks(),
            RaggedArray.from_lengths(
                words.flatten().to_numpy().view(np.uint64),
                words.value_lengths().to_numpy(),
            ),
            pd.Index(ngrams[order][starts].view(np.uint64)),
            RaggedArray(postings, np.append(starts, len(order))),
        )

    def passages(
        self, texts: RaggedArray, seed_words: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return the (text, item, start, end) passage around each seed hit, merging overlaps."""
        ngrams = window_hashes(texts, seed_words)
        seed_indices = self.seeds.get_indexer(ngrams.values)
        hits = np.flatnonzero(seed_indices >= 0)
        postings = self.postings.take(seed_indices[hits])
        hits, (item_idx, position) = hits[postings.owners], postings.values.T
        text_idx = np.searchsorted(ngrams.bounds, hits, "right") - 1
        item_start = hits - ngrams.bounds[text_idx] - position

        # Cover the item and pad each side by its length to allow for insertions.
        order = np.lexsort((item_start, item_idx, text_idx))
        text_idx = text_idx[order]
        item_idx = item_idx[order]
        item_start = item_start[order]
        item_length = self.words.lengths[item_idx]
        start = np.maximum(item_start - item_length, 0)
        end = item_start + 2 * item_length
        group_starts = run_starts(
            text_idx, item_idx, np.cumsum(start > np.roll(end, 1))
        )
        merged_ends = np.maximum.reduceat(end, group_starts)
        return zip(
            text_idx[group_starts],
            item_idx[group_starts],
            start[group_starts],
            merged_ends,
            strict=True,
        )


def _search_chunk(
    chunk: pa.RecordBatch, index: _SeedIndex, rules: MatchRules
) -> Columns:
    texts, words, word_indices = _hash_alphanumeric_words(chunk["text"])
    best_matches: dict[tuple[int, int], tuple[int, int, int]] = {}
    for text_idx, item_idx, start, end in index.passages(texts, rules.seed_words):
        item = index.words[item_idx]
        passage = texts[text_idx][start:end]
        score, item_end, last = best_local_alignment(item, passage)
        if (
            score >= rules.needed_score(len(item))
            and score > best_matches.get((text_idx, item_idx), [0])[0]
        ):
            first = find_alignment_start(item, passage, item_end, last)
            offset = texts.bounds[text_idx]
            best_matches[text_idx, item_idx] = (
                score,
                offset + start + first,
                offset + start + last - 1,
            )

    matches = np.array(
        [(*pair, *match) for pair, match in best_matches.items()], np.int64
    ).reshape(-1, 5)
    text_idx, item_idx, score, first, last = matches.T
    start, end = words.character_spans(word_indices[first], word_indices[last])
    return {
        "doc_id": chunk["doc_id"].take(text_idx),
        "item_id": index.item_ids.take(item_idx),
        "score": score,
        "similarity": score / (MATCH * index.words.lengths[item_idx]),
        "start": start,
        "end": end,
        "content": chunk["content"].take(text_idx),
    }
