"""Exact unigram and bigram counts for a corpus."""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerlift.llm.blocks import (
    BlockLayout,
    deserialize_array,
    hashes_to_keys,
    serialize_arrays,
)
from ledgerlift.llm.ragged import run_starts, splitmix64
from ledgerlift.llm.tasks import Columns, map_groups, map_texts
from ledgerlift.llm.words import split_words, hash_strings

# Key of the end-of-text token, which also serves as the context of a text's first word.
_BOUNDARY_KEY = 0

# Per word: its token count, and the number of singleton bigrams in which it comes first and second.
WORD_COUNT_DTYPES = {"count": np.int64, "lone_first": np.int64, "lone_second": np.int64}


def pair_keys(
    word_keys: np.ndarray, first_indices: np.ndarray, second_indices: np.ndarray
) -> np.ndarray:
    """Compute the keys of bigrams whose words are given as indices into ``word_keys``."""
    return (
        hashes_to_keys(splitmix64(word_keys))[first_indices] ^ word_keys[second_indices]
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts encoded as indices into its sorted word keys; 0 is the boundary token."""

    words: np.ndarray
    codes: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> TokenizedTexts:
        tokenized = split_words(pc.ascii_lower(texts))
        keys = np.maximum(
            hashes_to_keys(hash_strings(tokenized.vocabulary)), _BOUNDARY_KEY + 1
        )
        word_keys, indices = np.unique(
            np.append(keys, _BOUNDARY_KEY), return_inverse=True
        )
        codes = tokenized.mapped(indices.astype(np.int32))
        return cls(word_keys, np.insert(codes.values, codes.bounds[1:], 0))

    @classmethod
    def of_row(cls, row: pa.RecordBatch | pa.Table) -> TokenizedTexts:
        return cls(
            deserialize_array(row, "words"), deserialize_array(row, "codes", np.int32)
        )

    @property
    def contexts(self) -> np.ndarray:
        return np.roll(self.codes, 1)

    @property
    def pair_keys(self) -> np.ndarray:
        return pair_keys(self.words, self.contexts, self.codes)


@dataclass(frozen=True)
class BigramCounts:
    """Distinct bigrams and their counts. ``firsts`` and ``seconds`` are indices into ``words``."""

    words: np.ndarray
    firsts: np.ndarray
    seconds: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_words(
        cls, first_words: np.ndarray, second_words: np.ndarray, counts: np.ndarray
    ) -> BigramCounts:
        word_keys, indices = np.unique(
            np.concatenate([first_words, second_words]), return_inverse=True
        )
        return cls(word_keys, *np.split(indices.astype(np.int32), 2), counts)

    @classmethod
    def of_row(cls, row: pa.RecordBatch | pa.Table) -> BigramCounts:
        indices = (
            deserialize_array(row, name, np.int32) for name in ("firsts", "seconds")
        )
        return cls(
            deserialize_array(row, "words"), *indices, deserialize_array(row, "counts")
        )

    @property
    def keys(self) -> np.ndarray:
        return pair_keys(self.words, self.firsts, self.seconds)

    def sums_by_word(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum the per-bigram values by first word and, separately, by second word."""
        return tuple(
            np.bincount(indices, values, len(self.words)).astype(np.int64)
            for indices in (self.firsts, self.seconds)
        )


BIGRAM_COLUMNS = [field.name for field in fields(BigramCounts)]


def count_bigrams(
    texts: DataFrame, num_shards: int, chunk_bytes: int, part: int, num_parts: int
) -> DataFrame:
    """Count bigrams, returning one row per shard for which ``shard % num_parts == part``.

    Each row holds the keys of singleton bigrams in ``lone_keys``, the other bigrams as
    ``BigramCounts``, and the shard's partial counts (``WORD_COUNT_DTYPES``) for each word in ``key``.
    """
    layout = BlockLayout(num_shards, {"first": np.int64, "count": np.int32})

    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        tokens = TokenizedTexts.of_texts(chunk["text"])
        keys = tokens.pair_keys
        indices = np.flatnonzero(layout.shard_of(keys) % num_parts == part)
        indices = indices[np.argsort(keys[indices])]
        starts = run_starts(keys[indices])
        indices, counts = indices[starts], np.diff(starts, append=len(indices))
        return layout.pack(
            keys[indices], first=tokens.words[tokens.contexts[indices]], count=counts
        )

    def count_shard(blocks: pa.Table) -> Columns:
        keys, values = layout.unpack(blocks)
        order = np.argsort(keys)
        starts = run_starts(keys[order])
        counts = np.add.reduceat(values["count"][order], starts, dtype=np.int64)
        keys = keys[order[starts]]
        first_words = values["first"][order[starts]]
        is_singleton = counts == 1
        # XOR is its own inverse, so the second word can be recovered instead of being shuffled.
        second_words = keys ^ hashes_to_keys(splitmix64(first_words))
        bigrams = BigramCounts.of_words(first_words, second_words, counts)
        word_counts = bigrams.sums_by_word(counts)[1], *bigrams.sums_by_word(
            is_singleton
        )
        return {"shard": blocks["shard"][:1]} | serialize_arrays(
            lone_keys=keys[is_singleton],
            **vars(
                BigramCounts.of_words(
                    first_words[~is_singleton],
                    second_words[~is_singleton],
                    counts[~is_singleton],
                )
            ),
            key=bigrams.words,
            **dict(zip(WORD_COUNT_DTYPES, word_counts, strict=True)),
        )

    array_fields = ", ".join(
        f"{name} binary"
        for name in ("lone_keys", *BIGRAM_COLUMNS, "key", *WORD_COUNT_DTYPES)
    )
    blocks = map_texts(texts, count_chunk, layout.schema, chunk_bytes)
    return map_groups(blocks, ["shard"], count_shard, f"shard bigint, {array_fields}")
