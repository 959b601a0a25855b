"""Batch word tokenization with dictionary encoding, so each distinct word is processed once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from ledgerlift.llm.ragged import RaggedArray

# Spark regex for a word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. ``codes`` holds one row of ``vocabulary`` indices per text."""

    vocabulary: pa.Array
    codes: RaggedArray
    utf8: RaggedArray
    byte_starts: np.ndarray
    byte_ends: np.ndarray

    def mapped(self, lookup: np.ndarray) -> RaggedArray:
        """Map each word to its value in ``lookup``, which is indexed by vocabulary position."""
        return self.codes.with_values(lookup[self.codes.values])

    def character_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert inclusive ranges of batch-level word indices to per-text character offsets."""
        continuation_bytes = np.flatnonzero(self.utf8.values >> 6 == 2)
        text_byte_starts = self.utf8.bounds[
            np.searchsorted(self.codes.bounds, first, "right") - 1
        ]
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
            for byte_offsets in (
                text_byte_starts,
                self.byte_starts[first],
                self.byte_ends[last],
            )
        )
        return start - text_start, end - text_start


def split_words(texts: pa.Array, ideographs_apart: bool = False) -> TokenizedTexts:
    """Split non-null texts on ASCII whitespace.

    If ``ideographs_apart`` is set, each character from U+3000 to U+9FFF is a separate word, because
    Chinese and Japanese are written without spaces.
    """
    utf8 = RaggedArray.from_binary(texts)
    data = utf8.values
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(in_word[:-1] & in_word[1:])
    is_boundary[utf8.bounds] = True
    if ideographs_apart:
        ideograph_starts = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))
        is_boundary[ideograph_starts] = is_boundary[ideograph_starts + 3] = True

    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
    words = (
        RaggedArray.from_lengths(data[in_word], ends - starts)
        .to_binary()
        .dictionary_encode()
    )
    codes = RaggedArray(words.indices.to_numpy(), np.searchsorted(starts, utf8.bounds))
    return TokenizedTexts(
        words.dictionary.view(pa.large_string()), codes, utf8, starts, ends
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
