"""Vectorised word shingling and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlift.llm.ragged import RaggedArray, splitmix64, window_hashes
from ledgerlift.llm.words import split_words, hash_strings

BAND_ROWS = 5

_LOW_HALF = np.uint64(2**32 - 1)
_HALF = np.uint64(32)
_UNSET = np.iinfo(np.uint64).max


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return the sorted, distinct shingle hashes of each text after ASCII lowercasing.

    A text shorter than ``shingle_words`` is padded to one shingle. A text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = words.mapped(hash_strings(words.vocabulary))
    padding = np.where(
        hashes.lengths > 0, np.maximum(shingle_words - hashes.lengths, 0), 0
    )
    padded = np.insert(hashes.values, np.repeat(hashes.bounds[1:], padding), 0)
    shingles = window_hashes(
        RaggedArray.from_lengths(padded, hashes.lengths + padding), shingle_words
    )
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first_occurrence = np.append(
        shingles.values != np.roll(shingles.values, 1), True
    )
    is_first_occurrence[shingles.bounds] = True
    return shingles.where(is_first_occurrence[:-1])


def compute_signatures(sets: RaggedArray, size: int) -> np.ndarray:
    """Compute a signature of ``size`` slots per set. The slot match rate estimates Jaccard similarity.

    Each element permutes the slots with a Fisher-Yates shuffle and generates the candidate value
    ``rank + fraction`` for the slot at each rank; each slot keeps its minimum. An element uses each
    rank only once, so it cannot dominate many slots by chance, which reduces variance. Later ranks
    always produce larger values, so a set terminates early once all its slots are filled. For a
    large set, this happens after the first rank.
    """
    signatures = np.full((len(sets), size), _UNSET)
    elements, set_ids = sets.values, sets.owners
    permutations = np.tile(
        np.arange(size, dtype=np.min_scalar_type(size)), len(elements)
    )
    offsets = np.arange(len(elements)) * size
    for rank in range(size):
        hashes = splitmix64(elements, rank)
        swap_indices = (
            offsets
            + rank
            + ((hashes >> _HALF) * np.uint64(size - rank) >> _HALF).view(np.int64)
        )
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[offsets + rank]
        candidates = np.uint64(rank) << _HALF | hashes & _LOW_HALF
        np.minimum.at(signatures.reshape(-1), set_ids * size + slots, candidates)

        active = np.flatnonzero((signatures.max(axis=1) == _UNSET)[set_ids])
        if not len(active):
            break
        elements = elements[active]
        set_ids = set_ids[active]
        offsets = offsets[active]
    return signatures


def required_band_count(similarity: float, miss_probability: float) -> int:
    """Return the LSH band count that caps the false negative rate at the given similarity."""
    if similarity >= 1:
        return 1
    return math.ceil(math.log(miss_probability) / math.log1p(-(similarity**BAND_ROWS)))


def compute_band_keys(sets: RaggedArray, num_bands: int) -> np.ndarray:
    """Compute ``num_bands`` LSH bucket keys per set, each hashing ``BAND_ROWS`` signature values."""
    signatures = compute_signatures(sets, num_bands * BAND_ROWS).reshape(
        len(sets), num_bands, BAND_ROWS
    )
    keys = splitmix64(np.arange(num_bands))
    for row in range(BAND_ROWS):
        keys = splitmix64(keys ^ signatures[:, :, row])
    return keys.view(np.int64)
