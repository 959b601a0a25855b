"""Smith-Waterman local alignment of two sequences of word hashes, in linear memory."""

from __future__ import annotations

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def best_local_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best alignment's score and its exclusive end offsets in the item and the passage.

    Ties go to the alignment that ends first. Each matrix row is vectorized: gaps along the row
    reduce to a running maximum after subtracting each column's cumulative gap penalty.
    """
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, start=1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        passage_end = int(row.argmax())
        if row[passage_end] > best[0]:
            best = int(row[passage_end]), item_end, passage_end
    return best


def find_alignment_start(
    item: np.ndarray, passage: np.ndarray, item_end: int, passage_end: int
) -> int:
    """Find the best alignment's start offset in the passage by aligning backwards from its end."""
    return (
        passage_end
        - best_local_alignment(item[:item_end][::-1], passage[:passage_end][::-1])[2]
    )
