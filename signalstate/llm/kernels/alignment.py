"""Smith-Waterman local alignment of two word sequences."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs the score into the high bits and the alignment's start offset into the low bits,
# so taking a maximum propagates both.
_POINT = 2**32


class Alignment(NamedTuple):
    """The best alignment's score and its word range ``[start, end)`` in the passage."""

    score: int
    start: int
    end: int


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment, breaking ties by earliest end position in the item.

    The scoring matrix is filled row by row, using a running maximum to resolve gaps within a row.
    """
    offsets = np.arange(len(passage) + 1)
    gap_penalties = offsets * (GAP * _POINT)
    best, row = Alignment(0, 0, 0), offsets
    for word in item:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH * _POINT, MISMATCH * _POINT
        )
        row = np.maximum(row + GAP * _POINT, offsets)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        end = int(row.argmax())
        score, start = divmod(int(row[end]), _POINT)
        if score > best.score:
            best = Alignment(score, start, end)
    return best


def max_span(item_length: int) -> int:
    """Return how many passage words an alignment can span before gaps cancel out its score."""
    return item_length + item_length * MATCH // -GAP


def score_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Compute a cheap upper bound on the alignment score by ignoring the item's word order."""
    sorted_item = np.sort(item)
    in_item = sorted_item.searchsorted(passage, "left") < sorted_item.searchsorted(
        passage, "right"
    )
    prefix_sums = np.append(0, np.where(in_item, MATCH, max(MISMATCH, GAP)).cumsum())
    return int((prefix_sums - np.minimum.accumulate(prefix_sums)).max())
