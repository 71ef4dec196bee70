"""Minimizers: select an anchor for each window of a text based only on the window's content.

See Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting"
(2003). Identical windows have identical anchors, and adjacent windows usually share an anchor.
"""

from functools import cache
from typing import NamedTuple

import numpy as np

from signalstate.llm.kernels.arrays import GOLDEN_GAMMA, changes, run_bounds, mix64

# Hash bytes in chunks that fit in the CPU cache.
_CHUNK_WINDOWS = 2**15
_POSITION_MASK = np.uint64(2**16 - 1)
MAX_WINDOW_BYTES = 2**15


class AnchorRuns(NamedTuple):
    """Runs of windows in text ``row`` that share an anchor and start at ``first`` through ``last``.

    ``hits`` is the number of distinct positions at which the anchor was selected in the run.
    """

    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    hits: np.ndarray


def find_anchor_runs(
    data: np.ndarray, bounds: np.ndarray, window: int, anchor_bytes: int
) -> AnchorRuns:
    """Group every text's windows into runs by anchor, a window's minimum-hash substring."""
    results = [np.empty((len(AnchorRuns._fields), 0), np.int64)]
    for offset in range(0, len(data) - window + 1, _CHUNK_WINDOWS):
        chunk = data[offset : offset + _CHUNK_WINDOWS + window - 1]
        hashes = _substring_hashes(chunk, anchor_bytes)
        min_positions = _sliding_argmin(hashes, window - anchor_bytes + 1)
        is_run_start = changes(min_positions)
        chunk_rows = slice(
            *np.searchsorted(bounds, [offset, offset + len(min_positions)])
        )
        is_run_start[bounds[chunk_rows] - offset] = True
        runs = run_bounds(is_run_start)
        anchors = hashes[min_positions[runs[:-1]]].view(np.int64)
        rows = np.searchsorted(bounds, runs[:-1] + offset, "right") - 1

        merged = run_bounds(changes(anchors) | changes(rows))
        rows = rows[merged[:-1]]
        anchors = anchors[merged[:-1]]
        runs = runs[merged] + offset
        first = runs[:-1] - bounds[rows]
        last = np.minimum(runs[1:] - 1, bounds[rows + 1] - window) - bounds[rows]
        results.append(
            np.stack([rows, first, last, anchors, np.diff(merged)])[:, first <= last]
        )
    return AnchorRuns(*np.concatenate(results, axis=1))


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    powers, inverses = _powers()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=sums[1:])
    return mix64((sums[length:] - sums[:-length]) * inverses[: len(data) - length + 1])


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return each sliding window's argmin, comparing upper bits only and breaking ties leftmost."""
    minima = values & ~_POSITION_MASK | np.arange(len(values), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & _POSITION_MASK).view(np.int64)


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Return the powers of the odd rolling-hash base and of its inverse, modulo 2**64."""
    size = _CHUNK_WINDOWS + MAX_WINDOW_BYTES
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
    return np.cumprod(np.full(size, GOLDEN_GAMMA)), np.cumprod(np.full(size, inverse))
