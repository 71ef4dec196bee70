"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them without re-sorting.

The merge uses the interleave refinement of Holt and McMillan, "Merging of multi-string BWTs with
applications" (2014). As in Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap
algorithm" (2017), it also computes the LCP array and skips blocks that cannot change.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from signalstate.llm.kernels.arrays import lengths_to_bounds, changes, run_bounds

# Every string ends in a terminator, treated as distinct from all other symbols and terminators.
TERMINATOR = 0
_SYMBOL_BITS = 9
# Two ranks and a position must fit into one 63-bit sort key.
MAX_SHARD_SYMBOLS = 2**21


@dataclass(frozen=True)
class Transform:
    """A shard's suffix array (``starts``) and BWT (``before``, each suffix's preceding symbol)."""

    starts: np.ndarray
    before: np.ndarray


def append_terminators(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append a terminator to each byte string and return the encoded symbols and new bounds."""
    symbols = np.insert(data.astype(np.uint16) + 1, bounds[1:], TERMINATOR)
    return symbols, bounds + np.arange(len(bounds))


def transform(symbols: np.ndarray, depth: int) -> Transform:
    """Compute the BWT of one shard, sorting suffixes by at least their first ``depth`` symbols.

    Uses prefix doubling. Each round sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    if size > MAX_SHARD_SYMBOLS:
        raise ValueError(f"A shard holds at most {MAX_SHARD_SYMBOLS} symbols")
    bits = (size - 1).bit_length()
    prefix_length = (63 - bits) // _SYMBOL_BITS
    padded = np.append(symbols, np.zeros(prefix_length, np.uint16))
    keys = np.zeros(size, np.int64)
    unterminated = np.ones(size, bool)
    for shift in range(prefix_length):
        unterminated &= padded[shift : shift + size] != TERMINATOR
        keys = keys << _SYMBOL_BITS | padded[shift : shift + size] * unterminated

    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    tied = positions = np.arange(size)
    while True:
        packed = np.sort(keys << bits | tied)
        tied = packed & (2**bits - 1)
        # Break ties between terminated suffixes by input string order.
        is_group_start = changes(packed >> bits) | ~unterminated[tied]
        suffix_array[positions] = tied
        ranks[tied] = np.maximum.accumulate(positions * is_group_start)
        unresolved = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        if prefix_length >= depth or not len(unresolved):
            return Transform(suffix_array, symbols[suffix_array - 1])
        tied = tied[unresolved]
        positions = positions[unresolved]
        keys = ranks[tied] << bits | ranks[tied + prefix_length]
        prefix_length *= 2


def merge(shards: Sequence[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge the rows of several BWTs using only their ``before`` symbols.

    Rows are indexed globally across shards. Returns the row indices in merged order and each row's
    longest common prefix (LCP) length with the previous row, capped at ``depth``.

    After step ``h`` the interleave is sorted by the first ``h`` symbols, and rows sharing that
    prefix form a block. The next step buckets the rows by their preceding symbol, which orders
    the suffixes that start one symbol earlier. A block can split only if its source block split
    in the previous step, so only those rows are processed again.
    """
    bwt = np.concatenate(shards)
    lf_mapping = np.empty(len(bwt), np.int64)
    for offset, shard in zip(
        lengths_to_bounds([len(shard) for shard in shards]), shards
    ):
        lf_mapping[offset + np.argsort(shard, kind="stable")] = offset + np.arange(
            len(shard)
        )

    order = np.argsort(bwt, kind="stable")
    interleave = lf_mapping[order]
    is_block_start = changes(bwt[order]) | (bwt[order] == TERMINATOR)
    lcp = np.where(is_block_start, 0, depth).astype(np.int32)
    # A block's ID is the position of its first row in the interleave.
    blocks = np.empty(len(bwt), np.int32)
    blocks[interleave] = np.maximum.accumulate(
        np.arange(len(bwt), dtype=np.int32) * is_block_start
    )

    active = interleave
    for length in range(1, depth):
        symbols = bwt[active]
        n_terminators = np.count_nonzero(symbols == TERMINATOR)
        active = active[np.argsort(symbols, kind="stable")[n_terminators:]]
        if not len(active):
            break
        rows = lf_mapping[active]
        old_blocks = blocks[rows]
        is_block_start = changes(old_blocks)
        is_split = changes(blocks[active]) & ~is_block_start
        runs = run_bounds(is_block_start)
        sizes = np.diff(runs)
        positions = np.repeat(old_blocks[runs[:-1]] - runs[:-1], sizes) + np.arange(
            len(rows)
        )
        interleave[positions] = rows
        lcp[positions[is_split]] = length
        blocks[rows] = np.maximum.accumulate(positions * (is_block_start | is_split))
        active = rows[np.repeat(np.logical_or.reduceat(is_split, runs[:-1]), sizes)]
    return interleave, lcp
