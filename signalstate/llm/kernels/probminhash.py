"""Weighted shingle sets, their probability Jaccard similarity, and signatures that estimate it.

See Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability)
Jaccard Similarity" (2020).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from signalstate.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    changes,
    row_indices,
    run_bounds,
    mix64,
)
from signalstate.llm.kernels.words import split_words

# The batch sort key packs the text index into the high bits and the shingle hash into the low bits.
_SHINGLE_BITS = np.uint64(48)
# One random 64-bit value supplies both an arrival's register index and its waiting time.
_REGISTER_BITS = 24
_MAX_ARRIVALS_PER_ROUND = 32
_MATRIX_COLUMNS = 1024


@dataclass(frozen=True)
class WeightedSets:
    """The distinct shingles of each text. A shingle that occurs n times has weight 1 + ln(n)."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "WeightedSets":
        """Build weighted shingle sets from a batch, which must have fewer than 65,536 texts."""
        hashes, bounds = split_words(texts).shingles(shingle_words, pad=True)
        row_prefixes = row_indices(bounds).astype(np.uint64) << _SHINGLE_BITS
        keys = np.sort(row_prefixes | hashes >> (np.uint64(64) - _SHINGLE_BITS))
        runs = run_bounds(changes(keys))
        elements = (keys - row_prefixes)[runs[:-1]]
        return cls(elements, 1 + np.log(np.diff(runs)), np.searchsorted(runs, bounds))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def signatures(self, size: int) -> np.ndarray:
        """Compute ``size`` registers per set, with collision probability equal to the similarity.

        Each element generates Poisson arrivals at random registers, at a rate equal to its weight,
        and each register keeps the element that arrives first. An element is pruned once its
        arrival time reaches the maximum over its set's registers, since it cannot update them.
        """
        min_times = np.full(len(self) * size, np.inf)
        signatures = np.zeros(len(self) * size, np.uint64)
        rows = row_indices(self.bounds)
        elements = self.elements
        weights = self.weights
        prev_elapsed, n_drawn = np.zeros(len(elements)), 0
        while len(elements):
            count = min(n_drawn // 2 + 1, _MAX_ARRIVALS_PER_ROUND)
            counters = np.arange(n_drawn + 1, n_drawn + count + 1, dtype=np.uint64)
            bits = mix64(counters[:, None] * GOLDEN_GAMMA + elements).view(np.int64)
            uniform = ((bits >> _REGISTER_BITS) + 0.5) * 2.0 ** (
                _REGISTER_BITS - 64
            ) + 0.5
            elapsed = prev_elapsed - np.cumsum(np.log(uniform), axis=0)
            times = elapsed / weights
            sampled_registers = (
                bits & (2**_REGISTER_BITS - 1)
            ) * size >> _REGISTER_BITS
            registers = (rows * size + sampled_registers).ravel()

            np.minimum.at(min_times, registers, times.ravel())
            updates = np.flatnonzero(min_times[registers] == times.ravel())
            signatures[registers[updates]] = elements[updates % len(elements)]

            active = np.flatnonzero(
                times[-1] < min_times.reshape(-1, size).max(axis=1)[rows]
            )
            rows = rows[active]
            elements = elements[active]
            weights = weights[active]
            prev_elapsed = elapsed[-1, active]
            n_drawn = n_drawn + count
        return signatures.reshape(-1, size)

    def similarity(self, row: int, other: "WeightedSets", other_row: int) -> float:
        """Compute the exact probability Jaccard similarity: plain Jaccard if no shingle repeats."""
        left = slice(*self.bounds[row : row + 2])
        right = slice(*other.bounds[other_row : other_row + 2])
        _, left_indices, right_indices = np.intersect1d(
            self.elements[left],
            other.elements[right],
            assume_unique=True,
            return_indices=True,
        )
        x = self.weights[left][left_indices]
        y = other.weights[right][right_indices]
        # Once sorted, max(x[j] / x[i], y[j] / y[i]) is the first term for j >= i, else the second.
        order = np.argsort(x / y, kind="stable")
        x, y = x[order], y[order]
        x_suffix_sum = self.weights[left].sum() - (np.cumsum(x) - x)
        y_prefix_sum = other.weights[right].sum() - y.sum() + (np.cumsum(y) - y)
        return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))

    def similarity_ceilings(self, left: slice, right: slice) -> np.ndarray:
        """Compute a similarity upper bound for each left-right pair of sets using matrix products.

        The bound is exact unless a shared shingle is repeated in either text.
        """
        _, columns, doc_freqs = np.unique(
            self.elements, return_inverse=True, return_counts=True
        )
        shared = np.flatnonzero(doc_freqs[columns] > 1)
        shared = shared[np.argsort(columns[shared], kind="stable")]
        columns = (np.cumsum(doc_freqs > 1) - 1)[columns[shared]]
        rows = row_indices(self.bounds)[shared]
        weights = self.weights[shared]

        totals = np.bincount(row_indices(self.bounds), self.weights, len(self))
        x_total = totals[left, None]
        y_total = totals[None, right]
        unrepeated, x_shared, y_shared = np.zeros((3, x_total.size, y_total.size))
        block_bounds = run_bounds(changes(columns // _MATRIX_COLUMNS))
        for block in map(slice, block_bounds[:-1], block_bounds[1:]):
            block_columns = columns[block] % _MATRIX_COLUMNS
            matrix = np.zeros((len(self), block_columns[-1] + 1), np.float32)
            matrix[rows[block], block_columns] = weights[block]
            present = (matrix > 0).astype(np.float32)
            single = (matrix == 1).astype(np.float32)
            unrepeated += single[left] @ single[right].T
            x_shared += matrix[left] @ present[right].T
            y_shared += present[left] @ matrix[right].T
        repeated = np.minimum(
            (x_shared - unrepeated) / x_total, (y_shared - unrepeated) / y_total
        )
        return (
            unrepeated / (x_total + y_total - np.minimum(x_shared, y_shared)) + repeated
        )
