"""Executor-side logic for :mod:`signalstate.operators.chains`, operating on Arrow batches.

Input rows are sorted by group and time. All groups in a batch are processed together.
``skipped`` counts the samples directly after a row that were not selected and are not in the batch.

This module is pickled by value for executors, so it must not import anything from the package.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

_HOUR_MS = 3_600_000

Vector = TypeVar("Vector", np.ndarray, Column)


@dataclass(frozen=True)
class PlausibleRise:
    """Selects the next plausible counter increase, resetting after ``max_skipped`` rejections."""

    slack: float
    per_hour: float
    max_skipped: int = 3

    def allows(self, delta: Vector, elapsed_ms: Vector) -> Vector:
        """Check if an increase is plausible in ``elapsed_ms``. Accepts Columns or NumPy arrays."""
        return (delta >= 0) & (
            delta <= self.slack + self.per_hour * elapsed_ms / _HOUR_MS
        )

    def successors(self, rows: pa.RecordBatch, ends: np.ndarray) -> np.ndarray:
        """Return the index of the next selected row for each row, or its group's end if none."""
        times = _column_to_numpy(rows, "device_ts")
        values = _column_to_numpy(rows, "reading")
        indices = np.arange(len(rows))
        next_indices = (
            indices + self.max_skipped + 1 - _column_to_numpy(rows, "skipped")
        )
        for offset in range(self.max_skipped, 0, -1):
            candidates = np.minimum(indices + offset, len(rows) - 1)
            allowed = self.allows(
                values[candidates] - values, times[candidates] - times
            )
            next_indices = np.where(
                allowed, np.minimum(indices + offset, next_indices), next_indices
            )
        return np.minimum(next_indices, ends)


@dataclass(frozen=True)
class Deadband:
    """Selects the next sample outside its sensor's deadband or at least ``heartbeat_ms`` later."""

    bands: Mapping[str, float]
    heartbeat_ms: int

    def successors(self, rows: pa.RecordBatch, ends: np.ndarray) -> np.ndarray:
        """Return the index of the next selected row for each row, or its group's end if none."""
        times = _column_to_numpy(rows, "device_ts")
        values = _column_to_numpy(rows, "reading")
        sensor_indices = pc.index_in(
            rows["sensor_name"], pa.array(list(self.bands))
        ).to_numpy()
        bands = np.array(list(self.bands.values()))[sensor_indices]
        # Clip negative time deltas at group boundaries to get one monotonic clock for the batch.
        clock = np.cumsum(
            np.clip(np.diff(times, prepend=times[0]), 0, self.heartbeat_ms)
        )
        heartbeat_indices = np.searchsorted(clock, clock + self.heartbeat_ms)
        return _first_out_of_band(values, bands, np.minimum(heartbeat_indices, ends))


Rule = PlausibleRise | Deadband


def walk(
    batches: Iterable[pa.RecordBatch], group: Sequence[str], rule: Rule
) -> Iterator[pa.RecordBatch]:
    """Traverse each group's chain from its first row.

    Adds the ``chosen`` flag, plus ``prior_ts`` and ``prior_reading`` of the previous selected row.
    """
    for rows, starts, ends in _rebatch_by_group(batches, group):
        successors = memoryview(rule.successors(rows, ends))
        is_selected = np.zeros(len(rows), dtype=bool)
        index = 0
        while index < len(successors):
            is_selected[index] = True
            index = successors[index]
        indices = np.arange(len(rows))
        last_selected = np.maximum.accumulate(np.where(is_selected, indices, 0))
        prior_indices = pa.array(np.roll(last_selected, 1), mask=indices == starts)
        yield _with_columns(
            rows,
            chosen=is_selected,
            prior_ts=rows["device_ts"].take(prior_indices),
            prior_reading=rows["reading"].take(prior_indices),
        )


def link(
    batches: Iterable[pa.RecordBatch], group: Sequence[str], rule: Rule
) -> Iterator[pa.RecordBatch]:
    """Find the last selected row in a slice for each candidate entry row.

    An entry is either an overlap row (``borrowed``) with no successor before the slice, or the
    first non-overlap row if the chain restarts. Yields the entry rows with ``exit_ts`` and
    ``exit_reading`` added.
    """
    for rows, starts, ends in _rebatch_by_group(batches, group):
        indices = np.arange(len(rows))
        overlap_prefix_sum = np.append(0, np.cumsum(_column_to_numpy(rows, "borrowed")))
        slice_starts = starts + overlap_prefix_sum[ends] - overlap_prefix_sum[starts]
        successors = rule.successors(rows, ends)
        exits = np.where(successors < ends, successors, indices)
        while not np.array_equal(next_exits := exits[exits], exits):
            exits = next_exits
        links = _with_columns(
            rows,
            skipped=np.maximum(slice_starts - indices - 1, 0),
            exit_ts=rows["device_ts"].take(exits),
            exit_reading=rows["reading"].take(exits),
        )
        yield links.filter(
            pa.array((indices <= slice_starts) & (successors >= slice_starts))
        )


def _first_out_of_band(
    values: np.ndarray, bands: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the index of the next value outside each row's deadband, capped at the row's limit.

    A linear scan per row would be quadratic for a flat signal, so each row skips whole blocks
    whose min and max lie within its deadband. A block at level k holds 2**k rows.
    """
    cursors = np.arange(1, len(values) + 1)

    def try_skip_block(rows: np.ndarray, level: int) -> np.ndarray:
        block_starts = np.arange(0, len(values), 2**level)
        block_indices = np.minimum(cursors[rows] // 2**level, len(block_starts) - 1)
        max_increase = (
            np.maximum.reduceat(values, block_starts)[block_indices] - values[rows]
        )
        max_decrease = (
            values[rows] - np.minimum.reduceat(values, block_starts)[block_indices]
        )
        within_limit = cursors[rows] + 2**level <= limits[rows]
        can_skip = within_limit & (
            np.maximum(max_increase, max_decrease) <= bands[rows]
        )
        cursors[rows[can_skip]] += 2**level
        return can_skip

    # Exponential search: double the block size until a block cannot be skipped.
    active_rows = np.arange(len(values))
    stopped_by_level = []
    while len(active_rows):
        level = len(stopped_by_level)
        still_active = cursors[active_rows] % 2 ** (level + 1) == 0
        still_active[~still_active] = try_skip_block(active_rows[~still_active], level)
        stopped_by_level.append(active_rows[~still_active])
        active_rows = active_rows[still_active]
    # Binary search within that block.
    for level in reversed(range(len(stopped_by_level) - 1)):
        try_skip_block(np.concatenate(stopped_by_level[level + 1 :]), level)
    return cursors


def _with_columns(
    rows: pa.RecordBatch, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {**dict(zip(rows.column_names, rows.columns, strict=True)), **columns}
    )


def _column_to_numpy(rows: pa.RecordBatch, name: str) -> np.ndarray:
    return rows[name].to_numpy(zero_copy_only=False)


def _group_start_indices(rows: pa.RecordBatch, group: Sequence[str]) -> np.ndarray:
    key_changed = np.zeros(len(rows) - 1, dtype=bool)
    for name in group:
        key_changed |= pc.not_equal(rows[name][1:], rows[name][:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1])


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], group: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield batches aligned to group boundaries, with each row's group start and end indices."""

    def concat_with_bounds(
        chunks: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        rows = pa.concat_batches(chunks)
        boundaries = np.append(_group_start_indices(rows, group), len(rows))
        sizes = np.diff(boundaries)
        return rows, np.repeat(boundaries[:-1], sizes), np.repeat(boundaries[1:], sizes)

    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = _group_start_indices(batch, group)[-1]
        if last_group_start > 0:
            yield concat_with_bounds([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield concat_with_bounds(pending)
