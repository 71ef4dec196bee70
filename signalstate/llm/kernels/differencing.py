"""Multiway number partitioning by the largest differencing method of Karmarkar and Karp (1982)."""

import heapq
from bisect import insort
from collections.abc import Sequence
from typing import NamedTuple

# (total size, item indices)
Window = tuple[int, list[int]]

_HEADROOM = 1.005


class Part(NamedTuple):
    """A slice of an item: ``size`` units starting at offset ``skipped``."""

    item: int
    skipped: int
    size: int


def partition(sizes: Sequence[int], n_windows: int) -> list[Window]:
    """Partition items of positive size into at most ``n_windows`` balanced windows, smallest first.

    Each item starts in its own partial partition, whose other windows are empty. The two most
    unbalanced partitions are repeatedly merged, pairing the largest window of one with the
    smallest of the other, until one partition remains. Empty windows are not stored.
    """
    heap = [(-size, item, [(size, [item])]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, partition_id, longer), (_, _, shorter) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        if len(longer) < len(shorter):
            longer, shorter = shorter, longer
        overlap = max(len(longer) + len(shorter) - n_windows, 0)
        pairs = zip(longer[:overlap], reversed(shorter[:overlap]))
        merged = [(left[0] + right[0], left[1] + right[1]) for left, right in pairs]
        del longer[:overlap]
        for window in merged + shorter[overlap:]:
            insort(longer, window)
        min_total = longer[0][0] if len(longer) == n_windows else 0
        heapq.heappush(heap, (min_total - longer[-1][0], partition_id, longer))
    return heap[0][2] if heap else []


def pack(sizes: Sequence[int], capacity: int, trim_rounds: int) -> list[list[Part]]:
    """Pack items into balanced windows of at most ``capacity``. Each item must fit in one window.

    The window count starts just above the minimum needed for the total size. With only two or
    three items per window even the best partition is unbalanced, so for up to ``trim_rounds``
    rounds each overfull window's excess is split off its largest part before repartitioning. After
    that, any overflow increases the count by the number of windows needed to hold the excess.
    """
    parts = [Part(item, 0, size) for item, size in enumerate(sizes)]
    n_windows = int(-(-sum(sizes) // capacity) * _HEADROOM)
    while True:
        windows = partition([part.size for part in parts], n_windows)
        overfull = [
            (total - capacity, members)
            for total, members in windows
            if total > capacity
        ]
        if not overfull:
            return [[parts[member] for member in members] for _, members in windows]
        if trim_rounds <= 0:
            n_windows += -(-sum(excess for excess, _ in overfull) // capacity)
            continue
        trim_rounds -= 1
        for excess, members in overfull:
            largest = max(members, key=lambda member: parts[member].size)
            item, offset, size = parts[largest]
            if excess < size:
                parts[largest] = Part(item, offset, size - excess)
                parts.append(Part(item, offset + size - excess, excess))
