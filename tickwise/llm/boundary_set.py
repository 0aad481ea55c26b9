"""A compressed set of positions that answers which position is the k-th.

Positions are dealt by their high bits to containers of 65,536, each stored as the
smallest of a sorted array, a bitmap or a list of runs. Running totals of the
containers' sizes lead to the container that holds the k-th position; a search
inside it finds the position.
"""

from __future__ import annotations

import numpy as np

CONTAINER_BITS = 16
_BITMAP_BYTES = (1 << CONTAINER_BITS) // 8


class ArrayContainer:
    """Sorted 16-bit positions."""

    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.low[rank])


class BitmapContainer:
    """One bit per position, with the number of set bits before each byte."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(1 << CONTAINER_BITS, bool)
        bits[low] = True
        self.bytes = np.packbits(bits)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.bytes), dtype=np.int64))

    def select(self, rank: int) -> int:
        at = int(np.searchsorted(self.before, rank, "right")) - 1
        return 8 * at + int(np.flatnonzero(np.unpackbits(self.bytes[at:at + 1]))[rank - self.before[at]])


class RunContainer:
    """Runs of neighbouring positions: where each begins and how many positions lie before it."""

    def __init__(self, low: np.ndarray):
        opens = np.flatnonzero(np.append(True, np.diff(low) != 1))
        self.starts, self.before = low[opens].astype(np.uint16), opens

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, "right")) - 1
        return int(self.starts[run]) + rank - int(self.before[run])


def container(low: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for sorted distinct positions below 65,536."""
    run_bytes = 4 * (1 + np.count_nonzero(np.diff(low) != 1))
    if run_bytes < min(2 * len(low), _BITMAP_BYTES):
        return RunContainer(low)
    return ArrayContainer(low) if 2 * len(low) <= _BITMAP_BYTES else BitmapContainer(low)


class BoundarySet:
    """Sorted distinct positions from 0 on."""

    def __init__(self, positions: np.ndarray):
        high = positions >> CONTAINER_BITS
        opens = np.flatnonzero(np.append(True, high[1:] != high[:-1])) if len(positions) else np.zeros(0, np.int64)
        self.high = high[opens]
        #: How many positions lie before each container, and in all.
        self.before = np.append(opens, len(positions))
        self.containers = [container(positions[a:b] & ((1 << CONTAINER_BITS) - 1)) for a, b in zip(opens, self.before[1:])]

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, rank: int) -> int:
        """The position that has ``rank`` smaller ones."""
        if not 0 <= rank < len(self):
            raise IndexError(rank)
        at = int(np.searchsorted(self.before, rank, "right")) - 1
        return (int(self.high[at]) << CONTAINER_BITS) + self.containers[at].select(rank - int(self.before[at]))
