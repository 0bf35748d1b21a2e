"""A minimal perfect hash of 128-bit digests, with vectorised construction and lookup.

As in Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017), keys
are hashed into a level of cells. Collision-free keys are assigned to their cell, and colliding keys
are rehashed into the next, smaller level. A key's slot is its cell's rank among the occupied cells.
"""

from __future__ import annotations

import numpy as np

from ledgerloom.llm.shingles import avalanche_mix

# With this many cells per key, about 60% of the keys on each level are collision-free.
_CELLS_PER_KEY = 2


class PerfectHash:
    """Maps each of ``n`` distinct digests to a unique slot in ``0 .. n - 1``.

    Digests are rows of two 64-bit integers; duplicates are allowed. The ``digests`` attribute holds
    the distinct digests in slot order.
    """

    def __init__(self, digests: np.ndarray) -> None:
        pending = _deduplicate_digests(digests)
        self._levels: list[np.ndarray] = []
        assigned = [pending[:0]]
        while len(pending):
            size = _CELLS_PER_KEY * len(pending)
            cells = _hash_to_cells(pending, len(self._levels), size)
            is_occupied = np.bincount(cells, minlength=size) == 1
            collision_free = is_occupied[cells]
            assigned.append(pending[collision_free][np.argsort(cells[collision_free])])
            self._levels.append(is_occupied)
            pending = pending[~collision_free]
        self.digests = np.concatenate(assigned)

    def __len__(self) -> int:
        return len(self.digests)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Look up and verify each digest's slot, raising ``KeyError`` for an unknown digest."""
        slots = np.zeros(len(digests), np.int64)
        pending = np.arange(len(digests))
        offset = 0
        for level, is_occupied in enumerate(self._levels):
            cells = _hash_to_cells(digests[pending], level, len(is_occupied))
            ranks = np.cumsum(is_occupied)
            found = is_occupied[cells]
            slots[pending[found]] = offset + ranks[cells[found]] - 1
            pending = pending[~found]
            offset = offset + ranks[-1]
        if len(pending) or (self.digests[slots] != digests).any():
            raise KeyError("a digest is not among those that the table was built from")
        return slots


def _deduplicate_digests(digests: np.ndarray) -> np.ndarray:
    sorted_digests = digests[np.lexsort(digests.T)]
    is_first = np.ones(len(sorted_digests), bool)
    is_first[1:] = (sorted_digests[1:] != sorted_digests[:-1]).any(axis=1)
    return sorted_digests[is_first]


def _hash_to_cells(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    high, low = digests.astype(np.uint64).T
    return (avalanche_mix(avalanche_mix(high + level) ^ low) % size).astype(np.int64)
