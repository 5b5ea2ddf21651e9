"""Nearest codebook entry search for low-dimensional points, using a cache of grid cells.

An entry can be pruned for a cell if its minimum distance to the cell's bounding box exceeds another entry's maximum
distance. The few remaining candidates are computed on first access and cached in a fixed-size hash table, where a
collision evicts the older cell. Each point is compared only with its cell's candidates, and the result is identical
to an exhaustive search.
"""

import numpy as np

from vouchline.llm.vectors import find_nearest_centroids, squared_norms

SLOT_BITS = 14
CELL_BATCH_SIZE = 512
CELL_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
NO_CELL = np.iinfo(np.int64).min


class CellCache:
    """Cached nearest-entry search over an integer codebook. ``misses`` counts the cells that had to be computed."""

    def __init__(self, entries: np.ndarray, slot_bits: int = SLOT_BITS):
        self.misses = 0
        self._entries = entries
        self._slot_bits = slot_bits
        self._width = _cell_width(entries)
        self._cells = np.full((2**slot_bits, entries.shape[1]), NO_CELL)
        self._survivors = np.zeros((2**slot_bits, (len(entries) + 7) // 8), np.uint8)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest entry and its squared distance. Ties go to the lower index."""
        return find_nearest_centroids(points, self._entries, self.candidates(points))

    def candidates(self, points: np.ndarray) -> np.ndarray:
        """Return a boolean mask per point of the entries that could be nearest somewhere in its cell."""
        cells = points // self._width
        slots = self._slots(cells)
        bitmaps = self._survivors[slots]
        is_miss = (self._cells[slots] != cells).any(axis=1)
        if is_miss.any():
            new_cells, inverse = np.unique(cells[is_miss], axis=0, return_inverse=True)
            bitmaps[is_miss] = self._learn(new_cells)[inverse.ravel()]
        return np.unpackbits(bitmaps, axis=1, count=len(self._entries)).view(bool)

    def _learn(self, cells: np.ndarray) -> np.ndarray:
        batches = np.split(cells, range(CELL_BATCH_SIZE, len(cells), CELL_BATCH_SIZE))
        bitmaps = np.packbits(
            np.concatenate([self._undominated(batch) for batch in batches]), axis=1
        )
        slots, first_indices = np.unique(self._slots(cells), return_index=True)
        self._cells[slots], self._survivors[slots] = (
            cells[first_indices],
            bitmaps[first_indices],
        )
        self.misses += len(cells)
        return bitmaps

    def _undominated(self, cells: np.ndarray) -> np.ndarray:
        to_start = cells[:, None] * self._width - self._entries
        to_end = to_start + self._width - 1
        min_sq_dist = squared_norms(np.maximum(np.maximum(to_start, -to_end), 0))
        max_sq_dist = squared_norms(np.maximum(-to_start, to_end))
        return min_sq_dist <= max_sq_dist.min(axis=1, keepdims=True)

    def _slots(self, cells: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(cells), np.uint64)
        for coordinate in cells.T.astype(np.uint64):
            hashes = (hashes + coordinate) * CELL_HASH_MULTIPLIER
        return hashes >> np.uint64(64 - self._slot_bits)


def _cell_width(entries: np.ndarray) -> int:
    """Return two thirds of the median nearest-neighbour distance between entries.

    Wider cells retain too many candidates, and narrower ones lower the cache hit rate.
    """
    distinct = np.unique(entries, axis=0)
    nearest_sq_dist = np.sort(squared_norms(distinct[:, None] - distinct), axis=1)[
        :, :2
    ].max(axis=1)
    return max(round(np.sqrt(np.median(nearest_sq_dist)) * 2 / 3), 1)
