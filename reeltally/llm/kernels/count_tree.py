"""A packed R-tree of count vectors that generates candidates for set similarity search.

Shingles are hashed into buckets, and each set is represented by its vector of per-bucket counts.
The overlap of two sets is at most the sum of their element-wise minima. A bounding box's upper
corner bounds this for all points inside, so a search prunes boxes whose bound is too low.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

N_GROUPS = 256

_FANOUT = 8

# Number of (point, box) pairs expanded per step, which bounds a search's memory usage.
_PAIRS_PER_STEP = 2048


class Points(NamedTuple):
    """Sets encoded as points. A search pairs points with the same `cell` and a different `label`.

    A probe only matches points with a higher `turn`, which avoids duplicate pairs. `excess` is an
    extra coordinate holding the overflow from the byte-sized `counts`. `reach` is an upper bound on
    any overlap that must be found in this cell.
    """

    cell: np.ndarray
    label: np.ndarray
    turn: np.ndarray
    size: np.ndarray
    reach: np.ndarray
    excess: np.ndarray
    counts: np.ndarray


class CountTree:
    """An R-tree over the rows of `points` given by `indices`, bulk-loaded from the bottom up."""

    def __init__(self, points: Points, indices: np.ndarray) -> None:
        self._points = points
        sort_axes = (
            *points.counts[:, :2].T,
            points.label,
            points.size // 8,
            points.cell,
        )
        self._rows = indices[np.lexsort([axis[indices] for axis in sort_axes])]
        low = high = Points(*(axis[self._rows] for axis in points))
        self._levels = [(low, high)]
        while len(low.cell) > 1:
            starts = np.arange(0, len(low.cell), _FANOUT)
            low = Points(*(np.minimum.reduceat(axis, starts) for axis in low))
            high = Points(*(np.maximum.reduceat(axis, starts) for axis in high))
            self._levels.append((low, high))

    def search(
        self, probes: np.ndarray, min_percent: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of candidate pairs as (probe rows, indexed rows, overlap upper bounds)."""
        if len(self._rows):
            root_level = len(self._levels) - 1
            yield from self._descend(
                root_level, probes, np.zeros_like(probes), min_percent
            )

    def _descend(
        self, level: int, probes: np.ndarray, boxes: np.ndarray, min_percent: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        points, (low, high) = self._points, self._levels[level]
        cell = points.cell[probes]
        label = points.label[probes]
        min_overlap = -(
            -(points.size[probes] + low.size[boxes])
            * min_percent
            // (100 + min_percent)
        )
        candidates = np.flatnonzero(
            (low.cell[boxes] <= cell)
            & (cell <= high.cell[boxes])
            & ((low.label[boxes] != label) | (high.label[boxes] != label))
            & (points.turn[probes] < high.turn[boxes])
            & (np.minimum(points.reach[probes], high.reach[boxes]) >= min_overlap)
        )
        probes = probes[candidates]
        boxes = boxes[candidates]
        min_overlap = min_overlap[candidates]
        minima = np.minimum(points.counts[probes], high.counts[boxes])
        excess = np.minimum(points.excess[probes], high.excess[boxes])
        upper_bounds = minima.sum(axis=1, dtype=np.uint16) + excess
        meets_threshold = upper_bounds >= min_overlap
        probes = probes[meets_threshold]
        boxes = boxes[meets_threshold]
        if level == 0:
            yield probes, self._rows[boxes], upper_bounds[meets_threshold]
            return
        n_children = len(self._levels[level - 1][0].cell)
        for start in range(0, len(probes), _PAIRS_PER_STEP):
            batch = slice(start, start + _PAIRS_PER_STEP)
            children = (boxes[batch, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            valid = children < n_children
            child_probes = np.repeat(probes[batch], _FANOUT)
            yield from self._descend(
                level - 1, child_probes[valid], children[valid], min_percent
            )
