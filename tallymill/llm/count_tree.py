"""An R-tree over count vectors that prunes pairs of sets that can't meet a similarity threshold.

A set's count vector holds its token count for each of a fixed number of hash buckets. The sum of the
element-wise minima of two vectors is an upper bound on their sets' overlap. The same bound holds between
a set and the upper corner of a bounding box around many sets.
"""

from collections.abc import Iterator

import numpy as np

_LEAF_SIZE = 16


def meets_jaccard_threshold(
    overlap: np.ndarray | int, summed_sizes: np.ndarray | int, threshold_pct: int
) -> np.ndarray:
    """Test whether two sets with this ``overlap`` have a Jaccard similarity of at least ``threshold_pct`` percent."""
    return 100 * overlap >= threshold_pct * (summed_sizes - overlap)


class CountTree:
    """An R-tree node over ``rows`` of ``points``, bulk-loaded by median splits along the widest dimension."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, rows: np.ndarray):
        self._points = points
        self._sizes = sizes
        self._rows = rows
        node_points = points[rows]
        self._upper = node_points.max(axis=0)
        self._least_size = sizes[rows].min()
        self._children = []
        if len(rows) > _LEAF_SIZE:
            widths = self._upper - node_points.min(axis=0)
            split_key = (
                sizes[rows]
                if np.ptp(sizes[rows]) > widths.max()
                else node_points[:, widths.argmax()]
            )
            self._children = [
                CountTree(points, sizes, half)
                for half in np.array_split(rows[split_key.argsort()], 2)
            ]

    def candidates(
        self, probes: np.ndarray, threshold_pct: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per leaf, the (probe, indexed row) pairs whose Jaccard upper bound meets ``threshold_pct``."""
        max_overlap = np.minimum(self._points[probes], self._upper).sum(
            axis=1, dtype=np.int64
        )
        probes = probes[
            meets_jaccard_threshold(
                max_overlap, self._sizes[probes] + self._least_size, threshold_pct
            )
        ]
        if not len(probes):
            return
        for child in self._children:
            yield from child.candidates(probes, threshold_pct)
        if not self._children:
            minima = np.minimum(self._points[probes, None], self._points[self._rows])
            pair_bounds = minima.sum(
                axis=2, dtype=np.min_scalar_type(self._sizes[self._rows].max())
            ).astype(np.int64)
            probe_idx, row_idx = np.nonzero(
                meets_jaccard_threshold(
                    pair_bounds,
                    self._sizes[probes, None] + self._sizes[self._rows],
                    threshold_pct,
                )
            )
            yield probes[probe_idx], self._rows[row_idx]
