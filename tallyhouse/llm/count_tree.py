"""An R-tree over count vectors that generates candidate pairs for a Jaccard similarity join.

A set's count vector holds the number of its tokens that hash into each of `NUM_TOKEN_GROUPS` groups. The sum of the
element-wise minima of two count vectors is an upper bound on the size of the sets' intersection. The same sum over
the upper corners of two bounding boxes bounds it for all sets inside them.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

NUM_TOKEN_GROUPS = 256
FANOUT = 8
PAIRS_PER_STEP = 256


def count_vector(tokens: np.ndarray) -> np.ndarray:
    """Count the 64-bit tokens in each group. Counts saturate at 255; `CountTree` accounts for the overflow."""
    return np.minimum(
        np.bincount(
            tokens.view(np.int64) % NUM_TOKEN_GROUPS, minlength=NUM_TOKEN_GROUPS
        ),
        255,
    ).astype(np.uint8)


def meets_jaccard_threshold(overlap, left_size, right_size, percent: int):
    """Return whether sets with the given sizes and overlap have a Jaccard similarity of at least `percent`."""
    return 100 * overlap >= percent * (left_size + right_size - overlap)


class _Corner(NamedTuple):
    """The lower or upper bounding-box corner of every node in a tree level."""

    counts: np.ndarray
    size: np.ndarray
    uncounted: np.ndarray
    tile: np.ndarray
    component: np.ndarray

    def parents(self, reducer: np.ufunc) -> "_Corner":
        child_offsets = np.arange(0, len(self.size), FANOUT)
        children = np.minimum(
            child_offsets[:, None] + np.arange(FANOUT), len(self.size) - 1
        )
        return _Corner(*(reducer.reduce(values[children], axis=1) for values in self))


class CountTree:
    """A bulk-loaded R-tree of sets. Only sets in the same tile and in different components are paired."""

    def __init__(
        self,
        counts: np.ndarray,
        sizes: np.ndarray,
        tiles: np.ndarray,
        components: np.ndarray,
    ):
        self._rows = _packing_order(counts, sizes, tiles, components)
        overflow = sizes - counts.sum(axis=1, dtype=np.int64)
        leaves = _Corner(
            *(
                values[self._rows]
                for values in (counts, sizes, overflow, tiles, components)
            )
        )
        self._levels = [(leaves, leaves)]
        while len(self._levels[-1][0].size) > 1:
            low, high = self._levels[-1]
            self._levels.append((low.parents(np.minimum), high.parents(np.maximum)))

    def surviving_pairs(self, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Self-join the tree and yield batches of row indices for the pairs that pass the overlap bound."""
        root = np.zeros(1, np.int64)
        stack = [(len(self._levels) - 1, root, root)] if len(self._levels) > 1 else []
        while stack:
            height, left, right = stack.pop()
            left, right = self._promising_children(height - 1, left, right, percent)
            if height == 1:
                yield self._rows[left], self._rows[right]
                continue
            for start in range(0, len(left), PAIRS_PER_STEP):
                batch = slice(start, start + PAIRS_PER_STEP)
                stack.append((height - 1, left[batch], right[batch]))

    def _promising_children(
        self, height: int, left: np.ndarray, right: np.ndarray, percent: int
    ):
        low, high = self._levels[height]
        left_child, right_child = np.divmod(np.arange(FANOUT**2), FANOUT)
        left = (left[:, None] * FANOUT + left_child).ravel()
        right = (right[:, None] * FANOUT + right_child).ravel()
        is_valid = (left <= right) & (right < len(low.size))
        left, right = left[is_valid], right[is_valid]

        cross_component = (low.component[left] != high.component[right]) | (
            high.component[left] != low.component[right]
        )
        size_bound = np.minimum(high.size[left], high.size[right])
        comparable = (high.tile[left] >= low.tile[right]) & meets_jaccard_threshold(
            size_bound, low.size[left], low.size[right], percent
        )
        left = left[cross_component & comparable]
        right = right[cross_component & comparable]
        size_bound = size_bound[cross_component & comparable]

        max_overlap = _sum_minima(high.counts[left], high.counts[right])
        max_overlap = np.minimum(
            size_bound,
            max_overlap + np.minimum(high.uncounted[left], high.uncounted[right]),
        )
        is_candidate = meets_jaccard_threshold(
            max_overlap, low.size[left], low.size[right], percent
        )
        if height:
            # Any excess of one box's lower corner over the other's upper corner cannot be in the intersection.
            left_only = _excess(low.counts[left], high.counts[right])
            right_only = _excess(low.counts[right], high.counts[left])
            is_candidate &= meets_jaccard_threshold(
                max_overlap, max_overlap + left_only, max_overlap + right_only, percent
            )
        return left[is_candidate], right[is_candidate]


def _packing_order(
    counts: np.ndarray, sizes: np.ndarray, tiles: np.ndarray, components: np.ndarray
) -> np.ndarray:
    """Return the sort-tile order: slabs by size, sorted by half-vector sum, with large components kept contiguous."""
    _, labels, component_sizes = np.unique(
        components, return_inverse=True, return_counts=True
    )
    component_key = np.where(component_sizes[labels] > FANOUT, labels, -1)
    slab = np.empty(len(sizes), np.int64)
    slab[np.lexsort((sizes, component_key, tiles))] = np.arange(len(sizes)) // FANOUT**2
    return np.lexsort(
        (counts[:, : NUM_TOKEN_GROUPS // 2].sum(axis=1), slab, component_key, tiles)
    )


def _sum_minima(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.minimum(left, right).sum(axis=1, dtype=np.uint16).astype(np.int64)


def _excess(min_counts: np.ndarray, max_counts: np.ndarray) -> np.ndarray:
    return min_counts.sum(axis=1, dtype=np.uint16) - _sum_minima(min_counts, max_counts)
