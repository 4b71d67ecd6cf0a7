"""Query-aware LSH (QALSH) with collision counting for maximum inner product search within one block of vectors."""

import math
from collections import defaultdict
from collections.abc import Iterable
from statistics import NormalDist
from typing import NamedTuple

import numpy as np

# At most 255, so that a vector's collision count fits in a byte.
NUM_PROJECTIONS = 192
NUM_PAGES = 128
# Window half-width, as a multiple of the search radius.
WINDOW_FACTOR = 1.1
INITIAL_RADIUS = 0.5
RADIUS_GROWTH_FACTOR = 1.1
SEED = 20_240_229


class SearchResult(NamedTuple):
    """The query index, row index and inner product of each neighbour, plus the number of candidates verified."""

    queries: np.ndarray
    rows: np.ndarray
    scores: np.ndarray
    verified: int


class CollisionIndex:
    """LSH index that sorts the vectors along each random projection.

    The vectors are scaled into the unit ball and mapped onto the unit sphere with an extra coordinate, so a larger
    inner product with a query means a smaller distance. A vector collides with the query in a projection if it lies
    in a window around the projected query. The windows widen with the radius, so the index is never rebuilt.
    """

    def __init__(self, vectors: np.ndarray, miss_rate: float):
        """Build the index. `miss_rate` is the false negative rate for a vector exactly at the search radius."""
        self._vectors = vectors
        self._scale = _norms(vectors).max()
        scaled = vectors / self._scale
        augmented = np.column_stack(
            [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
        )
        self._directions = np.random.default_rng(SEED).standard_normal(
            (NUM_PROJECTIONS, augmented.shape[1])
        )

        # Windows cover whole pages of a sorted projection. Storing a prefix bitset of the vectors before each page
        # makes any window the difference of two bitsets.
        projected = self._directions @ augmented.T
        self._page_starts = np.sort(projected, axis=1)[
            :, :: -(-len(vectors) // NUM_PAGES)
        ].copy()
        edges = np.column_stack([self._page_starts, np.full(NUM_PROJECTIONS, np.inf)])
        self._before_page = [
            np.packbits(values < edge[:, None], axis=1)
            for values, edge in zip(projected, edges)
        ]

        collision_prob = 2 * NormalDist().cdf(WINDOW_FACTOR) - 1
        std_dev = math.sqrt(NUM_PROJECTIONS * collision_prob * (1 - collision_prob))
        self._threshold = math.floor(
            NUM_PROJECTIONS * collision_prob + NormalDist().inv_cdf(miss_rate) * std_dev
        )

    def search(self, queries: np.ndarray, k: int, own_rows: np.ndarray) -> SearchResult:
        """Return each query's approximate top `k` neighbours, excluding its row in `own_rows` (-1 for none).

        Each query's radius grows until it contains `k` verified vectors or no candidates remain. Ties are broken
        by the lowest row index.
        """
        norms = _norms(queries)
        centres = self._directions[:, :-1] @ (queries / norms[:, None]).T
        unseen = np.arange(len(self._vectors)) != own_rows[:, None]
        radii = np.full(len(queries), INITIAL_RADIUS)
        is_active = np.ones(len(queries), bool)
        num_verified = 0
        top_k = [(np.empty(0, np.int64), np.empty(0))] * len(queries)

        while len(active_ids := np.flatnonzero(is_active)):
            for query_id, collisions in zip(
                active_ids,
                self._collisions(
                    centres[:, active_ids], WINDOW_FACTOR * radii[active_ids]
                ),
            ):
                candidates = np.flatnonzero(
                    (collisions >= self._threshold) & unseen[query_id]
                )
                rows, scores = top_k[query_id]
                if len(candidates):
                    unseen[query_id, candidates] = False
                    num_verified += len(candidates)
                    products = np.einsum(
                        "ij,j->i",
                        self._vectors.take(candidates, axis=0),
                        queries[query_id],
                    )
                    top_k[query_id] = rows, scores = _top_k(
                        np.append(rows, candidates), np.append(scores, products), k
                    )
                cosine = (
                    scores[-1] / self._scale / norms[query_id]
                    if len(rows) == k
                    else -math.inf
                )
                kth_distance = math.sqrt(max(0, 2 - 2 * cosine))
                is_active[query_id] = (
                    kth_distance > radii[query_id] and unseen[query_id].any()
                )
                if is_active[query_id]:
                    radii[query_id] = min(
                        kth_distance,
                        radii[query_id]
                        * max(
                            RADIUS_GROWTH_FACTOR, _estimate_radius_growth(collisions, k)
                        ),
                    )
        query_ids = np.repeat(np.arange(len(queries)), [len(rows) for rows, _ in top_k])
        return SearchResult(query_ids, *map(np.concatenate, zip(*top_k)), num_verified)

    def _collisions(self, centres: np.ndarray, half_widths: np.ndarray) -> np.ndarray:
        """For each query and vector, count the projections in which the vector lies in the query's window."""

        def get_window_bitsets(
            page_starts: np.ndarray, prefix_bitsets: np.ndarray, centre: np.ndarray
        ) -> np.ndarray:
            start_page = page_starts[1:].searchsorted(centre - half_widths)
            end_page = page_starts.searchsorted(centre + half_widths, side="right")
            return prefix_bitsets.take(start_page, axis=0) ^ prefix_bitsets.take(
                end_page, axis=0
            )

        return _sum_bitsets(
            map(get_window_bitsets, self._page_starts, self._before_page, centres),
            len(self._vectors),
        )


def _sum_bitsets(bitsets: Iterable[np.ndarray], length: int) -> np.ndarray:
    """Count the set bits at each position across packed bitsets, using full adders to defer unpacking."""
    by_weight = defaultdict(list)
    for bits in bitsets:
        weight = 1
        by_weight[weight].append(bits)
        while len(by_weight[weight]) == 3:
            a, b, c = by_weight[weight]
            partial_sum = a ^ b
            by_weight[weight] = [partial_sum ^ c]
            weight *= 2
            by_weight[weight].append(a & b | partial_sum & c)
    return sum(
        np.unpackbits(bits, axis=1, count=length) * weight
        for weight in by_weight
        for bits in by_weight[weight]
    )


def _estimate_radius_growth(collisions: np.ndarray, k: int) -> float:
    """Estimate the radius multiplier needed to reach the k-th nearest neighbour from its collision rate."""
    kth_largest = (
        np.bincount(collisions).cumsum().searchsorted(len(collisions) - k, side="right")
    )
    collision_rate = (kth_largest + 1) / (NUM_PROJECTIONS + 2)
    return WINDOW_FACTOR / NormalDist().inv_cdf((1 + collision_rate) / 2)


def _top_k(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        rows = rows[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]


def _norms(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)
