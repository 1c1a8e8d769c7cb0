"""Query-aware LSH with collision counting (QALSH; Huang et al., 2015) over one block of vectors.

Each hash function is a single random projection, stored as a sorted, paged array. A vector *collides*
with a query under a projection if its page lies in a window centered on the query's projection.
Widening the windows replaces rehashing with wider buckets (virtual rehashing). Vectors with enough
collisions become candidates and are verified by their exact inner product.

In high dimensions a window quickly spans half the array, so scanning its entries would be slow. Instead,
each page boundary stores a prefix bitmap of the vectors before it. A window is the XOR of two prefix
bitmaps, and collisions are counted with bit-parallel addition.

Inner product search is reduced to nearest neighbor search by scaling the block into the unit ball and
adding one coordinate that puts each vector on the unit sphere. That coordinate is 0 for queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from statistics import NormalDist

import numpy as np

PAGES = 128
# Window half-width, as a multiple of the search radius.
WINDOW = 1.4
INITIAL_RADIUS = 0.5
LEAST_GROWTH, MOST_GROWTH = 1.1, 3.0
# Scores within this tolerance of the k-th best are kept as possible ties.
_ROUNDING_TOLERANCE = 1e-12


class CollisionIndex:
    """QALSH index of all input vectors. A vector within the final radius is verified with probability ``recall``."""

    def __init__(
        self, vectors: np.ndarray, n_projections: int, recall: float, seed: int
    ):
        norms = _norms(vectors)
        self.scaled = vectors / norms.max()
        augmented = np.column_stack(
            [self.scaled, np.sqrt(1 - (norms / norms.max()) ** 2)]
        )
        self.directions = np.random.default_rng(seed).standard_normal(
            (n_projections, augmented.shape[1])
        )

        projected = self.directions @ augmented.T
        order = np.argsort(projected, axis=1)
        page_size = math.ceil(len(vectors) / PAGES)
        self.page_borders = np.take_along_axis(
            projected, order[:, page_size::page_size], axis=1
        )
        boundaries = np.arange(PAGES + 1, dtype=np.uint8)[:, None]
        pages = (np.argsort(order, axis=1) // page_size).astype(np.uint8)
        self.before_border = [
            np.packbits(page_ids < boundaries, axis=1) for page_ids in pages
        ]

        p_collide = 2 * NormalDist().cdf(WINDOW) - 1
        collision_dist = NormalDist(
            n_projections * p_collide,
            math.sqrt(n_projections * p_collide * (1 - p_collide)),
        )
        self.threshold = min(
            max(1, math.floor(collision_dist.inv_cdf(1 - recall))), n_projections
        )
        self.n_verified = 0

    def search(
        self, queries: np.ndarray, k: int, allowed: np.ndarray
    ) -> list[np.ndarray]:
        """Return the row indices of each query's verified top-``k`` candidates, filtered by its ``allowed`` mask.

        A query's radius grows until ``k`` verified rows lie within it, or until all rows are verified.
        """
        unit_queries = queries / _norms(queries)[:, None]
        centers = self.directions[:, :-1] @ unit_queries.T
        radii = np.full(len(queries), INITIAL_RADIUS)
        unverified = allowed.copy()
        top_rows = [np.empty(0, np.int64)] * len(queries)
        top_scores = [np.empty(0)] * len(queries)
        is_active = np.ones(len(queries), bool)
        while len(active_ids := np.flatnonzero(is_active)):
            for i, collisions in zip(
                active_ids,
                self._collisions(centers[:, active_ids], WINDOW * radii[active_ids]),
            ):
                candidates = np.flatnonzero(
                    unverified[i] & (collisions >= self.threshold)
                )
                unverified[i, candidates] = False
                self.n_verified += len(candidates)
                scores = np.concatenate(
                    [top_scores[i], self.scaled[candidates] @ unit_queries[i]]
                )
                kth_score = (
                    np.partition(scores, -k)[-k] if len(scores) >= k else -math.inf
                )
                is_top_k = scores >= kth_score - _ROUNDING_TOLERANCE
                top_rows[i], top_scores[i] = (
                    np.concatenate([top_rows[i], candidates])[is_top_k],
                    scores[is_top_k],
                )

                kth_distance = math.sqrt(max(0, 2 - 2 * kth_score))
                is_active[i] = kth_distance > radii[i] and unverified[i].any()
                if is_active[i]:
                    radii[i] = min(
                        kth_distance,
                        radii[i] * self._growth(collisions * allowed[i], k),
                    )
        return top_rows

    def _collisions(self, centers: np.ndarray, half_widths: np.ndarray) -> np.ndarray:
        """Count the projections under which each (query, vector) pair collides."""
        window_bitmaps = (
            prefix[bounds.searchsorted(center + half_widths) + 1]
            ^ prefix[bounds.searchsorted(center - half_widths)]
            for prefix, bounds, center in zip(
                self.before_border, self.page_borders, centers
            )
        )
        counts = np.zeros(
            (len(half_widths), len(self.scaled)), np.min_scalar_type(len(centers))
        )
        for level in reversed(_add_bitmaps(window_bitmaps)):
            counts += counts
            for bitmap in level:
                counts += np.unpackbits(bitmap, axis=1, count=len(self.scaled))
        return counts

    def _growth(self, collisions: np.ndarray, k: int) -> float:
        """Estimate the radius growth factor needed to include the vector with the k-th highest collision count."""
        rank = min(k, len(collisions))
        p_collide = (np.partition(collisions.astype(np.int32), -rank)[-rank] + 0.5) / (
            len(self.directions) + 1
        )
        return min(
            max(WINDOW / NormalDist().inv_cdf((1 + p_collide) / 2), LEAST_GROWTH),
            MOST_GROWTH,
        )


def _add_bitmaps(bitmaps: Iterable[np.ndarray]) -> list[list[np.ndarray]]:
    """Sum bitmaps per bit with carry-save addition, returning at most two bitmaps for each weight 1, 2, 4, ..."""
    levels: list[list[np.ndarray]] = []
    for carry in bitmaps:
        for level in levels:
            if len(level) < 2:
                level.append(carry)
                break
            partial_sum = level[0] ^ level[1]
            level[:], carry = [partial_sum ^ carry], level[0] & level[
                1
            ] | partial_sum & carry
        else:
            levels.append([carry])
    return levels


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute the L2 norm of each row, rescaling first to avoid overflow or underflow when squaring."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)
