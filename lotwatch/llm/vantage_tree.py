"""Vantage-point trees over unit vectors (Yianilos, 1993), traversed for a batch of queries at a time.

The metric is chord distance, which decreases as cosine similarity increases and satisfies the triangle inequality.
Trees are complete and stored in arrays: node n has children 2n + 1 (inside its radius) and 2n + 2 (outside it).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Upper bound on the rounding error of a chord distance, which is the square root of a difference.
_CHORD_TOLERANCE = 1e-6
_VANTAGE_CANDIDATES = 8


def chord_distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def required_depth(n_points: int, leaf_size: int) -> int:
    """Return the minimum depth with at most ``leaf_size`` points per leaf, capped so that no leaf is empty."""
    return min(
        (max(n_points - 1, 0) // leaf_size).bit_length(),
        max(n_points.bit_length() - 1, 0),
    )


def leaf_bounds(n_points: int, n_leaves: int) -> np.ndarray:
    """Return each leaf's start offset in the tree's point order, followed by the end offset of the last leaf."""
    return np.arange(n_leaves + 1) * n_points // n_leaves


class VantageTree(NamedTuple):
    """A tree stored as the vantage point and radius of each internal node."""

    vantages: np.ndarray
    radii: np.ndarray

    @property
    def n_leaves(self) -> int:
        return len(self.radii) + 1

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each point falls into."""
        nodes = np.zeros(len(points), np.int32)
        for _ in range(len(self.radii).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    chord_distance((points * self.vantages[nodes]).sum(axis=1))
                    > self.radii[nodes]
                )
            )
        return nodes - len(self.radii)

    def reachable(
        self, queries: np.ndarray, min_cosines: np.ndarray, relaxations: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate leaf with the indices of the queries whose minimum cosine it may satisfy.

        By the triangle inequality, the distance from a query to a node's boundary is a lower bound on its distance to
        any point on the other side. A branch is pruned if this bound, times the query's relaxation factor, exceeds the
        chord distance for its minimum cosine. ``min_cosines`` is read lazily, so a caller can raise it in place to
        prune the rest of the traversal.
        """
        stack = [(0, np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            node, query_indices, lower_bounds = stack.pop()
            in_range = (lower_bounds - _CHORD_TOLERANCE) * relaxations[
                query_indices
            ] <= chord_distance(min_cosines[query_indices])
            query_indices = query_indices[in_range]
            lower_bounds = lower_bounds[in_range]
            if len(query_indices) and node >= len(self.radii):
                yield node - len(self.radii), query_indices
            elif len(query_indices):
                signed_distances = (
                    chord_distance(queries[query_indices] @ self.vantages[node])
                    - self.radii[node]
                )
                stack.append(
                    (
                        2 * node + 2,
                        query_indices,
                        np.maximum(lower_bounds, -signed_distances),
                    )
                )
                stack.append(
                    (
                        2 * node + 1,
                        query_indices,
                        np.maximum(lower_bounds, signed_distances),
                    )
                )


def build_tree(
    points: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the permutation that sorts ``points`` by leaf, and each internal node's vantage point index and radius.

    Each node picks the vantage point with the highest distance variance from a few candidates, then splits its points
    at the median distance.
    """
    order = np.arange(len(points))
    vantages = []
    radii = []
    for level in range(depth):
        bounds = leaf_bounds(len(points), 2 << level)
        for start, middle, end in zip(bounds[:-1:2], bounds[1::2], bounds[2::2]):
            members = order[start:end]
            candidates = members[:: max(len(members) // _VANTAGE_CANDIDATES, 1)]
            distances = chord_distance(points[candidates] @ points[members].T)
            best = distances.var(axis=1).argmax()
            ranked = distances[best].argsort(kind="stable")
            vantages.append(candidates[best])
            radii.append(
                distances[best, ranked[middle - start - 1 : middle - start + 1]].mean()
            )
            order[start:end] = members[ranked]
    return order, np.array(vantages, np.int32), np.array(radii, np.float64)
