"""A single bounded-size M-tree, stored as a table of entries (Ciaccia, Patella and Zezula, 1997).

Each entry belongs to a `page` and stores its `parent_distance` to the page's routing object (pivot).
A routing entry points to a `child` page, all of whose objects lie within its covering `radius`.

The inner product is not a metric, so each row is augmented with one component that raises its norm
to the maximum norm, `reach`. With that component set to 0 for queries,
distance^2 = |query|^2 + reach^2 - 2 * product. This reduces maximum inner product search to nearest
neighbour search, where the triangle inequality applies.
"""

from __future__ import annotations

import heapq
import math
from collections import deque

import numpy as np
import pyarrow as pa

from wardbook.llm.vectors import to_matrix

ENTRIES_SCHEMA = "page int, child int, radius double, parent_distance double"
NO_LOWER_BOUND = np.iinfo(np.int64).min
_LEAF = -1
# Relative tolerance for rounding in distances, which are only used for pruning. Scores are exact.
_TOLERANCE = 1e-6


def lift_to_sphere(vectors: np.ndarray, reach: float) -> np.ndarray:
    """Append a component to each vector so that it lies on the sphere of radius `reach`."""
    points = vectors.astype(float)
    return np.column_stack(
        [points, np.sqrt(np.maximum(reach**2 - (points**2).sum(axis=1), 0))]
    )


def pairwise_distances(
    points: np.ndarray, others: np.ndarray, reach: float
) -> np.ndarray:
    """Return the pairwise Euclidean distances between two sets of lifted vectors."""
    return np.sqrt(np.maximum(2 * reach**2 - 2 * points @ others.T, 0))


class Query:
    """A query vector with conversions from its scores to distances from lifted vectors."""

    def __init__(self, vector: np.ndarray, reach: float):
        self.vector = vector
        self._at_zero = float(vector @ vector) + reach**2

    def distance(self, scores: np.ndarray) -> np.ndarray:
        """Convert inner product scores to distances from the query."""
        return np.sqrt(np.maximum(self._at_zero - 2.0 * scores, 0))

    def horizon(self, min_score: int) -> float:
        """Return the search radius beyond which no row scores at least `min_score`."""
        if min_score == NO_LOWER_BOUND:
            return math.inf
        return math.sqrt(
            max(self._at_zero - 2.0 * min_score, 0)
        ) + _TOLERANCE * math.sqrt(self._at_zero)


def bulk_load(rows: pa.Table, width: int, reach: float, page_size: int) -> pa.Table:
    """Build a tree over `rows` and return its entries in page order, with their original columns.

    A set that overflows a page is split by sampling pivots and assigning each row to the nearest.
    If all rows have the same nearest pivot, they are distributed round-robin instead.
    """
    rows = rows.take(np.unique(rows["vec_id"].to_numpy(), return_index=True)[1])
    points = lift_to_sphere(to_matrix(rows["embedding"], width), reach)
    rng = np.random.default_rng(0)
    queue = deque([(np.arange(len(points)), np.zeros(len(points)))])
    pages = []
    while queue:
        members, parent_distances = queue.popleft()
        selected = np.arange(len(members))
        children = np.full(len(members), _LEAF)
        radii = np.zeros(len(members))
        if len(members) > page_size:
            fan_out = min(page_size, math.ceil(1.5 * len(members) / page_size))
            selected = rng.choice(len(members), fan_out, replace=False)
            distances = pairwise_distances(
                points[members], points[members[selected]], reach
            )
            nearest = distances.argmin(axis=1)
            if nearest.min() == nearest.max():
                nearest = np.arange(len(members)) % fan_out
            used_pivots = np.unique(nearest)
            groups = [
                (members[nearest == i], distances[nearest == i, i]) for i in used_pivots
            ]
            selected = selected[used_pivots]
            radii = np.array([group_distances.max() for _, group_distances in groups])
            children = len(pages) + len(queue) + 1 + np.arange(len(groups))
            queue.extend(groups)
        page_ids = np.full(len(selected), len(pages), np.int32)
        pages.append(
            (
                members[selected],
                page_ids,
                children.astype(np.int32),
                radii,
                parent_distances[selected],
            )
        )
    row_indices, *entry_columns = map(np.concatenate, zip(*pages))
    names = [*rows.column_names, "page", "child", "radius", "parent_distance"]
    return pa.table([*rows.take(row_indices).columns, *entry_columns], names)


class PagedTree:
    """An in-memory M-tree. `computed` counts the inner products evaluated across all searches."""

    def __init__(self, entries: pa.Table, width: int):
        entries = entries.sort_by(
            [("page", "ascending"), ("parent_distance", "ascending")]
        )
        self._vectors = to_matrix(entries["embedding"], width, np.int64)
        page_ids, self._ids, self._children, self._radii, self._to_parent = (
            entries[name].to_numpy()
            for name in ("page", "vec_id", "child", "radius", "parent_distance")
        )
        self._starts = np.searchsorted(page_ids, np.arange(page_ids[-1] + 2)).tolist()
        self.computed = 0

    def search(
        self, query: Query, k: int, skip_id: int, min_score: int
    ) -> list[tuple[int, int]]:
        """Find the top `k` `(score, vec_id)` pairs scoring at least `min_score` by best-first search."""
        top_hits: list[tuple[int, int]] = []
        search_radius = query.horizon(min_score)
        queue = [(0.0, 0, 0.0)]
        while queue and queue[0][0] <= search_radius:
            _, page, pivot_distance = heapq.heappop(queue)
            page_slice = slice(self._starts[page], self._starts[page + 1])
            # Prune entries using the stored parent distances before computing any scores.
            lower_bounds = (
                np.abs(self._to_parent[page_slice] - pivot_distance)
                - self._radii[page_slice]
            )
            candidates = page_slice.start + np.flatnonzero(
                lower_bounds <= search_radius
            )
            scores = self._vectors[candidates] @ query.vector
            self.computed += len(candidates)
            if self._children[page_slice.start] != _LEAF:
                distances = query.distance(scores)
                child_bounds = distances - self._radii[candidates]
                for child in zip(
                    child_bounds.tolist(),
                    self._children[candidates].tolist(),
                    distances.tolist(),
                ):
                    if child[0] <= search_radius:
                        heapq.heappush(queue, child)
            elif (matches := np.flatnonzero(scores >= min_score)).size:
                hits = zip(
                    (-scores[matches]).tolist(), self._ids[candidates[matches]].tolist()
                )
                top_hits = sorted(
                    [*top_hits, *(hit for hit in hits if hit[1] != skip_id)]
                )[:k]
                if len(top_hits) == k:
                    min_score = -top_hits[-1][0]
                    search_radius = query.horizon(min_score)
        return [(-neg_score, vec_id) for neg_score, vec_id in top_hits]
