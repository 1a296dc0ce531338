"""An M-tree index (Ciaccia, Patella and Zezula, 1997) over the integer vectors of one shard.

The inner product is not a metric, so an extra coordinate reduces maximum inner product search to
nearest-neighbour search. Indexed vectors are augmented to lie on a sphere whose radius is the
largest norm, and queries are padded with a zero. The squared distance is then
``|q|^2 + sphere - 2 * dot(q, x)``, so the nearest vector has the highest inner product. Distances
are used only for pruning; scoring and tie-breaking use exact integers.
"""

from dataclasses import dataclass

import numpy as np

LEAF_ENTRIES = 128
FANOUT = 8
NO_SCORE = -np.iinfo(np.int64).max
NO_ID = np.iinfo(np.int64).max
# Relax pruning bounds by this fraction of the largest distance, well above any rounding error.
TOLERANCE = 1e-6


@dataclass
class Page:
    """A tree node. ``targets`` holds vector ids in a leaf and child page indices otherwise.

    For each entry, ``radii`` holds the covering radius of its subtree and ``parent_distances`` its
    distance to the parent routing entry.
    """

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


@dataclass
class MTree:
    """An M-tree stored as a list of pages, root first. ``sphere`` is the largest squared norm."""

    pages: list[Page]
    sphere: float

    @classmethod
    def bulk_load(cls, ids: np.ndarray, vectors: np.ndarray) -> "MTree":
        """Build a tree from at least one vector. It stays balanced even with duplicate vectors."""
        sq_norms = squared_norms(vectors)
        tree = cls([], float(sq_norms.max()))
        points = np.column_stack([vectors, np.sqrt(tree.sphere - sq_norms)])

        def add_page(members: np.ndarray, parent: int) -> int:
            page_index = len(tree.pages)
            tree.pages.append(None)
            if is_leaf := len(members) <= LEAF_ENTRIES:
                entries, targets, radii = members, ids[members], np.zeros(len(members))
            else:
                groups = _split(
                    points, members, min(FANOUT, -(-len(members) // LEAF_ENTRIES))
                )
                entries = [
                    g[_distances_to_centre(points[g], points[g].mean(0)).argmin()]
                    for g in groups
                ]
                radii = [
                    _distances_to_centre(points[g], points[e]).max()
                    for g, e in zip(groups, entries)
                ]
                targets = [
                    add_page(group, entry) for group, entry in zip(groups, entries)
                ]
            parent_distances = _distances_to_centre(points[entries], points[parent])
            tree.pages[page_index] = Page(
                is_leaf,
                np.array(targets),
                vectors[entries],
                np.array(radii),
                parent_distances,
            )
            return page_index

        add_page(np.arange(len(ids)), 0)
        return tree


class BestFirstSearch:
    """Best-first top-k search of one tree for a batch of queries.

    Each query visits pages in order of their lower bounds until no page can improve its top k.
    Queries that visit the same page in the same iteration share one matrix multiplication.

    ``min_scores`` holds the minimum result score for each query. After ``run``, ``ids`` and
    ``scores`` hold each query's results, best first, and ``n_products`` counts the inner products
    computed.
    """

    def __init__(
        self,
        tree: MTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ):
        self._pages = tree.pages
        self._query_ids = query_ids
        self._queries = queries
        self._floors = min_scores
        self._extent = squared_norms(queries) + tree.sphere
        self._exact_type = float if self._extent.max() < 2**53 else np.int64
        self._bounds = np.full((len(queries), len(tree.pages)), np.inf)
        self._bounds[:, 0] = 0
        self._to_parent = np.zeros_like(self._bounds)
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.full((len(queries), k), NO_ID)
        self.n_products = 0

    def run(self, skip_own_id: bool) -> "BestFirstSearch":
        """Run the search to completion. ``skip_own_id`` excludes the vector with the query's id."""
        active = np.arange(len(self._queries))
        while len(active):
            next_pages = self._bounds[active].argmin(axis=1)
            in_range = self._bounds[active, next_pages] <= self._reach(active)
            active = active[in_range]
            next_pages = next_pages[in_range]
            self._bounds[active, next_pages] = np.inf
            for page_index in np.unique(next_pages):
                self._open(page_index, active[next_pages == page_index], skip_own_id)
        return self

    def _open(self, page_index: int, rows: np.ndarray, skip_own_id: bool) -> None:
        page = self._pages[page_index]
        entries = np.arange(len(page.targets))
        if page_index:
            # Prune entries with the triangle inequality, using only precomputed distances.
            lower_bounds = (
                np.abs(self._to_parent[rows, page_index, None] - page.parent_distances)
                - page.radii
            )
            is_candidate = lower_bounds <= self._reach(rows)[:, None]
            rows = rows[is_candidate.any(axis=1)]
            entries = entries[is_candidate.any(axis=0)]
        vectors = page.vectors[entries].astype(self._exact_type)
        targets = page.targets[entries]
        scores = (self._queries[rows].astype(self._exact_type) @ vectors.T).astype(
            np.int64
        )
        self.n_products += scores.size
        if page.is_leaf:
            if skip_own_id:
                scores[self._query_ids[rows, None] == targets] = NO_SCORE
            self._offer(rows, targets, scores)
        else:
            distances = _scores_to_distances(self._extent[rows, None], scores)
            self._to_parent[rows[:, None], targets] = distances
            self._bounds[rows[:, None], targets] = distances - page.radii[entries]

    def _offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        is_candidate = (scores >= self._to_beat(rows)[:, None]) & (scores != NO_SCORE)
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        scores = np.where(is_candidate, scores, NO_SCORE)[row_mask][:, column_mask]
        ids = np.broadcast_to(ids[column_mask], scores.shape)
        k = self.ids.shape[1]
        self.ids[rows], self.scores[rows] = merge_top_k(
            [self.ids[rows], ids], [self.scores[rows], scores], k
        )

    def _to_beat(self, rows: np.ndarray) -> np.ndarray:
        return np.maximum(self.scores[rows, -1], self._floors[rows])

    def _reach(self, rows: np.ndarray) -> np.ndarray:
        """Return each query's search radius, beyond which no vector can enter its top k."""
        sq_norm_sums = self._extent[rows]
        return _scores_to_distances(
            sq_norm_sums, self._to_beat(rows)
        ) + TOLERANCE * np.sqrt(sq_norm_sums)


def merge_top_k(
    ids: list[np.ndarray], scores: list[np.ndarray], k: int
) -> list[np.ndarray]:
    """Merge result matrices into each row's top ``k`` ids and scores, breaking ties by lowest id."""
    ids, scores = np.hstack(ids), np.hstack(scores)
    top_indices = np.lexsort((ids, -scores))[:, :k]
    return [np.take_along_axis(values, top_indices, axis=1) for values in (ids, scores)]


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.square(vectors, dtype=float).sum(axis=1)


def _scores_to_distances(sq_norm_sums: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(sq_norm_sums - 2.0 * scores, 0))


def _distances_to_centre(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - centre, axis=1)


def _split(points: np.ndarray, members: np.ndarray, n_groups: int) -> list[np.ndarray]:
    """Recursively split members into balanced groups along the axis between two distant pivots."""
    if n_groups == 1:
        return [members]
    member_points = points[members]
    pivot_a = member_points[
        _distances_to_centre(member_points, member_points[0]).argmax()
    ]
    pivot_b = member_points[_distances_to_centre(member_points, pivot_a).argmax()]
    ordered = members[np.argsort(member_points @ (pivot_b - pivot_a), kind="stable")]
    n_left = n_groups // 2
    split_at = len(members) * n_left // n_groups
    return _split(points, ordered[:split_at], n_left) + _split(
        points, ordered[split_at:], n_groups - n_left
    )
