"""A KD-tree for maximum inner product search over one shard of integer vectors."""

import numpy as np

from riskloom.llm.texts import run_starts

LOWEST_SCORE = np.iinfo(np.int64).min
LAST_ID = np.iinfo(np.int64).max

# Bounds are floats. They are exact below this limit and conservatively rounded up beyond it.
EXACT_FLOAT_LIMIT = 2.0**40
MAX_SCORE = 2**63 - 2**20


def inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute exact inner products, saturating at +/- ``MAX_SCORE`` to avoid int64 overflow."""
    left = queries.astype(float)
    right = points.T.astype(float)
    approx_scores = left @ right
    # Float matmul is much faster than integer matmul, and is exact as long as all sums are small.
    if np.abs(left).sum(axis=1).max() * np.abs(right).max() < EXACT_FLOAT_LIMIT:
        return approx_scores.astype(np.int64)
    saturated = np.where(approx_scores < 0, -MAX_SCORE, MAX_SCORE)
    return np.where(np.abs(approx_scores) < MAX_SCORE, queries @ points.T, saturated)


class KDTree:
    """A heap-indexed KD-tree. Each node stores its points' tight bounding box and minimum id."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int):
        """Split at the median of the widest dimension until no leaf has more than ``leaf_rows``."""
        self.leaf_rows = max(2, leaf_rows)
        self.first_leaf = 2 ** ((len(ids) - 1) // self.leaf_rows).bit_length() - 1
        num_nodes = 2 * self.first_leaf + 1
        self.lows, self.highs = np.empty((2, num_nodes, points.shape[1]))
        self.lowest_ids = np.empty(num_nodes, np.int64)

        node_rows = [np.argsort(ids)]
        for node in range(num_nodes):
            node_points = points[node_rows[node]]
            self.lows[node], self.highs[node] = node_points.min(
                axis=0
            ), node_points.max(axis=0)
            self.lowest_ids[node] = ids[node_rows[node]].min()
            if node < self.first_leaf:
                split_dim = (self.highs[node] - self.lows[node]).argmax()
                node_rows += np.array_split(
                    node_rows[node][node_points[:, split_dim].argsort(kind="stable")], 2
                )
        self.leaves = [
            (ids[rows], points[rows]) for rows in node_rows[self.first_leaf :]
        ]

    def bounds(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score within its node's bounding box."""
        terms = np.maximum(queries * self.lows[nodes], queries * self.highs[nodes])
        rounding_margin = np.abs(terms).sum(axis=1) // EXACT_FLOAT_LIMIT
        return np.maximum(terms.sum(axis=1) + rounding_margin, -MAX_SCORE)

    def improve(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
    ) -> int:
        """Update each query's top-k ``scores`` and ``ids`` in place with this tree's points.

        Runs a best-first search for all queries at once. Each visits the frontier node with its
        highest bound until that bound is below its k-th score. Returns the number of leaf scans.
        """
        frontier = np.full((len(queries), len(self.lows)), -np.inf)
        active = np.arange(len(queries))
        leaves_scanned = 0
        frontier[:, 0] = self.bounds(queries, np.zeros_like(active))
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            margins = frontier[active, nodes] - scores[active, -1]
            frontier[active, nodes] = -np.inf
            wins_tie = (margins == 0) & (self.lowest_ids[nodes] < ids[active, -1])
            should_visit = (margins > 0) | wins_tie
            is_leaf = nodes >= self.first_leaf

            rows = active[should_visit & ~is_leaf]
            parents = nodes[should_visit & ~is_leaf]
            for children in (2 * parents + 1, 2 * parents + 2):
                frontier[rows, children] = self.bounds(queries[rows], children)

            rows = active[should_visit & is_leaf]
            leaves = nodes[should_visit & is_leaf]
            candidates = self._scan(
                query_ids[rows], queries[rows], leaves - self.first_leaf
            )
            _update_top_k(scores, ids, rows, *candidates)
            active = active[margins >= 0]
            leaves_scanned = leaves_scanned + len(rows)
        return leaves_scanned

    def _scan(self, query_ids: np.ndarray, queries: np.ndarray, leaves: np.ndarray):
        scores = np.full((len(queries), self.leaf_rows), LOWEST_SCORE)
        ids = np.full(scores.shape, LAST_ID)
        order = np.argsort(leaves)
        for rows in np.split(order, run_starts(leaves[order]))[1:]:
            leaf_ids, points = self.leaves[leaves[rows[0]]]
            scores[rows, : len(points)] = inner_products(queries[rows], points)
            ids[rows, : len(points)] = leaf_ids
        is_self_match = ids == query_ids[:, None]
        scores[is_self_match], ids[is_self_match] = LOWEST_SCORE, LAST_ID
        return scores, ids


def _update_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> None:
    needs_update = new_scores.max(axis=1) >= scores[rows, -1]
    rows = rows[needs_update]
    all_scores = np.hstack([scores[rows], new_scores[needs_update]])
    all_ids = np.hstack([ids[rows], new_ids[needs_update]])
    top_k_indices = np.lexsort((all_ids, ~all_scores))[:, : scores.shape[1]]
    scores[rows] = np.take_along_axis(all_scores, top_k_indices, axis=1)
    ids[rows] = np.take_along_axis(all_ids, top_k_indices, axis=1)
