"""Executor-side logic for exact top-k search: per-shard KD-tree construction and best-first traversal.

A tree is a table with one row per node, where node n has children 2n + 1 and 2n + 2. The upper bound on a
query's inner products within a node comes from a corner of its bounding box: ``high`` in dimensions where the
query is positive, and ``low`` elsewhere.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablewright.functions.batches import (
    ragged_indices,
    from_matrix,
    from_ragged,
    lengths_to_offsets,
    to_ragged,
)

NO_SCORE = np.iinfo(np.int64).min
NO_ID = np.iinfo(np.int64).max
EXACT_DOUBLE_LIMIT = 1 << 52


class MedianSplits(NamedTuple):
    """The split dimension of each internal node, and the greatest (value, id) pair in its left subtree."""

    components: np.ndarray
    values: np.ndarray
    ids: np.ndarray

    def leaves_of(self, ids: pa.Array, vectors: pa.Array) -> pa.Array:
        """Return the 0-based leaf index of each vector, breaking ties by id."""
        ids = ids.to_numpy()
        points = to_padded_matrix(vectors, self.components.max(initial=0) + 1)
        nodes = np.zeros(len(ids), np.int64)
        for _ in range(len(self.ids).bit_length()):
            values = points[np.arange(len(ids)), self.components[nodes]]
            medians = self.values[nodes]
            nodes = (
                2 * nodes
                + 1
                + ((values > medians) | ((values == medians) & (ids > self.ids[nodes])))
            )
        return pa.array(nodes - len(self.ids))


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert lists to matrix rows, truncated or zero-padded to ``width`` (default: the longest list)."""
    values, offsets = to_ragged(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = np.diff(offsets)
    matrix = np.zeros((len(vectors), max(lengths.max(initial=1), width or 0)), np.int64)
    matrix[ragged_indices(lengths)] = values
    return matrix[:, :width]


def split_at_medians(
    ids: np.ndarray, points: np.ndarray, depth: int
) -> tuple[list[np.ndarray], MedianSplits]:
    """Bisect ``depth`` times along each node's widest dimension. Return per-node row indices and the splits."""
    node_rows, splits = [np.arange(len(ids))], []
    for node in range((1 << depth) - 1):
        node_points = points[node_rows[node]]
        split_dim = np.argmax(
            node_points.max(axis=0).astype(float) - node_points.min(axis=0)
        )
        node_rows += np.array_split(
            node_rows[node][
                np.lexsort([ids[node_rows[node]], node_points[:, split_dim]])
            ],
            2,
        )
        splits.append(
            (split_dim, points[node_rows[-2][-1], split_dim], ids[node_rows[-2][-1]])
        )
    return node_rows, MedianSplits(*np.array(splits, np.int64).reshape(-1, 3).T)


def build_tree(rows: pa.Table, leaf_size: int) -> pa.Table:
    """Build a KD-tree. Nodes store a tight bounding box and ``least_id``; leaves add ``ids`` and ``points``."""
    ids = rows["id"].to_numpy()
    points = to_padded_matrix(rows["vector"])
    node_rows, splits = split_at_medians(
        ids, points, (math.ceil(len(ids) / leaf_size) - 1).bit_length()
    )
    leaves = node_rows[len(splits.ids) :]
    order = np.concatenate(leaves)
    offsets = lengths_to_offsets([0] * len(splits.ids) + list(map(len, leaves)))
    columns = {
        "low": from_matrix(
            np.array([points[indices].min(axis=0) for indices in node_rows])
        ),
        "high": from_matrix(
            np.array([points[indices].max(axis=0) for indices in node_rows])
        ),
        "least_id": [ids[indices].min() for indices in node_rows],
        "ids": from_ragged(ids[order], offsets),
        "points": from_ragged(points[order].ravel(), offsets * points.shape[1]),
    }
    return pa.table(columns)


class BlockSearch:
    """Search state for a block of queries across shards. ``scores`` and ``ids`` hold the running top k."""

    def __init__(self, queries: pa.Table, k: int, skip_own_id: bool):
        self._query_ids = queries["id"].to_numpy()
        self._skip_own_id = skip_own_id
        self._vectors = to_padded_matrix(queries["vector"])
        self.scores, self.ids = (
            np.full((len(queries), k), sentinel) for sentinel in (NO_SCORE, NO_ID)
        )
        self.n_scored = 0

    def visit(self, roots: pa.Table, load_tree: Callable[[int], pa.Table]) -> None:
        """Search the shards in ``roots``, loading only those whose upper bound can improve a query's top k.

        The first pass searches each query's highest-bound shard, so that its kth score can prune the rest.
        """
        low = to_padded_matrix(roots["low"])
        high = to_padded_matrix(roots["high"])
        _, sign_split = self._comparable(np.arange(len(self._vectors)), low, high)
        bounds = _dot_products(
            sign_split, np.hstack([high, low]).astype(sign_split.dtype)
        )
        best_shards = bounds.argmax(axis=1)
        min_ids = roots["least_id"].to_numpy()
        for is_first_pass in (True, False):
            for shard in np.lexsort([min_ids, -bounds.mean(axis=0)]).tolist():
                pending = np.flatnonzero((best_shards == shard) == is_first_pass)
                if len(
                    query_indices := pending[
                        self._may_win(pending, bounds[pending, shard], min_ids[shard])
                    ]
                ):
                    self._traverse(load_tree(shard), query_indices)

    def result(self) -> pa.Table:
        rows, ranks = np.nonzero(self.scores != NO_SCORE)
        columns = {
            "query_id": self._query_ids[rows],
            "rank": ranks.astype(np.int32) + 1,
            "neighbour_id": self.ids[rows, ranks],
            "score": self.scores[rows, ranks],
        }
        return pa.table(columns)

    def _traverse(self, tree: pa.Table, query_indices: np.ndarray) -> None:
        """Run a vectorized best-first search: on each iteration, every query expands its highest-bound node."""
        low = to_padded_matrix(tree["low"])
        high = to_padded_matrix(tree["high"])
        min_ids = tree["least_id"].to_numpy()
        vectors, sign_split = self._comparable(query_indices, low, high)
        ids, offsets = to_ragged(tree["ids"].combine_chunks())
        flat_points, _ = to_ragged(tree["points"].combine_chunks())
        points = flat_points.reshape(len(ids), -1).astype(vectors.dtype)
        corners = np.hstack([high, low]).astype(vectors.dtype)
        active = np.arange(len(query_indices))
        frontier = np.full((len(query_indices), len(tree)), NO_SCORE)
        frontier[:, 0] = NO_ID
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            bounds = frontier[active, nodes]
            frontier[active, nodes] = NO_SCORE
            still_active = (bounds > NO_SCORE) & (
                bounds >= self.scores[query_indices[active], -1]
            )
            can_improve = still_active & self._may_win(
                query_indices[active], bounds, min_ids[nodes]
            )
            for node in np.unique(nodes[can_improve]).tolist():
                selected = active[can_improve & (nodes == node)]
                children = slice(2 * node + 1, 2 * node + 3)
                if children.start < len(tree):
                    frontier[selected, children] = _dot_products(
                        sign_split[selected], corners[children]
                    )
                else:
                    leaf = slice(*offsets[node : node + 2])
                    self._offer(
                        query_indices[selected],
                        _dot_products(vectors[selected], points[leaf]),
                        ids[leaf],
                    )
            active = active[still_active]

    def _comparable(
        self, query_indices: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> list[np.ndarray]:
        """Return the query vectors resized to the bounding boxes' width, both whole and split by sign.

        Both use a dtype in which the inner products are exact.
        """
        width = low.shape[1]
        vectors = np.pad(self._vectors[query_indices], [(0, 0), (0, width)])[:, :width]
        max_abs = np.abs(np.vstack([low, high]), dtype=float).max(axis=0)
        exact_dtype = (
            float
            if (np.abs(vectors, dtype=float) @ max_abs).max() < EXACT_DOUBLE_LIMIT
            else object
        )
        sign_split = np.hstack([np.maximum(vectors, 0), np.minimum(vectors, 0)])
        return [vectors.astype(exact_dtype), sign_split.astype(exact_dtype)]

    def _may_win(
        self, query_indices: np.ndarray, bounds: np.ndarray, min_ids: np.ndarray
    ) -> np.ndarray:
        kth_scores = self.scores[query_indices, -1]
        kth_ids = self.ids[query_indices, -1]
        return (bounds > kth_scores) | ((bounds == kth_scores) & (min_ids < kth_ids))

    def _offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        self.n_scored += scores.size
        can_improve = scores.max(axis=1) >= self.scores[query_indices, -1]
        if not can_improve.any():
            return
        query_indices = query_indices[can_improve]
        scores = scores[can_improve]
        ids = np.tile(ids, (len(query_indices), 1))
        if self._skip_own_id:
            is_self_match = ids == self._query_ids[query_indices, None]
            scores[is_self_match], ids[is_self_match] = NO_SCORE, NO_ID
        scores = np.hstack([self.scores[query_indices], scores])
        ids = np.hstack([self.ids[query_indices], ids])
        top_k = np.lexsort([ids, ~scores])[:, : self.scores.shape[1]]
        self.scores[query_indices] = np.take_along_axis(scores, top_k, axis=1)
        self.ids[query_indices] = np.take_along_axis(ids, top_k, axis=1)


def _dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    products = left @ right.T
    return (
        products.clip(-NO_ID, NO_ID) if products.dtype == object else products
    ).astype(np.int64)
