"""A task-local ball tree over sparse vectors for exact maximum inner-product search.

Each node is a ball around the centroid of its vectors. Their inner product with a query is at most
``query . centroid + |query| * radius`` (Ram and Gray, "Maximum Inner-Product Search Using Cone
Trees", 2012). Vectors hold non-negative integers, and a query is a set of column indices.
Centroids are rounded to integers before radii are computed, and the radius term is rounded up, so
a bound never underestimates. Leaves are scored with integer arithmetic.
"""

from typing import NamedTuple

import numpy as np

from themeloom.functions.sparse import SparseRows

LEAF_SIZE = 64

_CLOSED = -1
# Well above the relative error of a float64 sum, but small enough to keep the bounds tight.
_MARGIN = 1e-9


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)``."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def take_rows(vectors: SparseRows, rows: np.ndarray) -> SparseRows:
    """Select rows by index, in the given order."""
    starts = vectors.offsets[rows]
    sizes = vectors.offsets[rows + 1] - starts
    indices = _concat_ranges(starts, sizes)
    return SparseRows(
        np.append(0, np.cumsum(sizes)),
        vectors.columns[indices],
        vectors.values[indices],
    )


def _search_sorted(
    keys: np.ndarray, lookup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search sorted ``keys``, returning clipped positions and a mask of exact matches."""
    positions = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
    return positions, keys[positions] == lookup_keys


class TopLists(NamedTuple):
    """Running top-k ``scores`` and ``ids`` per query, best first; 0 marks an empty slot."""

    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def empty(cls, num_queries: int, k: int) -> "TopLists":
        """Create top-k lists with every slot empty."""
        return cls(*np.zeros((2, num_queries, k), np.int64))

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge a row of candidates into each given query's top-k, breaking ties by lowest id."""
        can_improve = scores.max(axis=1) >= np.maximum(self.scores[queries, -1], 1)
        queries = queries[can_improve]
        scores = np.hstack([self.scores[queries], scores[can_improve]])
        ids = np.hstack([self.ids[queries], ids[can_improve]])
        top_indices = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(scores, top_indices, axis=1)
        self.ids[queries] = np.take_along_axis(ids, top_indices, axis=1)


def _dot_products(vectors: SparseRows, point: np.ndarray) -> np.ndarray:
    return np.add.reduceat(
        vectors.values * point[vectors.columns], vectors.offsets[:-1]
    )


def _dense_row(vectors: SparseRows, row: int, width: int) -> np.ndarray:
    row_slice = slice(*vectors.offsets[row : row + 2])
    return np.bincount(vectors.columns[row_slice], vectors.values[row_slice], width)


def _order_by_dominant_column(vectors: SparseRows) -> np.ndarray:
    """Order rows by argmax column, so similar vectors stay together when split projections tie."""
    row_max = np.repeat(
        np.maximum.reduceat(vectors.values, vectors.offsets[:-1]), vectors.sizes
    )
    columns = vectors.columns * (vectors.values == row_max)
    return np.argsort(np.maximum.reduceat(columns, vectors.offsets[:-1]), kind="stable")


def _compute_bounding_ball(
    vectors: SparseRows, width: int
) -> tuple[np.ndarray, float, np.ndarray]:
    """Return the centroid, radius and row order along the axis between two distant pivots."""
    centroid = np.rint(
        np.bincount(vectors.columns, vectors.values, width) / len(vectors.sizes)
    )
    sq_norms = np.add.reduceat(
        np.square(vectors.values, dtype=np.float64), vectors.offsets[:-1]
    )
    sq_norm_sums = (1 + _MARGIN) * (sq_norms + np.square(centroid).sum())
    sq_distances = sq_norm_sums - 2 * _dot_products(vectors, centroid)
    dots_a = _dot_products(vectors, _dense_row(vectors, sq_distances.argmax(), width))
    dots_b = _dot_products(
        vectors, _dense_row(vectors, (sq_norms - 2 * dots_a).argmax(), width)
    )
    return (
        centroid,
        np.sqrt(sq_distances.max()),
        np.argsort(dots_a - dots_b, kind="stable"),
    )


class BallTree:
    """A balanced ball tree over one or more non-empty vectors of dimension ``width``.

    Node 1 is the root, and the children of node ``n`` are ``2 * n`` and ``2 * n + 1``.
    """

    def __init__(
        self,
        vectors: SparseRows,
        ids: np.ndarray,
        width: int,
        leaf_size: int = LEAF_SIZE,
    ):
        self._width = width
        self._leaves = 1 << ((len(ids) - 1) // max(leaf_size, 2)).bit_length()
        self._radii = np.zeros(2 * self._leaves)
        node_rows = {1: _order_by_dominant_column(vectors)}
        keys = [[0]]
        coordinates = [[0]]
        for node in range(1, 2 * self._leaves):
            centroid, self._radii[node], order = _compute_bounding_ball(
                take_rows(vectors, node_rows[node]), width
            )
            nonzero_columns = np.flatnonzero(centroid)
            keys.append(node * width + nonzero_columns)
            coordinates.append(centroid[nonzero_columns].astype(np.int64))
            if node < self._leaves:
                halves = np.array_split(node_rows.pop(node)[order], 2)
                node_rows[2 * node], node_rows[2 * node + 1] = halves
        self._centroid_keys = np.concatenate(keys)
        self._coordinates = np.concatenate(coordinates)
        self._invert_leaves(vectors, ids, node_rows)

    def _invert_leaves(
        self, vectors: SparseRows, ids: np.ndarray, node_rows: dict
    ) -> None:
        """Build an inverted index from (leaf, column) to postings of (vector slot, value)."""
        leaf, slot = np.zeros((2, len(ids)), np.int64)
        for node, rows in node_rows.items():
            leaf[rows], slot[rows] = node, np.arange(len(rows))
        self._ids = np.zeros((self._leaves, slot.max() + 1), np.int64)
        self._ids[leaf - self._leaves, slot] = ids
        keys = np.repeat(leaf * self._width, vectors.sizes) + vectors.columns
        order = np.argsort(keys)
        starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        self._posting_keys = keys[order[starts]]
        posting_slots = np.repeat(slot.astype(np.int32), vectors.sizes)[order]
        self._postings = SparseRows(
            np.append(starts, len(keys)), posting_slots, vectors.values[order]
        )

    def bounds(self, queries: SparseRows, nodes: np.ndarray) -> np.ndarray:
        """Return an integer upper bound on each query's score within its corresponding node."""
        lookup_keys = np.repeat(nodes * self._width, queries.sizes) + queries.columns
        positions, found = _search_sorted(self._centroid_keys, lookup_keys)
        centroid_scores = np.add.reduceat(
            self._coordinates[positions] * found, queries.offsets[:-1]
        )
        radius_term = np.ceil(
            (1 + _MARGIN) * np.sqrt(queries.sizes) * self._radii[nodes]
        )
        return centroid_scores + radius_term.astype(np.int64)

    def _leaf_scores(self, queries: SparseRows, leaves: np.ndarray) -> np.ndarray:
        query_rows = queries.rows
        num_slots = self._ids.shape[1]
        positions, found = _search_sorted(
            self._posting_keys, leaves[query_rows] * self._width + queries.columns
        )
        postings = take_rows(self._postings, positions[found])
        scores = np.zeros(len(leaves) * num_slots, np.int64)
        indices = (
            np.repeat(query_rows[found] * num_slots, postings.sizes) + postings.columns
        )
        np.add.at(scores, indices, postings.values)
        return scores.reshape(len(leaves), num_slots)

    def search(self, queries: SparseRows, top_k: TopLists) -> int:
        """Update ``top_k`` in place for non-empty queries and return the number of leaves scored.

        Each query runs a best-first search that stops when the highest remaining bound is below its
        k-th best score. Queries advance in lockstep, so each step is a few vectorised calls.
        """
        active = np.arange(len(queries.sizes))
        num_scored = 0
        frontier = np.full((len(active), 2 * self._leaves), _CLOSED)
        frontier[:, 1] = self.bounds(queries, np.ones_like(active))
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            can_improve = frontier[active, nodes] >= np.maximum(
                top_k.scores[active, -1], 1
            )
            active = active[can_improve]
            nodes = nodes[can_improve]
            frontier[active, nodes] = _CLOSED
            is_leaf = nodes >= self._leaves
            if not is_leaf.all():
                child_queries = np.repeat(active[~is_leaf], 2)
                children = (2 * nodes[~is_leaf, None] + [0, 1]).ravel()
                frontier[child_queries, children] = self.bounds(
                    take_rows(queries, child_queries), children
                )
            if is_leaf.any():
                leaf_queries = active[is_leaf]
                leaves = nodes[is_leaf]
                scores = self._leaf_scores(take_rows(queries, leaf_queries), leaves)
                top_k.offer(leaf_queries, scores, self._ids[leaves - self._leaves])
                num_scored += len(leaves)
        return num_scored
