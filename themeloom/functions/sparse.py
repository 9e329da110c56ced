"""Sparse matrices for one Arrow batch, such as document-term counts, and sparse-dense products."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_BLOCK_CELLS = 500_000


class SparseRows(NamedTuple):
    """A CSR matrix: row ``r`` is ``offsets[r]:offsets[r + 1]`` of ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, num_rows: int
    ) -> "SparseRows":
        """Build a matrix from coordinate (COO) entries in any order."""
        # NumPy uses radix sort for small integer types, which is several times faster.
        order = np.argsort(rows.astype(np.min_scalar_type(num_rows)), kind="stable")
        offsets = np.searchsorted(rows[order], np.arange(num_rows + 1))
        return cls(offsets, columns[order], values[order])

    @property
    def sizes(self) -> np.ndarray:
        """The number of entries in each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each entry."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the given per-entry values by row."""
        return np.bincount(self.rows, values, len(self.sizes))

    def transposed(self, num_columns: int) -> "SparseRows":
        """Return the transpose of this matrix."""
        return self.of(self.columns, self.rows, self.values, num_columns)

    def blocks(
        self, vector_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (rows, columns, zero-padded values) for blocks of non-empty rows of similar length.

        Blocks are sized to fit the CPU cache after each entry expands to ``vector_size`` values.
        """
        sizes = self.sizes
        pending_rows = np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)]
        while len(pending_rows):
            max_size = sizes[pending_rows[0]]
            rows = pending_rows[: max(1, _BLOCK_CELLS // (max_size * vector_size))]
            rows = rows[2 * sizes[rows] + 16 >= max_size]
            pending_rows = pending_rows[len(rows) :]
            mask = np.arange(max_size) < sizes[rows, None]
            indices = self.offsets[rows, None] + np.arange(max_size) * mask
            yield rows, self.columns[indices], self.values[indices] * mask

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Compute the matrix product ``self @ matrix`` for a dense ``matrix``."""
        product = np.zeros((len(self.sizes), matrix.shape[1]))
        for rows, columns, values in self.blocks(matrix.shape[1]):
            product[rows] = (values[:, None, :] @ matrix[columns])[:, 0, :]
        return product


def sum_by_label(
    labels: np.ndarray, points: np.ndarray, weights: np.ndarray, num_labels: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total weight and weighted sum of points for each label below ``num_labels``."""
    membership = SparseRows.of(labels, np.arange(len(points)), weights, num_labels)
    return np.bincount(labels, weights, num_labels), membership.times(points)
