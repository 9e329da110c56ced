"""Principal components of high-dimensional embeddings, without forming the covariance matrix.

Uses randomised subspace iteration (Halko, Martinsson and Tropp 2011). The first pass sketches the
rows into slightly more directions than requested. Each later pass multiplies those directions by
the covariance, computed as a sum over rows, until their variances converge. Tasks therefore hold
and emit a matrix of dimensions by directions, never one of dimensions by dimensions.

Previously processed rows need not be reread. They are approximated by their principal components
and mean, as in incremental principal component analysis (Ross, Lim, Lin and Yang 2008).
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from themeloom.functions.arrays import Batches, to_matrix, to_numpy
from themeloom.functions.sparse import sum_by_label
from themeloom.operators.sharing import sum_over_tasks
from themeloom.runtime import session_settings

TOLERANCE = 0.004
MAX_VALUES_PER_SLICE = 4_000_000

_OVERSAMPLING_RATIO = 0.25
_OVERSAMPLING_DIRECTIONS = 10
# Variances below this fraction of the largest are rounding errors in directions beyond the rank.
_NOISE_FLOOR = 1e-13
# Without this, shuffle files from every pass remain until the driver's next garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Subspace(NamedTuple):
    """Orthonormal ``directions`` as rows, with per-direction and total sums of squares."""

    rows: int
    mean: np.ndarray
    directions: np.ndarray
    squares: np.ndarray
    total_squares: float

    @classmethod
    def empty(cls, dim: int) -> "Subspace":
        """Return an empty subspace for embeddings of dimension ``dim``."""
        return cls(0, np.zeros(dim), np.zeros((0, dim)), np.zeros(0), 0.0)

    def stand_ins(self, centre: np.ndarray) -> np.ndarray:
        """Return surrogate rows that approximate the data's scatter matrix about ``centre``."""
        scaled_directions = np.sqrt(self.squares)[:, None] * self.directions
        return np.vstack([scaled_directions, np.sqrt(self.rows) * (self.mean - centre)])


def iter_row_slices(batch: pa.RecordBatch, dim: int) -> Iterator[pa.RecordBatch]:
    """Split a batch of ``dim``-dimensional embeddings into slices to bound memory use."""
    step = max(1, MAX_VALUES_PER_SLICE // dim)
    return (batch.slice(offset, step) for offset in range(0, len(batch), step))


def _sum_over_rows(
    df: DataFrame,
    accumulate_fn: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, int],
) -> np.ndarray:
    def sum_partition(batches: Batches) -> np.ndarray:
        total = np.zeros(shape)
        for row_slice in (
            row_slice
            for batch in batches
            for row_slice in iter_row_slices(batch, shape[1])
        ):
            accumulate_fn(total, row_slice)
        return total

    # Each task emits a full matrix. Coalesce so shuffle size scales with cores, not input size.
    coalesced_df = df.coalesce(2 * df.sparkSession.sparkContext.defaultParallelism)
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return sum_over_tasks(coalesced_df, sum_partition, shape)


def _compute_sketch(
    df: DataFrame, previous: Subspace, basis_size: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the updated row count and mean, and a count sketch of the centred input rows."""
    dim = len(previous.mean)

    def accumulate(total: np.ndarray, batch: pa.RecordBatch) -> None:
        embeddings = to_matrix(batch["embedding"], dim)
        hashes = to_numpy(batch["draw"])
        sign_sums, sums = sum_by_label(
            (hashes >> 1) % basis_size, embeddings, (hashes & 1) * 2.0 - 1, basis_size
        )
        weights = to_numpy(batch["weight"])
        total[:basis_size, :dim] += sums
        total[:basis_size, dim] += sign_sums
        total[basis_size] += np.append(
            (embeddings * weights[:, None]).sum(axis=0), weights.sum()
        )

    hashed_df = df.withColumn("draw", xxhash64("embedding"))
    total = _sum_over_rows(hashed_df, accumulate, (basis_size + 1, dim + 1))
    num_rows = previous.rows + int(total[basis_size, dim])
    mean = (previous.rows * previous.mean + total[basis_size, :dim]) / max(num_rows, 1)
    return num_rows, mean, total[:basis_size, :dim] - total[:basis_size, dim:] * mean


def _multiply_by_scatter_matrix(
    df: DataFrame, mean: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the basis times the scatter matrix, and the centred rows' sum of squares."""
    broadcast_basis, (basis_size, dim) = (
        df.sparkSession.sparkContext.broadcast(basis),
        basis.shape,
    )

    def accumulate(total: np.ndarray, batch: pa.RecordBatch) -> None:
        centred = to_matrix(batch["embedding"], dim) - mean
        weights = to_numpy(batch["weight"])
        total[:basis_size] += (broadcast_basis.value @ centred.T * weights) @ centred
        total[basis_size, 0] += weights @ np.vecdot(centred, centred)

    total = _sum_over_rows(df, accumulate, (basis_size + 1, dim))
    broadcast_basis.destroy()
    return total[:basis_size], total[basis_size, 0]


def fit_principal_subspace(
    df: DataFrame, dim: int, num_components: int, tolerance: float = TOLERANCE
) -> Subspace:
    """Fit the top ``num_components`` principal components of ``dim``-dimensional embeddings.

    Iterates until no cumulative explained variance grows by more than the relative ``tolerance``.
    The sums of squares are exact for the returned directions, and the projections onto them are
    uncorrelated. Directions beyond the covariance's rank get a sum of exactly 0.
    """
    return update_subspace(Subspace.empty(dim), df, num_components, tolerance=tolerance)


def update_subspace(
    previous: Subspace,
    df: DataFrame,
    num_components: int,
    sign_expr: str = "1",
    tolerance: float = TOLERANCE,
) -> Subspace:
    """Update a principal subspace by adding embeddings, or removing them where ``sign_expr`` is -1.

    The mean and total sum of squares stay exact. The per-direction sums omit earlier rows' variance
    outside the retained components, so retain more components than you will need.
    """
    basis_size = min(
        len(previous.mean),
        int(num_components * (1 + _OVERSAMPLING_RATIO)) + _OVERSAMPLING_DIRECTIONS,
    )
    df = df.selectExpr("embedding", f"double({sign_expr}) AS weight")
    num_rows, mean, sketch = _compute_sketch(df, previous, basis_size)
    surrogate_rows = previous.stand_ins(mean)
    explained = np.zeros(num_components)
    sketch[: len(surrogate_rows)] += surrogate_rows[:basis_size]
    while True:
        basis = np.linalg.qr(sketch.T).Q.T
        product, scatter_trace = _multiply_by_scatter_matrix(df, mean, basis)
        product += (basis @ surrogate_rows.T) @ surrogate_rows
        scatter_trace += np.vdot(surrogate_rows, surrogate_rows)
        eigenvalues, eigenvectors = np.linalg.eigh(product @ basis.T)
        eigenvalues = np.where(
            eigenvalues > _NOISE_FLOOR * eigenvalues[-1], eigenvalues, 0
        )
        prev_explained = explained
        explained = np.cumsum(eigenvalues[::-1][:num_components])
        is_fully_explained = (
            abs(eigenvalues.sum() - scatter_trace)
            <= basis_size * _NOISE_FLOOR * scatter_trace
        )
        if (
            is_fully_explained
            or not (explained > (1 + tolerance) * prev_explained).any()
        ):
            directions = eigenvectors.T[::-1][:num_components] @ basis
            total_squares = (
                scatter_trace + previous.total_squares - previous.squares.sum()
            )
            return Subspace(
                num_rows,
                mean,
                directions,
                eigenvalues[::-1][:num_components],
                total_squares,
            )
        # Unwanted eigenvalues lie between 0 and the basis's smallest; a midpoint shift damps them most.
        sketch = product - eigenvalues[0] / 2 * basis
