"""Training term embeddings on the corpus.

MLlib's Word2Vec keeps all vectors on one machine and loses accuracy as partitions are added. This
method produces the same vectors regardless of partitioning and scales to any dictionary size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, transform

from themeloom.functions.arrays import from_matrix, to_matrix, to_numpy
from themeloom.functions.vectors import hashed_uniforms
from themeloom.operators.dictionary import read_bags
from themeloom.operators.side_table import Rows, SideTable, BatchSums

VECTOR_SIZE = 48
PASSES = 4

_TERM_COLUMNS = ["token_id", "token", "doc_freq"]
_BASIS_SCHEMA = "token_id bigint, token string, doc_freq bigint, vec array<double>"


def _refine_basis(
    bags: Rows, basis: SideTable, num_docs: int, vector_size: int
) -> tuple[SideTable, np.ndarray]:
    """Run one step of subspace iteration and return the new basis and the singular values."""

    def multiply_batch(batch: pa.RecordBatch, table: pa.Table) -> BatchSums:
        counts, positions = read_bags(batch, table)
        idf = np.log1p(num_docs / to_numpy(table["doc_freq"])[positions])
        tfidf = np.log1p(counts.values) * idf[counts.columns]
        normalized = counts._replace(
            values=tfidf / np.sqrt(counts.row_sums(tfidf**2))[counts.rows]
        )
        doc_vectors = normalized.times(to_matrix(table["vec"], vector_size)[positions])
        return BatchSums(
            positions,
            normalized.transposed(len(positions)).times(doc_vectors),
            np.empty((0, vector_size)),
        )

    def compute_gram_matrix(table: pa.Table) -> np.ndarray:
        sums = to_matrix(table["sums"], vector_size)
        return sums.T @ sums

    term_sums, _ = basis.accumulate(bags, multiply_batch, vector_size)
    eigenvalues, eigenvectors = np.linalg.eigh(
        term_sums.total(compute_gram_matrix, (vector_size, vector_size))
    )
    eigenvalues = np.where(eigenvalues > 1e-12 * eigenvalues[-1], eigenvalues, 0)
    whitening = eigenvectors / np.sqrt(np.where(eigenvalues > 0, eigenvalues, np.inf))

    def orthonormalize(table: pa.Table) -> pa.Table:
        vectors = from_matrix(
            to_matrix(table["sums"], vector_size) @ whitening[:, ::-1]
        )
        return table.select(_TERM_COLUMNS).append_column("vec", [vectors])

    return term_sums.transform(orthonormalize, _BASIS_SCHEMA), eigenvalues[::-1] ** 0.25


def learn_vectors(
    bags: DataFrame,
    dictionary: DataFrame,
    num_docs: int,
    vector_size: int = VECTOR_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Learn a unit-length ``vec`` per dictionary term, so terms in similar documents lie close.

    This is latent semantic analysis: the leading singular vectors of the TF-IDF matrix, found by
    randomized subspace iteration (Halko, Martinsson and Tropp 2011). Each pass multiplies by the
    matrix and its transpose, which captures co-occurrence without materializing term pairs.
    """
    initial_vec = transform(
        hashed_uniforms("token", vector_size, seed), lambda uniform: uniform - 0.5
    )
    basis = SideTable.of(dictionary.select(*_TERM_COLUMNS, initial_vec.alias("vec")))
    with basis.prepared(bags) as corpus:
        for _ in range(PASSES):
            basis, singular_values = _refine_basis(corpus, basis, num_docs, vector_size)

    def scale_and_normalize(table: pa.Table) -> pa.Table:
        vectors = to_matrix(table["vec"], vector_size) * np.sqrt(singular_values)
        vectors[~vectors.any(axis=1), -1] = 1
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        return table.select(_TERM_COLUMNS).append_column("vec", [from_matrix(vectors)])

    vectors_df = basis.transform(scale_and_normalize, _BASIS_SCHEMA).frame
    return vectors_df.select("token", "doc_freq", col("vec").cast("array<float>"))
