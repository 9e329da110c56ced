"""The per-document E-step of latent Dirichlet allocation (LDA) for one Arrow batch.

The update follows Blei, Ng and Jordan (2003) in the form given by Hoffman, Blei and Bach (2010).
Each token is assigned to the topics in proportion to its document's topic mixture times its term's
factors. ``doc_terms`` is the document-term count matrix.
"""

import numpy as np

from themeloom.functions.dirichlet import digamma
from themeloom.functions.sparse import SparseRows

MAX_ITERATIONS = 100
TOLERANCE = 0.001


def _underflow_floor(dtype: type[np.floating]) -> float:
    """Return a negligible lower bound that can still be squared without underflow."""
    return float(np.finfo(dtype).tiny) ** 0.4


def _gather_term_factors(term_factors: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(term_factors[term_ids].transpose(0, 2, 1))


def _topic_counts(
    factors: np.ndarray, counts: np.ndarray, mixtures: np.ndarray
) -> np.ndarray:
    ratios = counts / (mixtures[:, None, :] @ factors)[:, 0, :]
    return mixtures * (factors @ ratios[:, :, None])[:, :, 0]


def _likelihoods(
    doc_terms: SparseRows, mixtures: np.ndarray, term_factors: np.ndarray
) -> np.ndarray:
    doc_indices = doc_terms.rows
    likelihoods = np.full(len(doc_terms.columns), _underflow_floor(np.float64) ** 2)
    for mixture, factors in zip(mixtures.T.copy(), term_factors.T.copy()):
        likelihoods += mixture[doc_indices] * factors[doc_terms.columns]
    return likelihoods


def fit_mixtures(
    doc_terms: SparseRows,
    term_factors: np.ndarray,
    alpha: np.ndarray,
    dtype: type[np.floating] = np.float64,
) -> np.ndarray:
    """Fit the Dirichlet parameters of each document's topic mixture; empty ones get ``alpha``.

    Each document is initialised to all ones and checked for convergence independently, so its
    result does not depend on the other documents in the batch.
    """
    fitted = np.tile(alpha, (len(doc_terms.sizes), 1))
    floor = _underflow_floor(dtype)
    term_factors = np.maximum(term_factors, floor).astype(dtype)
    alpha = alpha.astype(dtype)
    for doc_indices, term_ids, counts in doc_terms.blocks(len(alpha)):
        factors, counts = _gather_term_factors(term_factors, term_ids), counts.astype(
            dtype
        )
        gamma = np.ones((len(doc_indices), len(alpha)), dtype)
        active = np.ones(len(doc_indices), dtype=bool)
        for iteration in range(1, MAX_ITERATIONS + 1):
            mixtures = np.exp(np.maximum(digamma(gamma), dtype(np.log(floor))))
            prev_gamma, gamma = gamma, alpha + _topic_counts(factors, counts, mixtures)
            converged = np.abs(gamma - prev_gamma).mean(axis=1) < TOLERANCE
            finished = active & (converged | (iteration == MAX_ITERATIONS))
            fitted[doc_indices[finished]] = gamma[finished]
            active &= ~finished
            num_active = np.count_nonzero(active)
            if num_active == 0:
                break
            # Copying a block costs as much as an iteration, so compact it only occasionally.
            if num_active < 0.7 * len(active):
                doc_indices, factors, counts, gamma, active = (
                    array[active]
                    for array in (doc_indices, factors, counts, gamma, active)
                )
    return fitted


def term_topic_counts(
    doc_terms: SparseRows, mixtures: np.ndarray, term_factors: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each term in each topic."""
    ratios = doc_terms._replace(
        values=doc_terms.values / _likelihoods(doc_terms, mixtures, term_factors)
    )
    return term_factors * ratios.transposed(len(term_factors)).times(mixtures)


def log_likelihood(
    doc_terms: SparseRows, mixtures: np.ndarray, term_factors: np.ndarray
) -> float:
    """Sum ln(dot(mixture, term factors)) over all tokens."""
    return float(
        doc_terms.values @ np.log(_likelihoods(doc_terms, mixtures, term_factors))
    )


def reassign_topics(
    doc_terms: SparseRows, mixtures: np.ndarray, term_factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one soft assignment step and return the document-topic and term-topic counts."""
    ratios = doc_terms._replace(
        values=doc_terms.values / _likelihoods(doc_terms, mixtures, term_factors)
    )
    term_counts = term_factors * ratios.transposed(len(term_factors)).times(mixtures)
    return mixtures * ratios.times(term_factors), term_counts
