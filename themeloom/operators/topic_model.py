"""A latent Dirichlet allocation (LDA) model, with inference and evaluation on bags of words."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from themeloom.functions.arrays import (
    Batches,
    derive_schema,
    from_matrix,
    to_matrix,
    to_numpy,
    with_columns,
)
from themeloom.functions.dirichlet import (
    digamma,
    kl_divergence,
    kl_divergence_terms,
    expected_log,
    fit_dirichlet,
)
from themeloom.functions.mixtures import fit_mixtures, log_likelihood
from themeloom.functions.sparse import SparseRows
from themeloom.operators.dictionary import (
    corpus_frequencies,
    distinct_terms,
    encode_batches,
    read_bags,
    to_bags,
)
from themeloom.operators.side_table import SideTable

TERM_COLUMNS = ["token_id", "token", "doc_freq", "eta", "weights"]
TERM_SCHEMA = (
    "token_id bigint, token string, doc_freq bigint, eta double, weights array<double>"
)


@dataclass(frozen=True, eq=False)
class TopicModel:
    """An LDA model with its dictionary.

    Each row of ``terms`` holds a token, its prior ``eta`` and its ``weights``, one Dirichlet
    parameter per topic. ``alpha`` is the document-topic prior.
    """

    terms: SideTable
    alpha: np.ndarray
    docs_seen: int
    updates_done: int
    version: str = "unsaved"

    @property
    def num_topics(self) -> int:
        """The number of topics."""
        return len(self.alpha)

    @cached_property
    def totals(self) -> np.ndarray:
        """The sum of each topic's weights."""
        num_topics = self.num_topics

        def sum_weights(rows: pa.Table) -> np.ndarray:
            return to_matrix(rows["weights"], num_topics).sum(axis=0)

        return self.terms.total(sum_weights, (num_topics,))

    def keyed_terms(self, key: str | None = None) -> DataFrame:
        """Return the terms with a ``model_key`` column, which defaults to the model's version."""
        return self.terms.frame.withColumn("model_key", lit(key or self.version))

    def encode(self, documents: DataFrame, *keep_cols: str) -> DataFrame:
        """Encode ``phrased_text`` as bags of the model's terms, preserving ``keep_cols``."""
        return to_bags(documents.select(*keep_cols, "phrased_text"), self.terms)


class FittedBatch(NamedTuple):
    """A batch of bags with fitted topic mixtures; term indices are local to the batch.

    Stores each term's row index in the model table, its weights, and the exponentials of its
    expected log probabilities, divided by exp(``log_scales``). ``gamma`` has one row per document.
    """

    bags: SparseRows
    positions: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    log_scales: np.ndarray
    gamma: np.ndarray

    @property
    def mixtures(self) -> np.ndarray:
        """Each document's topic weights, normalised to sum to 1."""
        return self.gamma / self.gamma.sum(axis=1, keepdims=True)


def make_batch_fitter(
    model: TopicModel, precision: type[np.floating] = np.float64
) -> Callable[[pa.RecordBatch, pa.Table], FittedBatch]:
    """Build an executor-side function that fits a batch's topic mixtures, given its term rows."""
    alpha, totals = model.alpha, model.totals

    def fit_batch(batch: pa.RecordBatch, table: pa.Table) -> FittedBatch:
        bags, positions = read_bags(batch, table)
        weights = to_matrix(table["weights"], len(alpha))[positions]
        log_probs = digamma(weights) - digamma(totals) if len(positions) else weights
        # Only the ratios between a term's factors matter, so rescale them to avoid underflow.
        log_scales = log_probs.max(axis=1)
        factors = np.exp(log_probs - log_scales[:, None])
        gamma = fit_mixtures(bags, factors, alpha, precision)
        return FittedBatch(bags, positions, weights, factors, log_scales, gamma)

    return fit_batch


def score_documents(
    documents: DataFrame, model: TopicModel, *keep_cols: str
) -> DataFrame:
    """Return ``keep_cols`` with ``known_terms``, ``topic_weights`` and ``dominant_topic``.

    Documents with no in-vocabulary terms get the prior. Ties resolve to the lowest topic index.
    """
    texts_df = documents.select(*keep_cols, "phrased_text")
    fit_batch = make_batch_fitter(model)

    def score_batches(batches: Batches, table: pa.Table) -> Batches:
        for bags in encode_batches(batches, table):
            fitted = fit_batch(bags, table)
            yield with_columns(
                bags.select(keep_cols),
                [],
                known_terms=fitted.bags.row_sums(fitted.bags.values).astype(np.int32),
                topic_weights=from_matrix(fitted.mixtures),
                dominant_topic=fitted.gamma.argmax(axis=1).astype(np.int32),
            )

    score_fields = "known_terms int, topic_weights array<double>, dominant_topic int"
    schema = derive_schema(texts_df, ["phrased_text"], score_fields)
    return model.terms.map(texts_df, score_batches, schema, "token", distinct_terms())


def _sum_over_corpus(
    bags: DataFrame,
    model: TopicModel,
    stats_fn: Callable[[FittedBatch], list[float]],
    num_stats: int,
) -> np.ndarray:
    fit_batch = make_batch_fitter(model)

    def compute_batch_stats(batches: Batches, table: pa.Table) -> Batches:
        for batch in batches:
            stats = np.array([stats_fn(fit_batch(batch, table))], dtype=np.float64)
            yield pa.record_batch({"figures": from_matrix(stats)})

    schema = "figures array<double>"
    stats_df = model.terms.map(
        bags, compute_batch_stats, schema, "token_id", col("token_ids")
    )
    sums_df = stats_df.selectExpr(
        *(f"coalesce(sum(figures[{index}]), 0D)" for index in range(num_stats))
    )
    return np.array(sums_df.first())


def variational_bound(bags: DataFrame, model: TopicModel) -> tuple[int, float]:
    """Return the bags' token count and the evidence lower bound (ELBO) in nats."""
    alpha, num_topics = model.alpha, model.num_topics

    def compute_document_stats(fitted: FittedBatch) -> list[float]:
        counts = fitted.bags
        log_lik = log_likelihood(
            counts, np.exp(expected_log(fitted.gamma)), fitted.factors
        )
        scale_correction = counts.values @ fitted.log_scales[counts.columns]
        return [
            counts.values.sum(),
            log_lik + scale_correction - kl_divergence(fitted.gamma, alpha).sum(),
        ]

    def compute_term_stats(rows: pa.Table) -> np.ndarray:
        eta = to_numpy(rows["eta"])
        kl_terms = kl_divergence_terms(
            to_matrix(rows["weights"], num_topics), eta[:, None]
        )
        return np.array([eta.sum(), kl_terms.sum()])

    num_tokens, bound = _sum_over_corpus(bags, model, compute_document_stats, 2)
    eta_total, kl_terms_total = model.terms.total(compute_term_stats, (2,))
    if eta_total > 0:
        bound -= kl_terms_total - kl_divergence_terms(model.totals, eta_total).sum()
    return int(num_tokens), float(bound)


def perplexity(num_tokens: int, bound: float) -> float | None:
    """Return ``2 ** (-bound / num_tokens)``, or None if there are no tokens. Lower is better."""
    return float(np.exp2(-bound / num_tokens)) if num_tokens else None


def predictive_perplexity(bags: DataFrame, model: TopicModel) -> float | None:
    """Return exp(-mean token log likelihood) under each document's inferred topic mixture."""
    totals = model.totals

    def compute_stats(fitted: FittedBatch) -> list[float]:
        log_lik = log_likelihood(fitted.bags, fitted.mixtures, fitted.weights / totals)
        return [fitted.bags.values.sum(), log_lik]

    num_tokens, log_lik = _sum_over_corpus(bags, model, compute_stats, 2)
    return float(np.exp(-log_lik / num_tokens)) if num_tokens else None


def frequency_perplexity(
    bags: DataFrame, training_bags: DataFrame
) -> tuple[int, float | None]:
    """Return the bags' token count and perplexity under a unigram model of ``training_bags``."""
    held_out_df = corpus_frequencies(bags).withColumnRenamed("frequency", "unseen")
    joined_df = corpus_frequencies(training_bags).join(held_out_df, "token_id", "left")
    mean_log = "sum(unseen * ln(frequency)) / sum(unseen)"
    return joined_df.selectExpr(
        "coalesce(sum(unseen), 0)", f"sum(frequency) / exp({mean_log})"
    ).first()


def fit_prior(bags: DataFrame, model: TopicModel) -> np.ndarray:
    """Fit the document-topic prior to the mixtures of documents with an in-vocabulary term."""

    def compute_stats(fitted: FittedBatch) -> list[float]:
        non_empty_gamma = fitted.gamma[fitted.bags.sizes > 0]
        return [len(non_empty_gamma), *expected_log(non_empty_gamma).sum(axis=0)]

    sums = _sum_over_corpus(bags, model, compute_stats, model.num_topics + 1)
    return fit_dirichlet(sums[1:] / sums[0], model.alpha) if sums[0] else model.alpha
