"""Training and updating topic models.

In each pass, a task allocates its documents' term occurrences to topics and emits only per-term
sums. Unlike MLlib's LDA, this can resume from a saved model, supports per-term priors, and does
not require the term weights to fit on one machine.
"""

from contextlib import closing
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, log, transform

from themeloom.functions.arrays import from_matrix, to_matrix, to_numpy
from themeloom.functions.dirichlet import (
    digamma,
    expected_log,
    fit_dirichlet,
    inverse_digamma,
)
from themeloom.functions.mixtures import reassign_topics, term_topic_counts
from themeloom.functions.sparse import SparseRows
from themeloom.functions.vectors import hashed_uniforms
from themeloom.operators.resident import StepResult, CachedBagBlocks, TermTable
from themeloom.operators.side_table import Rows, SideTable, BatchSums
from themeloom.operators.topic_model import (
    TERM_COLUMNS,
    TERM_SCHEMA,
    TopicModel,
    make_batch_fitter,
)
from themeloom.runtime import run_in_parallel

SEED = 10101010
PASSES = 10
SWEEPS = 100
ASSIGNMENT_ALPHA = 0.1
ASSIGNMENT_ETA = 0.01

# Task startup costs about as much as reassigning this many document-term pairs.
_CELLS_PER_TASK = 125_000


class _SufficientStats(NamedTuple):
    """Sufficient statistics from one pass over a corpus."""

    counted_terms: SideTable
    documents: int
    mean_log_mixture: np.ndarray | None


def initialize_terms(
    dictionary: DataFrame, num_topics: int, eta: float, seed: int, noise: float = 1.0
) -> DataFrame:
    """Initialize each term's topic weights by randomly perturbing its document frequency.

    ``noise`` is the standard deviation as a fraction of the mean. Random values are derived from
    a hash of the token and seed, so they do not depend on ids or partitioning.
    """
    weights = transform(
        hashed_uniforms("token", num_topics, seed),
        lambda uniform: 1
        + (1 - noise - noise * log(uniform)) * col("doc_freq") / num_topics,
    )
    return dictionary.withColumns({"eta": lit(eta), "weights": weights}).select(
        *TERM_COLUMNS
    )


def _compute_sufficient_stats(
    bags: Rows, model: TopicModel, dtype: type[np.floating] = np.float64
) -> _SufficientStats:
    """Fit each document's topic mixture and compute the expected term-topic counts (E-step)."""
    fit_batch = make_batch_fitter(model, dtype)

    def compute_batch_stats(batch: pa.RecordBatch, table: pa.Table) -> BatchSums:
        fitted = fit_batch(batch, table)
        log_mixtures = expected_log(fitted.gamma)
        counts = term_topic_counts(fitted.bags, np.exp(log_mixtures), fitted.factors)
        nonempty_log_mixtures = log_mixtures[fitted.bags.sizes > 0]
        batch_totals = np.broadcast_arrays(
            nonempty_log_mixtures.sum(axis=0),
            len(nonempty_log_mixtures),
            batch.num_rows,
        )
        return BatchSums(fitted.positions, counts, np.array(batch_totals))

    term_counts, corpus_totals = model.terms.accumulate(
        bags, compute_batch_stats, model.num_topics, overall_rows=3
    )
    log_sums, num_nonempty, num_docs = corpus_totals
    mean_log_mixture = log_sums / num_nonempty if num_nonempty[0] else None
    return _SufficientStats(term_counts, int(num_docs[0]), mean_log_mixture)


def _update_weights(
    term_counts: SideTable, num_topics: int, step_size: float = 1.0, scale: float = 1.0
) -> SideTable:
    """Interpolate the weights towards the prior plus the scaled counts by ``step_size``."""

    def interpolate_weights(table: pa.Table) -> pa.Table:
        target = to_numpy(table["eta"])[:, None] + scale * to_matrix(
            table["sums"], num_topics
        )
        weights = (1 - step_size) * to_matrix(
            table["weights"], num_topics
        ) + step_size * target
        return table.select(TERM_COLUMNS[:-1]).append_column(
            "weights", [from_matrix(weights)]
        )

    return term_counts.transform(interpolate_weights, TERM_SCHEMA)


def _update_eta(model: TopicModel) -> TopicModel:
    """Run one fixed-point iteration (Minka 2000) towards the maximum-likelihood term prior."""
    num_topics = model.num_topics
    totals = model.totals
    eta_total = model.terms.total(
        lambda table: to_numpy(table["eta"]).sum(keepdims=True), (1,)
    )

    def refit_eta(table: pa.Table) -> pa.Table:
        expected_log_probs = digamma(to_matrix(table["weights"], num_topics)) - digamma(
            totals
        )
        eta = inverse_digamma(digamma(eta_total) + expected_log_probs.mean(axis=1))
        return table.set_column(TERM_COLUMNS.index("eta"), "eta", [eta])

    return replace(model, terms=model.terms.transform(refit_eta, TERM_SCHEMA))


def _refit_from_stats(model: TopicModel, stats: _SufficientStats) -> TopicModel:
    terms = _update_weights(stats.counted_terms, model.num_topics)
    return TopicModel(terms, model.alpha, stats.documents, model.updates_done + 1)


def refit_once(bags: Rows, model: TopicModel) -> TopicModel:
    """Run one pass of batch variational Bayes, re-estimating the weights from this corpus alone."""
    return _refit_from_stats(model, _compute_sufficient_stats(bags, model))


def update_model(
    bags: DataFrame, model: TopicModel, partial_model: TopicModel | None = None
) -> TopicModel:
    """Apply one online update (Hoffman, Blei and Bach 2010) from a new batch of documents.

    Batch counts are scaled to the total number of documents seen, and the step size decays with
    each update. An empty batch is a no-op. If the batch arrives in chunks, ``partial_model`` is the
    result of this same update for the earlier chunks, whose counts are recovered from its weights.
    """
    stats = _compute_sufficient_stats(bags, model)
    step_size = (1 + model.updates_done) ** -0.5
    if stats.documents == 0:
        return partial_model or model
    term_counts = stats.counted_terms
    num_docs = stats.documents
    if partial_model and (
        num_earlier_docs := partial_model.docs_seen - model.docs_seen
    ):
        scaled_counts_sql = (
            f"(blended[t] - {1 - step_size}D * weights[t]) / {step_size}D - eta"
        )
        sums_sql = f"transform(sums, (own, t) -> own + ({scaled_counts_sql}) * {num_earlier_docs / partial_model.docs_seen}D)"
        partial_weights_df = partial_model.terms.frame.selectExpr(
            "token_id", "weights AS blended"
        )
        merged_df = term_counts.frame.join(partial_weights_df, "token_id").withColumn(
            "sums", expr(sums_sql)
        )
        term_counts = SideTable.of(merged_df)
        num_docs = num_docs + num_earlier_docs
    docs_seen = model.docs_seen + num_docs
    terms = _update_weights(
        term_counts, model.num_topics, step_size, docs_seen / num_docs
    )
    return TopicModel(terms, model.alpha, docs_seen, model.updates_done + 1)


def train_variational(
    bags: DataFrame,
    dictionary: DataFrame,
    num_topics: int,
    passes: int = PASSES,
    seed: int = SEED,
) -> TopicModel:
    """Train with variational Bayes, also learning the document-topic and topic-term priors.

    Mixtures are fitted in single precision, which is faster and well within their tolerance.
    """
    terms = SideTable.of(initialize_terms(dictionary, num_topics, 1 / num_topics, seed))
    model = TopicModel(terms, np.full(num_topics, 1 / num_topics), 0, 0)
    with terms.prepared(bags) as corpus:
        for _ in range(passes):
            stats = _compute_sufficient_stats(corpus, model, np.float32)
            model = _refit_from_stats(model, stats)
            if stats.mean_log_mixture is not None:
                alpha = fit_dirichlet(stats.mean_log_mixture, model.alpha)
                model = _update_eta(replace(model, alpha=alpha))
    return model


def build_model_terms(
    dictionary: DataFrame, term_table: TermTable, eta: Column, weights: Column
) -> SideTable:
    """Build a model's terms, computing the prior and weights from the table's ``numbers``."""
    terms_df = dictionary.join(term_table.to_frame(), "token_id")
    return SideTable.of(
        terms_df.withColumns({"eta": eta, "weights": weights}).select(*TERM_COLUMNS)
    )


def _reassign_block(
    totals: np.ndarray, bags: SparseRows, weights: np.ndarray, kept: np.ndarray | None
) -> StepResult:
    prev_doc_counts = np.zeros((len(bags.sizes), len(totals))) if kept is None else kept
    doc_counts, term_counts = reassign_topics(
        bags, ASSIGNMENT_ALPHA + prev_doc_counts, weights / totals
    )
    return StepResult(term_counts, keeps=doc_counts)


def train_by_assignment(
    bags: DataFrame,
    dictionary: DataFrame,
    num_topics: int,
    sweeps: int = SWEEPS,
    seed: int = SEED,
) -> TopicModel:
    """Train by iteratively updating the soft topic assignment of every term occurrence.

    Like a Gibbs sampler's probabilities, assignments depend on the document-topic and term-topic
    counts, taken here from the previous sweep (Asuncion et al. 2009). A weight minus its term's
    prior is the number of occurrences assigned.

    Document-topic counts stay co-located with their bags, so a sweep transfers only term counts.
    """
    initial_terms_df = initialize_terms(dictionary, num_topics, ASSIGNMENT_ETA, seed)
    (num_cells,) = dictionary.selectExpr("coalesce(sum(doc_freq), 0)").first()
    term_table, corpus = run_in_parallel(
        bags.sparkSession,
        lambda: TermTable.of(
            initial_terms_df.withColumnRenamed("weights", "numbers"), num_topics, sweeps
        ),
        lambda: CachedBagBlocks(
            bags.coalesce(num_cells // _CELLS_PER_TASK + 1), keeping=True
        ),
    )
    with closing(term_table), closing(corpus):
        for _ in range(sweeps if term_table.totals.any() else 0):
            sweep_fn = partial(_reassign_block, term_table.totals)
            term_table.learn(
                corpus,
                sweep_fn,
                lambda _, sums: ASSIGNMENT_ETA + sums,
                unused=ASSIGNMENT_ETA,
            )
        terms = build_model_terms(
            dictionary, term_table, lit(ASSIGNMENT_ETA), col("numbers")
        )
    return TopicModel(
        terms, np.full(num_topics, ASSIGNMENT_ALPHA), corpus.documents, sweeps
    )
