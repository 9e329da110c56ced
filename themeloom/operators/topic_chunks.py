"""Online topic model training, with one update per chunk (mini-batch) of documents.

Uses the stochastic variational inference of Hoffman, Blei and Bach (2010). Documents are assigned
to chunks by hash, and each chunk is distributed across the cluster. A chunk's counts are scaled to
the corpus size and averaged into the model with a decreasing step size.

Each update decays the counts of all terms, but writes only the rows of its chunk's terms. Decay is
applied lazily: a row records the cumulative decay when written, and the rest is applied on read.
"""

import math
from collections.abc import Collection
from contextlib import ExitStack, closing
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, pmod, transform, xxhash64

from themeloom.functions.dirichlet import (
    digamma,
    expected_log,
    fit_dirichlet,
    inverse_digamma,
)
from themeloom.functions.mixtures import fit_mixtures, term_topic_counts
from themeloom.functions.sparse import SparseRows
from themeloom.operators.resident import StepResult, CachedBagBlocks, TermTable
from themeloom.operators.topic_model import TopicModel
from themeloom.operators.topic_training import (
    PASSES,
    SEED,
    build_model_terms,
    initialize_terms,
)
from themeloom.runtime import run_in_parallel, make_scratch_path

SMALLEST_CHUNK = 100
LARGEST_CHUNK = 20_000_000
CHUNKS_PER_PASS = 10
# Topics start nearly identical, as in the paper, so that initial noise does not dominate the data.
INITIAL_NOISE = 0.1
# Single precision fits mixtures faster, with an error below their convergence tolerance.
PRECISION = np.float32

_DOCUMENTS_PER_TASK = 200
# Term row layout: the prior, the cumulative log decay at the last write, and the topic counts.
_ETA, _FADED, _COUNTS = 0, 1, slice(2, None)


class _TrainingState(NamedTuple):
    """Model state excluding term rows; ``faded`` is the log decay, the sum of all ln(1 - step)."""

    alpha: np.ndarray
    topic_counts: np.ndarray
    eta_total: float
    faded: float = 0.0
    updates: int = 0

    @property
    def step(self) -> float:
        """The step size (learning rate) for the next update."""
        return (self.updates + 2) ** -0.5

    def counts(self, rows: np.ndarray) -> np.ndarray:
        return rows[:, _COUNTS] * np.exp(self.faded - rows[:, _FADED, None])

    def expected_logs(self, rows: np.ndarray, smoothing: float = 0.0) -> np.ndarray:
        weights = smoothing + rows[:, _ETA, None] + self.counts(rows)
        return digamma(weights) - digamma(self.eta_total + self.topic_counts)

    def fit(
        self, scale: float, bags: SparseRows, rows: np.ndarray, _: None
    ) -> StepResult:
        """Fit a block's topic mixtures and compute its expected term-topic counts.

        One occurrence in a chunk changes a count by ``step * scale``, so smaller counts are noise.
        Smoothing by that amount prevents early chunks from excluding a term from a topic.
        """
        log_probs = self.expected_logs(rows, smoothing=self.step * scale)
        factors = np.exp(log_probs - log_probs.max(axis=1, keepdims=True))
        log_mixtures = expected_log(fit_mixtures(bags, factors, self.alpha, PRECISION))
        counts = term_topic_counts(bags, np.exp(log_mixtures), factors)
        non_empty_logs = log_mixtures[bags.sizes > 0]
        overall = np.broadcast_arrays(
            counts.sum(axis=0), non_empty_logs.sum(axis=0), len(non_empty_logs)
        )
        return StepResult(counts, np.array(overall))

    def blend(self, scale: float, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return a chunk's updated term rows, applying one fixed-point step to their priors."""
        step = self.step
        updated_rows = np.empty_like(rows)
        eta = inverse_digamma(
            digamma(self.eta_total) + self.expected_logs(rows).mean(axis=1)
        )
        updated_rows[:, _ETA] = (1 - step) * rows[:, _ETA] + step * eta
        updated_rows[:, _FADED] = self.faded + math.log1p(-step)
        updated_rows[:, _COUNTS] = (1 - step) * self.counts(
            rows
        ) + step * scale * counts
        return updated_rows


def _train_on_chunk(
    table: TermTable, chunk: CachedBagBlocks, state: _TrainingState, corpus_size: int
) -> _TrainingState:
    """Run one training update. A chunk with no in-vocabulary terms is a no-op."""
    step = state.step
    scale = corpus_size / max(chunk.documents, 1)
    overall = table.learn(chunk, partial(state.fit, scale), partial(state.blend, scale))
    if not np.any(overall):
        return state
    counts, log_sums, num_non_empty = overall
    return _TrainingState(
        alpha=(1 - step) * state.alpha
        + step * fit_dirichlet(log_sums / num_non_empty, state.alpha),
        topic_counts=(1 - step) * state.topic_counts + step * scale * counts,
        eta_total=table.totals[_ETA],
        faded=state.faded + math.log1p(-step),
        updates=state.updates + 1,
    )


def split_into_chunks(
    bags: DataFrame, chunk_size: int | None, seed: int
) -> list[DataFrame]:
    """Hash-partition bags on all columns into chunks of roughly ``chunk_size`` documents.

    Each chunk is written to its own files. The default size gives ``CHUNKS_PER_PASS`` chunks, but
    is clamped to between ``SMALLEST_CHUNK`` and ``LARGEST_CHUNK`` documents.
    """
    spark = bags.sparkSession
    corpus_size = bags.count()
    default_size = min(
        max(SMALLEST_CHUNK, corpus_size / CHUNKS_PER_PASS), LARGEST_CHUNK
    )
    num_chunks = max(1, round(corpus_size / (chunk_size or default_size)))
    num_cores = spark.sparkContext.defaultParallelism
    tasks_per_chunk = min(
        num_cores, corpus_size // num_chunks // _DOCUMENTS_PER_TASK + 1
    )
    bucket = pmod(
        xxhash64(*bags.columns, lit(seed)), lit(num_chunks * tasks_per_chunk)
    ).cast("int")
    bucketed_df = bags.select(
        "token_ids",
        "counts",
        bucket.alias("draw"),
        (bucket % num_chunks).alias("chunk"),
    )
    path = make_scratch_path(spark, "chunks")
    bucketed_df.repartitionById(num_chunks * tasks_per_chunk, "draw").write.partitionBy(
        "chunk"
    ).parquet(path)
    chunks_df = spark.read.schema(bucketed_df.schema).parquet(path)
    return [
        chunks_df.filter(col("chunk") == chunk_id) for chunk_id in range(num_chunks)
    ]


def train_in_chunks(
    bags: DataFrame,
    dictionary: DataFrame,
    num_topics: int,
    snapshot_passes: Collection[int] = (PASSES,),
    chunk_size: int | None = None,
    seed: int = SEED,
) -> dict[int, TopicModel]:
    """Train and return a model for each of ``snapshot_passes``; every chunk updates both priors."""
    if min(snapshot_passes) < 1 or (chunk_size is not None and chunk_size < 1):
        raise ValueError("the passes and the size of a chunk must be positive numbers")
    initial_terms = initialize_terms(
        dictionary, num_topics, 1 / num_topics, seed, INITIAL_NOISE
    )
    rows = initial_terms.selectExpr(
        "token_id", "concat(array(eta, 0D), weights) AS numbers"
    )
    chunk_loaders = [
        partial(CachedBagBlocks, chunk)
        for chunk in split_into_chunks(bags, chunk_size, seed)
    ]
    num_updates = max(snapshot_passes) * len(chunk_loaders)
    with ExitStack() as stack:
        table = stack.enter_context(
            closing(TermTable.of(rows, num_topics + 2, num_updates))
        )
        cached_chunks = run_in_parallel(bags.sparkSession, *chunk_loaders)
        chunks = [stack.enter_context(closing(chunk)) for chunk in cached_chunks]
        corpus_size = sum(chunk.documents for chunk in chunks)
        models = {}
        alpha = np.full(num_topics, 1 / num_topics)
        state = _TrainingState(alpha, table.totals[_COUNTS], table.totals[_ETA])
        for pass_no in range(1, max(snapshot_passes) + 1):
            for chunk in chunks:
                state = _train_on_chunk(table, chunk, state, corpus_size)
            if pass_no in snapshot_passes:
                models[pass_no] = _build_model(table, dictionary, state, corpus_size)
    return models


def _build_model(
    table: TermTable, dictionary: DataFrame, state: _TrainingState, corpus_size: int
) -> TopicModel:
    term_row = col("numbers")
    num_topics = len(state.alpha)
    eta = term_row[_ETA]
    decay = exp(state.faded - term_row[_FADED])
    weights = transform(
        F.slice(term_row, -num_topics, num_topics), lambda count: eta + decay * count
    )
    terms = build_model_terms(dictionary, table, eta, weights)
    return TopicModel(terms, state.alpha, corpus_size, state.updates)
