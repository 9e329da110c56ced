"""Training on cached document blocks: assignment sweeps and chunked online training."""

import pickle
from collections import Counter
from contextlib import closing

import numpy as np
import pytest
from pyspark import RDD

from tests.plain_models import (
    reference_dictionary,
    digamma,
    relative_perplexity,
    get_phrased_texts,
)
from tests.support import as_tuples, assert_rows_equal, get_test_tables, report
from themeloom.functions.dirichlet import fit_dirichlet, inverse_digamma
from themeloom.operators import resident, topic_chunks
from themeloom.operators.resident import StepResult, CachedBagBlocks, TermTable
from themeloom.operators.sharing import BROADCAST_SETTING
from themeloom.operators.topic_chunks import split_into_chunks, train_in_chunks
from themeloom.operators.topic_model import predictive_perplexity
from themeloom.operators.topic_training import (
    initialize_terms,
    train_by_assignment,
    train_variational,
)
from themeloom.plans import scoring, training
from themeloom.plans.dictionary import Corpus
from themeloom.runtime import session_settings, create_small_df
from themeloom.sources.models import load_model
from themeloom.sources.store import Store
from themeloom.sources.tables import load_documents

BOW_SCHEMA = "doc_id bigint, token_ids array<bigint>, counts array<int>"


def make_random_bow_df(spark):
    """Return a random bag-of-words DataFrame and its dictionary.

    Documents are sparse so that most chunks lack most terms. Some documents are empty.
    """
    rng, rows = np.random.default_rng(3), []
    for doc_id in range(24):
        token_ids = sorted(rng.choice(30, doc_id % 5, replace=False).tolist())
        rows.append((doc_id, token_ids, rng.integers(1, 9, len(token_ids)).tolist()))
    dictionary_df = spark.range(30).selectExpr(
        "id AS token_id", "string(id) AS token", "5L doc_freq"
    )
    return create_small_df(spark, rows, BOW_SCHEMA), dictionary_df


@pytest.mark.parametrize("limit", [10**6, 30, 8], ids=["direct", "tree", "sharded"])
def test_state_survives_checkpoints_and_cache_eviction(spark, monkeypatch, limit):
    def count_steps(block, term_rows, state):
        steps = 1 + (state or 0)
        return StepResult(
            steps * np.bincount(block.columns)[:, None] * term_rows,
            len(block.sizes),
            steps,
        )

    monkeypatch.setattr(resident, "STEPS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(resident, "SUMS_PER_TASK", 2)
    bow_df = spark.range(0, 3, 1, 4).selectExpr(
        "array(id % 2) AS token_ids", "array(1) AS counts"
    )
    terms_df = spark.range(3).selectExpr("id AS token_id", "array(1D) AS numbers")
    settings = {BROADCAST_SETTING: limit, "spark.sql.shuffle.partitions": 2}
    with session_settings(spark, settings), closing(
        CachedBagBlocks(bow_df, keeping=True)
    ) as corpus:
        table = TermTable.of(terms_df, 1)
        for step in range(4):
            assert table.learn(corpus, count_steps, lambda _, sums: sums) == 3
            for cached_rdd in (
                spark.sparkContext._jsc.getPersistentRDDs().values()
                if step == 2
                else ()
            ):
                cached_rdd.unpersist(True)
        assert_rows_equal(
            table.to_frame(), [(0, [24.0 * 2**4]), (1, [24.0]), (2, [1.0])]
        )


def test_step_avoids_shuffle_and_returns_no_document_state(spark):
    def step(block, term_rows, state):
        return StepResult(term_rows, keeps=np.zeros((len(block.sizes), 20)))

    bow_df = spark.range(0, 5000, 1, 2).selectExpr(
        "array(id % 3) AS token_ids", "array(1) AS counts"
    )
    with closing(CachedBagBlocks(bow_df, keeping=True)) as corpus:
        for _ in range(3):
            sums_rdd = corpus.take_step(step, lambda ids, _: np.ones((len(ids), 1)))
            assert [total[1].shape for total in sums_rdd.values().collect()] == [
                (3, 1)
            ] * 2
        assert b"Shuffled" not in sums_rdd.toDebugString()


@pytest.mark.parametrize("limit", [10**6, 512], ids=["broadcast", "sharded"])
def test_lazy_decay_matches_updating_all_terms_after_every_chunk(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(topic_chunks, "PRECISION", np.float64)
    bow_df, dictionary_df = make_random_bow_df(spark)
    initial_terms = sorted(
        initialize_terms(dictionary_df, 3, 1 / 3, 7, noise=0.1).collect()
    )
    counts = np.array([row.weights for row in initial_terms])
    eta, alpha = np.full(30, 1 / 3), np.full(3, 1 / 3)
    chunks = [chunk.collect() for chunk in split_into_chunks(bow_df, 8, 7)]
    for update, chunk in enumerate(2 * chunks):
        weights = eta[:, None] + counts
        chunk_counts = np.zeros((30, 3))
        elog_thetas = []
        elog_beta = digamma(weights) - digamma(weights.sum(axis=0))
        step_size = (update + 2) ** -0.5
        smoothed = digamma(weights + step_size * 24 / len(chunk)) - digamma(
            weights.sum(axis=0)
        )
        for token_ids in (
            np.repeat(row.token_ids, row.counts) for row in chunk if row.counts
        ):
            gamma, converged = np.ones(3), False
            for iteration in range(101):
                phi = np.exp(smoothed[token_ids] + digamma(gamma))
                phi /= phi.sum(axis=1, keepdims=True)
                if converged or iteration == 100:
                    break
                prev_gamma, gamma = gamma, alpha + phi.sum(axis=0)
                converged = np.abs(gamma - prev_gamma).mean() < 0.001
            np.add.at(chunk_counts, token_ids, phi)
            elog_thetas.append(digamma(gamma) - digamma(gamma.sum()))
        counts = (1 - step_size) * counts + step_size * chunk_counts * 24 / len(chunk)
        eta_estimate = inverse_digamma(digamma(eta.sum()) + elog_beta.mean(axis=1))
        eta = np.where(
            chunk_counts.any(axis=1),
            (1 - step_size) * eta + step_size * eta_estimate,
            eta,
        )
        alpha = (1 - step_size) * alpha + step_size * fit_dirichlet(
            np.mean(elog_thetas, axis=0), alpha
        )
    with session_settings(
        spark, {BROADCAST_SETTING: limit, "spark.sql.shuffle.partitions": 2}
    ):
        model = train_in_chunks(bow_df, dictionary_df, 3, [2], chunk_size=8, seed=7)[2]
    expected = zip(range(30), eta.tolist(), (eta[:, None] + counts).tolist())
    assert_rows_equal(
        model.terms.frame.select("token_id", "eta", "weights"), expected, 1e-5
    )
    assert model.alpha == pytest.approx(alpha, rel=1e-5)
    assert (
        (model.updates_done, model.docs_seen) == (6, sum(map(len, chunks))) == (6, 24)
    )


def test_single_chunked_pass_produces_usable_model(spark, data, output):
    rows = training.train_lda_in_chunks(spark, data.path, output, passes=2).collect()
    texts, heldout_texts = (
        get_phrased_texts(data, data_split=split) for split in ("training", "inference")
    )
    assert Counter(row[1:3] for row in rows) == dict.fromkeys(
        reference_dictionary(texts).items(), 20
    )
    for column in ("probability", "first_pass_probability"):
        term_probs = [(row.topic, row.token, row[column]) for row in rows]
        assert np.bincount(
            [r[0] for r in term_probs], [r[2] for r in term_probs]
        ) == pytest.approx(1)
        assert min(prob for *_, prob in term_probs) > 0
        assert relative_perplexity(term_probs, heldout_texts) < 0.5
    alphas = {row.alpha for row in rows}
    etas = {row.eta for row in rows}
    assert len(alphas) == 20 < len(etas) and min(alphas | etas) > 0
    assert set(load_model(spark, output).alpha) == alphas
    assert len(as_tuples(scoring.infer_topics(spark, data.path, models=output))) == len(
        heldout_texts
    )
    report_rows = report(output, "models/resp_motive/reports/top_terms")
    assert [len(row["top_terms"].split()) for row in report_rows] == [50] * 20


def test_chunked_training_reaches_batch_perplexity_in_fewer_passes(spark, output):
    data = get_test_tables("sf0.1")
    corpus = Corpus.build(
        Store(spark, output), load_documents(spark, data.path, "training")
    )
    batch_model = train_variational(
        corpus.bags, corpus.dictionary.read(), 20, passes=10
    )
    chunked_model = train_in_chunks(
        corpus.documents.read(), corpus.dictionary.read(), 20, [4]
    )[4]
    heldout_df = batch_model.encode(load_documents(spark, data.path, "inference"))
    assert predictive_perplexity(heldout_df, chunked_model) <= predictive_perplexity(
        heldout_df, batch_model
    )


def assert_collects_within_limit(spark, monkeypatch, train):
    """Assert that the total bytes collected to the driver stay below the broadcast limit.

    The limit fits two copies of the term table, but not one for each of the four steps.
    """
    token_ids_expr = "sequence(0L, 299L) AS token_ids"
    counts_expr = (
        "transform(sequence(0, 299), term -> int(1 + term * id % 7)) AS counts"
    )
    bow_df = spark.range(0, 12, 1, 2).selectExpr("id", token_ids_expr, counts_expr)
    dictionary_df = spark.range(300).selectExpr(
        "id token_id", "string(id) token", "12L doc_freq"
    )
    expected = as_tuples(train(bow_df, dictionary_df).terms.frame)
    sizes = []
    original_collect = RDD.collect

    def collect_spy(rdd):
        values = original_collect(rdd)
        sizes.append(len(pickle.dumps(values)))
        return values

    monkeypatch.setattr(RDD, "collect", collect_spy)
    with session_settings(
        spark, {BROADCAST_SETTING: 120_000, "spark.sql.shuffle.partitions": 2}
    ):
        model = train(bow_df, dictionary_df)
    assert 0 < sum(sizes) < 120_000
    assert_rows_equal(model.terms.frame, expected, 1e-6)


def test_total_collected_across_sweeps_stays_below_broadcast_limit(spark, monkeypatch):
    def train(bow_df, dictionary_df):
        return train_by_assignment(bow_df, dictionary_df, 20, sweeps=4)

    assert_collects_within_limit(spark, monkeypatch, train)


def test_total_collected_across_chunks_stays_below_broadcast_limit(spark, monkeypatch):
    def train(bow_df, dictionary_df):
        return train_in_chunks(bow_df, dictionary_df, 20, [2], chunk_size=6)[2]

    monkeypatch.setattr(topic_chunks, "PRECISION", np.float64)
    assert_collects_within_limit(spark, monkeypatch, train)
