"""Training, updating and saving topic models."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.odd_rows import NEW_YEAR
from tests.plain_models import (
    ReferenceModel,
    reference_dictionary,
    relative_perplexity,
    get_phrased_texts,
)
from tests.plain_text import words
from tests.support import (
    as_tuples,
    assert_rows_equal,
    mark_incomplete,
    read_phrased_texts,
    report,
    read_report_column,
    versions,
)
from themeloom.operators import topic_training
from themeloom.operators.topic_training import train_by_assignment, train_variational
from themeloom.plans import quality_sql, scoring, training
from themeloom.plans.dictionary import Corpus
from themeloom.sources.models import load_model
from themeloom.sources.store import Store
from themeloom.sources.tables import load_documents

MODELS = "models/resp_motive"


def write_two_synthetic_themes(folder):
    rng, documents = np.random.default_rng(0), []
    for n in range(60):
        text = " ".join(f"{'ab'[n % 2]}{term}" for term in rng.integers(10, size=30))
        split = "training" if n < 40 else "inference"
        documents.append(
            dict(doc_id=n, applicant_id=n, data_split=split, phrased_text=text)
        )
    folder.write("phrased_docs", documents)


def write_saved_model(folder, model_key, year, weights):
    model = dict(
        model_key=model_key, num_topics=2, alpha=[0.1, 0.1], docs_seen=1, updates_done=1
    )
    folder.write("saved_models", [{**model, "saved_at": NEW_YEAR.replace(year=year)}])
    terms = [
        dict(
            model_key=model_key,
            token_id=n,
            token=token,
            doc_freq=5,
            eta=0.1,
            weights=weights[token],
        )
        for n, token in enumerate(weights)
    ]
    folder.write("saved_terms", terms)


def assert_good_topics(rows, texts):
    assert Counter(token for _, token, _ in rows) == dict.fromkeys(
        reference_dictionary(texts), 20
    )
    assert min(weight for *_, weight in rows) >= 0
    assert relative_perplexity(rows, texts) < 0.5


def test_variational_training(spark, data, output):
    rows = as_tuples(training.train_lda_variational(spark, data.path, output))
    assert_good_topics(
        [row[:3] for row in rows], get_phrased_texts(data, data_split="training")
    )
    topics, _, probabilities, alphas = map(np.array, zip(*rows))
    assert np.bincount(topics, probabilities) == pytest.approx(np.ones(20))
    saved_model = load_model(spark, output, 20)
    assert (
        (alphas == saved_model.alpha[topics]).all()
        and len(set(alphas)) == 20
        and alphas.min() > 0
    )
    top_terms = read_report_column(output, f"{MODELS}/reports/top_terms", "top_terms")
    assert [len(terms.split()) for terms in top_terms] == [50] * 20


def test_assignment_training_preserves_term_counts(spark, data):
    rows = as_tuples(training.train_lda_assignments(spark, data.path))
    texts = get_phrased_texts(data, data_split="training")
    assert_good_topics([row[:3] for row in rows], texts)
    term_counts = Counter(term for text in texts for term in words(text))
    assigned_counts = Counter()
    for _, token, assigned, frequency in rows:
        assigned_counts[token] += assigned
        assert frequency == term_counts[token]
    assert assigned_counts == pytest.approx(
        {token: term_counts[token] for token in assigned_counts}
    )


@pytest.mark.parametrize(
    "job", [training.train_lda_variational, training.train_lda_assignments]
)
def test_model_separates_synthetic_themes_in_heldout_documents(
    spark, folder, output, job
):
    write_two_synthetic_themes(folder)
    job(spark, folder.path, output, num_topics=2)
    scored = scoring.infer_topics(
        spark, folder.path, models=output, num_topics=2
    ).collect()
    assert len({(row.doc_id + row.dominant_topic) % 2 for row in scored}) == 1
    assert min(max(row.topic_weights) for row in scored) > 0.95


def test_sweep_metrics_can_be_recomputed_from_saved_models(spark, data, folder, output):
    rows = training.train_topic_sweep(
        spark, data.path, output, "trial_", 4, 6
    ).collect()
    texts = get_phrased_texts(data, data_split="training")
    folder.copy(data, "phrased_docs")
    for row in rows:
        model_key = str(row.num_topics)
        model = load_model(spark, f"{output}/models/trial_resp_motive", row.num_topics)
        folder.write("saved_terms", model.keyed_terms(model_key).toArrow().to_pylist())
        folder.write("saved_models", [dict(model_key=model_key, alpha=model.alpha)])
    c_v, u_mass = (
        {
            int(model_key): mean
            for model_key, *_, mean in as_tuples(folder.sql(statement))
        }
        for statement in (quality_sql.C_V_COHERENCE, quality_sql.U_MASS_COHERENCE)
    )
    assert sorted(row.num_topics for row in rows) == [4, 6]
    for row in rows:
        reference_model = ReferenceModel(folder, str(row.num_topics))
        assert row.perp == pytest.approx(reference_model.perplexity(texts))
        assert row.c_v == pytest.approx(c_v[row.num_topics])
        assert row.u_mass == pytest.approx(u_mass[row.num_topics])
        assert (row.documents, row.dictionary_size) == (
            len(texts),
            len(reference_dictionary(texts)),
        )
        ranked = [
            sorted(zip(-topic, reference_model.rows))[:20]
            for topic in reference_model.weights.T
        ]
        assert row.top_terms == [[token for _, token in topic] for topic in ranked]
    assert len(report(output, "models/trial_resp_motive/reports/quality")) == 2


def test_chunked_sweep_saves_same_model_as_standalone_job(
    spark, folder, tmp_path, output
):
    write_two_synthetic_themes(folder)
    settings = dict(min_topics=2, max_topics=3, step=1, method="chunks")
    rows = training.train_topic_sweep(spark, folder.path, output, **settings).collect()
    assert sorted(row[:3] for row in rows) == [(2, 40, 20), (3, 40, 20)]
    training.train_lda_in_chunks(
        spark, folder.path, str(tmp_path / "alone"), num_topics=2
    )
    sweep_model, standalone_model = (
        load_model(spark, str(path), 2) for path in (output, tmp_path / "alone")
    )
    assert_rows_equal(
        sweep_model.terms.frame, as_tuples(standalone_model.terms.frame), 1e-6
    )
    assert sweep_model.alpha == pytest.approx(standalone_model.alpha)


@pytest.mark.parametrize(
    "wrong",
    [
        {"prefix": None},
        {"max_topics": None},
        {"min_topics": 30},
        {"step": 0},
        {"method": "other"},
    ],
)
def test_sweep_rejects_invalid_settings(spark, data, wrong):
    with pytest.raises(ValueError):
        training.train_topic_sweep(spark, data.path, **wrong)


def test_resumed_sweep_trains_only_missing_models(spark, folder, output):
    write_two_synthetic_themes(folder)
    write_saved_model(folder, "a", 2019, {"older": [1.0, 1.0]})
    write_saved_model(folder, "b", 2020, {"y": [1.0, 2.0], "x": [1.0, 1.0]})
    write_saved_model(folder, "c", 2020, {"later_key": [1.0, 1.0]})

    def resume_sweep():
        return sorted(
            as_tuples(training.resume_topic_sweep(spark, folder.path, output, 1, 3, 1))
        )

    first_run = resume_sweep()
    assert first_run[1:3] == [(2, 0, True, ["x", "y"]), (2, 1, True, ["y", "x"])]
    assert {row[0] for row in first_run if not row[2]} == {1, 3}
    mark_incomplete(output, f"{MODELS}/3_topics")
    assert {row[0] for row in resume_sweep() if not row[2]} == {3}
    completed_versions = versions(output)
    assert (
        all(row[2] for row in resume_sweep()) and versions(output) == completed_versions
    )
    assert read_report_column(output, f"{MODELS}/reports/quality", "num_topics") == [
        "1",
        "2",
        "3",
    ]


def test_topic_count_is_selected_by_heldout_perplexity(spark, data, output):
    vocabulary = reference_dictionary(get_phrased_texts(data, data_split="training"))

    def get_known_tokens(split):
        texts = get_phrased_texts(data, data_split=split)
        return [term for text in texts for term in words(text) if term in vocabulary]

    counts = Counter(get_known_tokens("training"))
    heldout_tokens = get_known_tokens("inference")
    baseline = counts.total() / math.exp(
        np.mean([math.log(counts[term]) for term in heldout_tokens])
    )
    one_topic, ten_topics = sorted(
        training.choose_topic_count(spark, data.path, output, (1, 10)).collect()
    )
    assert one_topic.heldout_occurrences == len(heldout_tokens)
    assert one_topic.baseline_perplexity == pytest.approx(baseline)
    assert one_topic.heldout_perplexity == pytest.approx(baseline, rel=0.02)
    assert ten_topics.heldout_perplexity < 0.7 * baseline
    assert (one_topic.chosen, ten_topics.chosen) == (False, True)
    chosen_versions = read_report_column(
        output, f"{MODELS}/reports/chosen_model", "version"
    )
    assert chosen_versions == [load_model(spark, output, 10).version]


def test_training_from_raw_essays_is_restartable_and_supports_scoring(
    spark, data, output
):
    rows = as_tuples(training.raw_responses_to_topics(spark, data.path, output))
    texts = read_phrased_texts(output, "training")
    assert_good_topics([(topic, token, p) for topic, token, _, p in rows], texts)
    assert {token: doc_freq for _, token, doc_freq, _ in rows} == reference_dictionary(
        texts
    )
    completed_versions = versions(output)
    assert_rows_equal(training.raw_responses_to_topics(spark, data.path, output), rows)
    assert versions(output) == completed_versions

    scored = scoring.score_raw_responses(
        spark, data.path, output, models=output
    ).collect()
    assert np.mean([row.known_terms > 0 for row in scored]) > 0.9
    assert set(completed_versions) == set(versions(output)) - set(
        versions(output, "inference")
    )


@pytest.mark.parametrize("trainer", [train_variational, train_by_assignment])
def test_model_is_unchanged_without_broadcast(spark, folder, output, request, trainer):
    write_two_synthetic_themes(folder)
    corpus = Corpus.build(Store(spark, output), load_documents(spark, folder.path))

    def train():
        model = trainer(corpus.bags, corpus.dictionary.read(), 2, 2)
        return as_tuples(model.terms.frame)

    broadcast_result = train()
    request.getfixturevalue("little_broadcast")
    assert_rows_equal(train(), broadcast_result, tolerance=1e-4)


def test_assignment_training_matches_per_token_reference_after_100_sweeps(
    spark, folder, output
):
    write_two_synthetic_themes(folder)
    corpus = Corpus.build(Store(spark, output), load_documents(spark, folder.path))
    initial_terms_df = topic_training.initialize_terms(
        corpus.dictionary.read(), 3, 0.01, topic_training.SEED
    )
    term_weights = {
        row.token: np.array(row.weights) for row in initial_terms_df.collect()
    }
    documents = [words(text) for text in get_phrased_texts(folder)]
    doc_weights = np.full((len(documents), 3), 0.1)
    for _ in range(100):
        topic_totals = sum(term_weights.values())
        prev_term_weights = term_weights
        prev_doc_weights = doc_weights
        term_weights = {token: np.full(3, 0.01) for token in term_weights}
        doc_weights = np.full((len(documents), 3), 0.1)
        for doc_index, terms in enumerate(documents):
            for term in terms:
                topic_scores = (
                    prev_doc_weights[doc_index] * prev_term_weights[term] / topic_totals
                )
                term_weights[term] += topic_scores / topic_scores.sum()
                doc_weights[doc_index] += topic_scores / topic_scores.sum()
    model = train_by_assignment(corpus.bags, corpus.dictionary.read(), 3)
    expected = [(token, weights.tolist()) for token, weights in term_weights.items()]
    assert_rows_equal(
        model.terms.frame.select("token", "weights"), expected, tolerance=1e-7
    )
    assert (model.updates_done, model.docs_seen) == (100, len(documents))
