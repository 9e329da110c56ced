"""Tests for topic model summaries, quality metrics and the underlying math."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests import plain_models
from tests.plain_models import ReferenceModel, get_phrased_texts
from tests.support import as_tuples, assert_rows_equal
from themeloom.functions import dirichlet
from themeloom.operators import coherence
from themeloom.plans import quality, quality_sql
from themeloom.runtime import create_small_df

_POSITIVE = st.floats(1e-3, 1e4)


@pytest.mark.parametrize(
    "job, statement",
    [
        (quality.describe_saved_topics, quality_sql.LIKELIEST_TERMS),
        (quality.coherence_umass, quality_sql.U_MASS_COHERENCE),
        (quality.coherence_cv, quality_sql.C_V_COHERENCE),
        (quality.align_model_versions, quality_sql.NEAREST_OLD_TOPICS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_sql(spark, data, job, statement):
    assert_rows_equal(job(spark, data.path), data.sql(statement))


def test_selects_model_by_version_and_topic_count(spark, data):
    topics_df = quality.describe_saved_topics(spark, data.path, 3, 20, "lda20_old")
    all_rows = as_tuples(data.sql(quality_sql.LIKELIEST_TERMS))
    assert_rows_equal(
        topics_df, [row for row in all_rows if row[0] == "lda20_old" and row[3] <= 3]
    )
    with pytest.raises(LookupError):
        quality.describe_saved_topics(
            spark, data.path, num_topics=30, version="lda20_old"
        )


@pytest.mark.parametrize("width", [1, 3, 64, 130])
def test_sliding_window_counts_match_brute_force(spark, monkeypatch, width):
    monkeypatch.setattr("themeloom.functions.windows.WORDS_AT_ONCE", 20)
    rng = np.random.default_rng(width)
    texts = [
        rng.choice(list("abcz"), n, p=[0.01, 0.02, 0.2, 0.77]).tolist()
        for n in (0, 1, 64, 65, 700, 2, 300)
    ]
    windows = [
        set(t[s : s + width]) for t in texts for s in range(max(1, len(t) - width + 1))
    ]
    terms = ["a", "b", "c", "absent"]
    expected = [
        (
            "m",
            0,
            i,
            j,
            *(
                sum(subset <= w for w in windows)
                for subset in ({a, b}, {a}, {b}, set())
            ),
        )
        for i, a in enumerate(terms)
        for j, b in enumerate(terms)
    ]
    documents_df = create_small_df(
        spark, [(" ".join(text),) for text in texts], "phrased_text string"
    )
    assert_rows_equal(
        coherence.count_together(documents_df.coalesce(2), [("m", 0, terms)], width),
        expected,
    )


def test_perplexity(spark, data):
    model = ReferenceModel(data)
    texts = get_phrased_texts(data, data_split="training")
    occurrences = sum(len(model.known(text)) for text in texts)
    bound = model.bound(texts)
    expected = [("lda20", occurrences, bound, 2 ** (-bound / occurrences))]
    assert_rows_equal(quality.model_perplexity(spark, data.path), expected)


def test_fitted_prior_matches_mean_log_topic_proportions(spark, data):
    model = ReferenceModel(data)
    gammas = [
        model.gamma(text)
        for text in get_phrased_texts(data, data_split="training")
        if model.known(text)
    ]
    _, saved_alpha, fitted_alpha = map(
        np.array, zip(*sorted(as_tuples(quality.fit_topic_prior(spark, data.path))))
    )
    expected_logs = [
        plain_models.digamma(g) - plain_models.digamma(g.sum())
        for g in (fitted_alpha, *gammas)
    ]
    assert expected_logs[0] == pytest.approx(
        np.mean(expected_logs[1:], axis=0), rel=1e-9
    )
    assert saved_alpha.tolist() == model.alpha.tolist()


@given(_POSITIVE)
def test_special_functions(x):
    value, step = np.array(x), x * 1e-5
    assert dirichlet.log_gamma(value) == pytest.approx(
        math.lgamma(x), rel=1e-12, abs=1e-11
    )
    first_derivative = (math.lgamma(x + step) - math.lgamma(x - step)) / (2 * step)
    assert dirichlet.digamma(value) == pytest.approx(
        first_derivative, rel=1e-7, abs=1e-7
    )
    assert dirichlet.digamma(value) == pytest.approx(
        plain_models.digamma(x), rel=1e-12, abs=1e-12
    )
    second_derivative = (
        dirichlet.digamma(value + step) - dirichlet.digamma(value - step)
    ) / (2 * step)
    assert dirichlet.trigamma(value) == pytest.approx(second_derivative, rel=1e-7)
    assert dirichlet.inverse_digamma(dirichlet.digamma(value)) == pytest.approx(
        x, rel=1e-10
    )


@given(
    st.lists(
        st.tuples(st.floats(1e-3, 100), st.floats(1e-3, 100)), min_size=2, max_size=30
    )
)
def test_fit_dirichlet_converges_from_any_initial_value(pairs):
    true_alpha, initial_alpha = map(np.array, zip(*pairs))
    fitted_alpha = dirichlet.fit_dirichlet(
        dirichlet.expected_log(true_alpha), initial_alpha
    )
    assert fitted_alpha == pytest.approx(true_alpha, rel=1e-6)


def test_saved_model_quality_reports_coherence_and_perplexity(spark, data):
    rows = {
        row.model_key: row
        for row in quality.saved_model_quality(spark, data.path).collect()
    }
    for metric, job in (
        ("c_v", quality.coherence_cv),
        ("u_mass", quality.coherence_umass),
    ):
        means = {key: mean for key, *_, mean in as_tuples(job(spark, data.path))}
        assert {key: row[metric] for key, row in rows.items()} == pytest.approx(means)
    texts = get_phrased_texts(data, data_split="training")
    assert rows["lda10"].perp == pytest.approx(
        ReferenceModel(data, "lda10").perplexity(texts)
    )
