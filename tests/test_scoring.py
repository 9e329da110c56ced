"""Scoring documents with a saved model, and the reports on those scores."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from types import SimpleNamespace

import numpy as np
import pytest

from tests.plain_models import ReferenceModel
from tests.support import as_tuples, assert_rows_equal, report
from themeloom.plans import scoring
from themeloom.sources.store import Store


@pytest.fixture(scope="module")
def scored(data):
    model, documents = ReferenceModel(data), []
    for row in data.rows("phrased_docs"):
        known_terms, weights, topic = model.score(row["phrased_text"])
        documents.append(
            SimpleNamespace(**row, known=known_terms, weights=weights, topic=topic)
        )
    return documents


@pytest.fixture(scope="module")
def informative(scored):
    return [document for document in scored if document.known]


def with_shares(counts):
    totals = Counter(group_key for group_key, _ in counts.elements())
    return [(*pair, count, count / totals[pair[0]]) for pair, count in counts.items()]


def test_inference_scores_and_exports_every_document(spark, data, scored, output):
    inference_docs = [d for d in scored if d.data_split == "inference"]
    expected = [(d.doc_id, d.applicant_id, d.weights, d.topic) for d in inference_docs]
    assert_rows_equal(scoring.infer_topics(spark, data.path, output), expected)
    exported = report(output, "inference/topic_weights_lda20_phrased_docs")
    assert_rows_equal(
        [(int(r["doc_id"]), float(r["topic_19"])) for r in exported],
        [(d.doc_id, d.weights[19]) for d in inference_docs],
    )
    topic_counts = [
        tuple(map(int, row.values()))
        for row in report(output, "inference/reports/dominant_topics")
    ]
    assert topic_counts == [
        (t, sum(d.topic == t for d in inference_docs), len(inference_docs))
        for t in range(20)
    ]


def test_raw_essays_are_phrased_and_scored(spark, data, output):
    result_df = scoring.score_raw_responses(spark, data.path, output)
    model = ReferenceModel(data)
    phrased = as_tuples(Store(spark, output).load("inference/resp_motive/phrased"))
    assert phrased
    assert_rows_equal(
        result_df,
        [
            (doc_id, applicant_id, *model.score(text))
            for doc_id, applicant_id, _, text in phrased
        ],
    )


def test_missing_arguments_and_models_raise_errors(spark, data):
    for missing_arg in ("num_topics", "input_name"):
        with pytest.raises(ValueError, match=missing_arg):
            scoring.infer_topics(spark, data.path, **{missing_arg: None})
    with pytest.raises(LookupError, match="no model of 7 topics"):
        scoring.infer_topics(spark, data.path, num_topics=7)
    with pytest.raises(LookupError, match="lda10"):
        scoring.infer_topics(spark, data.path, num_topics=20, version="lda10")


def test_dominant_topic_counts(spark, data, scored):
    counts = Counter((d.data_split, d.topic) for d in scored)
    totals = Counter(d.data_split for d in scored)
    expected = [
        (split, t, counts[split, t], totals[split])
        for split in totals
        for t in range(20)
    ]
    assert_rows_equal(scoring.dominant_topic_counts(spark, data.path), expected)


def test_sparse_weights(spark, data, scored):
    expected = [
        (d.doc_id, topic, weight, weight / sum(w for w in d.weights if w >= 0.05))
        for d in scored
        for topic, weight in enumerate(d.weights)
        if weight >= 0.05
    ]
    assert_rows_equal(scoring.sparse_topic_weights(spark, data.path), expected)


def test_topic_trends_by_year(spark, data, informative):
    docs_per_year = Counter(d.app_year for d in informative)
    means = {
        y: np.mean([d.weights for d in informative if d.app_year == y], axis=0).tolist()
        for y in docs_per_year
    }
    expected = [
        (
            year,
            topic,
            docs_per_year[year],
            mean,
            mean / means[year - 1][topic] if year - 1 in docs_per_year else None,
        )
        for year in docs_per_year
        for topic, mean in enumerate(means[year])
    ]
    assert_rows_equal(scoring.topic_trends_by_year(spark, data.path), expected)


def test_representative_documents(spark, data, informative):
    expected = []
    for topic in range(20):
        ranked = sorted(
            (-round(d.weights[topic], 5), d.doc_id, d) for d in informative
        )[:10]
        expected += [
            (topic, rank, d.doc_id, d.applicant_id, d.weights[topic])
            for rank, (*_, d) in enumerate(ranked, 1)
        ]
    assert_rows_equal(scoring.representative_documents(spark, data.path), expected)


def test_cooccurrence(spark, data, informative):
    doc_topics = [
        [t for t, weight in enumerate(d.weights) if weight >= 0.1] for d in informative
    ]
    topic_counts = Counter(topic for topics in doc_topics for topic in topics)
    pair_counts = Counter(
        pair for topics in doc_topics for pair in combinations(topics, 2)
    )
    expected = [
        (a, b, n, n * len(doc_topics) / (topic_counts[a] * topic_counts[b]))
        for (a, b), n in pair_counts.items()
    ]
    assert_rows_equal(scoring.topic_cooccurrence(spark, data.path), expected)


def test_reapplicant_topic_transitions(spark, data, informative):
    histories = defaultdict(dict)
    for document in sorted(informative, key=lambda d: (d.app_year, d.doc_id)):
        histories[document.applicant_id].setdefault(document.app_year, document.topic)
    transitions = Counter(
        pair for history in histories.values() for pair in pairwise(history.values())
    )
    assert_rows_equal(
        scoring.reapplicant_topic_shift(spark, data.path), with_shares(transitions)
    )


def test_topics_against_reader_themes(spark, data, informative):
    pair_counts = Counter(
        (d.topic, d.reader_theme) for d in informative if d.reader_theme is not None
    )
    assert_rows_equal(
        scoring.topics_against_themes(spark, data.path), with_shares(pair_counts)
    )
