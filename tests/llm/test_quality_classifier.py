"""Test the quality classifier on held-out documents and edge cases."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import as_tuples, assert_rows_equal
from themeloom.llm import jobs
from themeloom.llm.quality_classifier import (
    TrainingConfig,
    classify_quality,
    drop_low_quality,
    fit_quality_model,
)
from themeloom.runtime import create_small_df

LABEL_SCHEMA = "doc_id bigint, quality int"
FAST_TRAINING_CONFIG = TrainingConfig(buckets=2**14, steps=1500)


def corrupt_text(text):
    """Simulate low-quality text by appending the same suffix to every word."""
    return " ".join(f"{word}zzq" for word in text.split())


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        (
            generate_text(doc_id, 80)
            if doc_id % 2
            else corrupt_text(generate_text(doc_id, 80))
        )
        for doc_id in range(60)
    ]
    return make_documents_df(spark, texts), create_small_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(60)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_quality_model(*labelled, FAST_TRAINING_CONFIG)


@pytest.fixture(scope="module")
def scored(spark, corpus):
    return jobs.score_quality(spark, corpus.path).toArrow()


def test_held_out_accuracy(corpus, scored):
    assert scored.column_names == ["doc_id", "held_out", "score", "predicted"]
    labels = {row["doc_id"]: row["quality"] for row in corpus.rows("labels")}
    correct_by_label = {0: [], 1: []}
    for doc_id, held_out, score, predicted in as_tuples(scored):
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
        if held_out and doc_id in labels:
            correct_by_label[labels[doc_id]].append(predicted == labels[doc_id])
    assert len(scored) == len(corpus.rows("documents"))
    assert np.mean(correct_by_label[1]) > 0.97 and np.mean(correct_by_label[0]) > 0.85


def test_held_out_labels_and_extra_columns_do_not_leak_into_scores(
    spark, corpus, scored, tmp_path
):
    flipped = expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels = jobs.read_table(spark, corpus.path, "labels").withColumn(
        "quality", flipped
    )
    documents = jobs.read_table(spark, corpus.path, "documents").select(
        "doc_id", "text"
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    documents.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(jobs.score_quality(spark, str(tmp_path)), scored)


def test_subwords_generalize_to_unseen_words_and_full_text_is_scored(spark, model):
    unseen = "orgitu velumi sipeno kadeba"
    texts = [
        unseen,
        corrupt_text(unseen),
        generate_text(99, 5000) + corrupt_text(generate_text(98, 300_000)),
    ]
    predictions = classify_quality(make_documents_df(spark, texts), model).select(
        "doc_id", "predicted"
    )
    assert_rows_equal(predictions, [(0, 1), (1, 0), (2, 0)])


def test_edge_case_rows_threshold_ties_and_empty_input(spark, model):
    documents = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS * 2), "score predicted"
    )
    scores = [
        row.score
        for row in classify_quality(documents, model).orderBy("doc_id").collect()
    ]
    assert (
        all(0 <= score <= 1 for score in scores) and scores[0] == scores[1] == scores[2]
    )
    assert scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
    filtered = drop_low_quality(documents, model, threshold=scores[0])
    assert filtered.columns == documents.columns
    assert filtered.count() == sum(score >= scores[0] for score in scores)
    assert (
        classify_quality(create_small_df(spark, [], DOCUMENT_SCHEMA), model).count()
        == 0
    )


def test_training_ignores_duplicate_and_invalid_labels(spark, labelled, model):
    documents, labels = labelled
    invalid_labels = create_small_df(
        spark, [(1, None), (2, 7), (None, 1), (1000, 0)], LABEL_SCHEMA
    )
    duplicated = with_conflicting_columns(
        documents.union(documents), "id label draw quality"
    )
    retrained = fit_quality_model(
        duplicated, labels.union(labels).union(invalid_labels), FAST_TRAINING_CONFIG
    )
    assert np.array_equal(retrained.vectors, model.vectors)


def test_training_without_labels_or_without_words(spark, labelled):
    documents, labels = labelled
    untrained = fit_quality_model(documents, labels.limit(0), FAST_TRAINING_CONFIG)
    assert_rows_equal(
        classify_quality(documents, untrained).select("score").distinct(), [(0.5,)]
    )
    assert np.isfinite(
        fit_quality_model(
            make_documents_df(spark, [None, ""]), labels, FAST_TRAINING_CONFIG
        ).bias
    ).all()


@pytest.mark.parametrize("bound", [{"max_documents": 1}, {"max_features": 1}])
def test_training_sample_is_bounded(labelled, model, bound):
    bounded_model = fit_quality_model(
        *labelled, TrainingConfig(buckets=2**14, steps=20, **bound)
    )
    assert (
        0
        < bounded_model.vectors.any(axis=1).sum()
        < model.vectors.any(axis=1).sum() / 5
    )


def test_trains_on_every_sampled_document_regardless_of_step_count(labelled, model):
    single_step_model = fit_quality_model(
        *labelled, TrainingConfig(buckets=2**14, steps=1)
    )
    assert np.array_equal(
        single_step_model.vectors.any(axis=1), model.vectors.any(axis=1)
    )
