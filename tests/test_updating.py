"""Tests for incrementally updating and refitting a saved topic model."""

from pyspark import Broadcast

from tests.plain_models import ReferenceModel, get_phrased_texts
from tests.support import (
    as_tuples,
    assert_rows_equal,
    mark_incomplete,
    read_phrased_texts,
    versions,
)
from themeloom.operators.topic_model import score_documents
from themeloom.operators.topic_training import update_model
from themeloom.plans import updating
from themeloom.sources.models import load_model
from themeloom.sources.tables import load_documents

MODELS = "models/resp_motive"


def test_update_adds_a_version_and_keeps_the_old_one(spark, data, output):
    ref = ReferenceModel(data)
    for models in (None, output):
        ref.update(get_phrased_texts(data, data_split="inference"))
        updated_df = updating.update_saved_model(spark, data.path, output, models)
        assert_rows_equal(updated_df, ref.weight_rows())
    latest_model = load_model(spark, output)
    assert (latest_model.docs_seen, latest_model.updates_done) == (
        ref.docs_seen,
        ref.updates_done,
    )

    previous_model = load_model(spark, output, version=versions(output)[0].name)
    assert previous_model.updates_done == ref.updates_done - 1
    mark_incomplete(output, f"{MODELS}/20_topics")
    assert load_model(spark, output).version == previous_model.version


def test_empty_batch_leaves_model_unchanged(spark, data, folder):
    folder.copy(data, "saved_models", "saved_terms")
    folder.write("phrased_docs", [])
    assert_rows_equal(
        updating.update_saved_model(spark, folder.path),
        ReferenceModel(data).weight_rows(),
    )


def test_update_from_raw_essays(spark, data, output):
    updated_df = updating.update_model_from_raw(spark, data.path, output)
    ref = ReferenceModel(data)
    ref.update(read_phrased_texts(output, "inference"))
    assert_rows_equal(updated_df, ref.weight_rows())


def test_refit_resumes_from_last_completed_pass(spark, data, output):
    ref = ReferenceModel(data)
    for _ in range(3):
        ref.refit(get_phrased_texts(data, data_split="training"))
    refitted_df = updating.refit_saved_model(spark, data.path, output, passes=3)
    assert_rows_equal(refitted_df, ref.weight_rows(), tolerance=1e-7)

    first_pass_versions = versions(output, f"{MODELS}/refit/pass_1")
    mark_incomplete(output, f"{MODELS}/20_topics")
    mark_incomplete(output, f"{MODELS}/refit/pass_2")
    resumed_df = updating.refit_saved_model(spark, data.path, output, passes=3)
    assert_rows_equal(resumed_df, ref.weight_rows(), tolerance=1e-7)
    assert versions(output, f"{MODELS}/refit/pass_1") == first_pass_versions


def test_original_model_still_scores_after_update(spark, data, monkeypatch):
    # Executors delete the file of an unpersisted broadcast, but a local session would keep it.
    monkeypatch.setattr(Broadcast, "unpersist", Broadcast.destroy)
    model = load_model(spark, data.path)
    docs_df = load_documents(spark, data.path, "inference")
    expected = as_tuples(score_documents(docs_df, model, "doc_id"))
    assert (
        update_model(model.encode(docs_df), model).updates_done
        == model.updates_done + 1
    )
    assert_rows_equal(score_documents(docs_df, model, "doc_id"), expected)
