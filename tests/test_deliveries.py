"""Tests for incremental jobs when a year's input is split across several deliveries."""

import random

import numpy as np
import pytest

from tests.plain_models import ReferenceModel, get_phrased_texts
from tests.support import DataFolder, as_tuples, assert_rows_equal, versions
from themeloom.operators.topic_training import update_model
from themeloom.plans import (
    cleaning,
    cleaning_sql,
    dictionary,
    dictionary_sql,
    phrases,
    phrases_sql,
)
from themeloom.runtime import create_small_df
from themeloom.sources.inbox import list_batches, read_batches
from themeloom.sources.models import load_model
from themeloom.sources.store import Store
from themeloom.streaming import documents


def split_in_half(rows):
    shuffled = random.Random(0).sample(rows, len(rows))
    return shuffled[::2], shuffled[1::2]


def run_incrementally(spark, job, folder, output, table, *deliveries):
    """Run a job after each delivery, check that a rerun is idempotent, and return the rows."""
    for delivery in deliveries:
        folder.write(table, delivery)
        result = as_tuples(job(spark, folder.path, output))
    versions_before_rerun = versions(output)
    assert_rows_equal(job(spark, folder.path, output), result)
    assert versions(output) == versions_before_rerun
    return result


def test_batches_from_multiple_deliveries_are_read_in_one_scan(spark, tmp_path):
    store = Store(spark, str(tmp_path / "batch=7" / "an inbox"))
    deliveries = [[(2021, "a"), (-1, "b")], [], [(2021, "a"), (0, None)], [(2022, "c")]]
    dfs = (
        create_small_df(spark, delivery, "batch int, text string")
        for delivery in deliveries
    )
    batches = list_batches([store.save_in_batches("deliveries", df) for df in dfs])
    result_df = read_batches(batches[:-1])
    assert_rows_equal(result_df, deliveries[0] + deliveries[2])
    assert result_df._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1


def test_merges_late_responses_into_processed_years(spark, data, folder, output):
    deliveries = split_in_half(data.rows("responses"))
    changes = run_incrementally(
        spark, cleaning.merge_response_batches, folder, output, "responses", *deliveries
    )
    assert_rows_equal(changes, data.sql(cleaning_sql.CHANGES_BY_BATCH))
    merged_df = cleaning.MergedResponses(Store(spark, output)).read()
    assert_rows_equal(merged_df, data.sql(cleaning_sql.CLEAN_RESPONSES))


def test_rewritten_response_file_is_not_double_counted(spark, folder, output):
    row = dict(
        response_id=1,
        applicant_id=1,
        app_year="2021",
        data_split="a",
        resp_motive="essay",
    )
    run_incrementally(
        spark, cleaning.merge_response_batches, folder, output, "responses", [row, row]
    )
    next(folder.folder.glob("responses.parquet/*")).touch()
    assert_rows_equal(
        cleaning.merge_response_batches(spark, folder.path, output), [(0, 2, 1, 0, 1)]
    )


def test_phrase_counts_handle_late_duplicate_and_corrected_essays(
    spark, data, folder, output
):
    folder.copy(data, "word_lists")
    first, second = split_in_half(data.rows("sentence_docs"))
    incorrect_rows = [
        {**row, "sentence_lines": ["wrong text"] * 9} for row in second[:20]
    ]
    deliveries = first + incorrect_rows, second + first[:50]
    merged = run_incrementally(
        spark, phrases.merge_phrase_counts, folder, output, "sentence_docs", *deliveries
    )
    assert_rows_equal(merged, data.sql(phrases_sql.PHRASES_BY_YEAR))


def test_phrase_counts_resume_when_input_has_only_the_new_year(
    spark, data, tmp_path, output
):
    for is_new in (False, True):
        folder = DataFolder(tmp_path / f"new_{is_new}")
        folder.copy(data, "word_lists")
        essays = [
            row
            for row in data.rows("sentence_docs")
            if (row["app_year"] == 2024) == is_new
        ]
        folder.write("sentence_docs", essays)
        merged_df = phrases.merge_phrase_counts(spark, folder.path, output)
    assert_rows_equal(merged_df, data.sql(phrases_sql.PHRASES_BY_YEAR))


@pytest.mark.parametrize("same_output", [True, False])
def test_dictionary_ids_are_stable_across_batches(
    spark, data, folder, output, same_output
):
    folder.copy(data, "saved_terms")
    first, second = split_in_half(data.rows("phrased_docs"))
    initial_rows = run_incrementally(
        spark, dictionary.merge_dictionary, folder, output, "phrased_docs", first
    )
    folder.write("phrased_docs", second + first[:50])
    path_kwargs = {"output" if same_output else "models": output}
    merged_df = dictionary.merge_dictionary(spark, folder.path, **path_kwargs)
    expected = data.sql(dictionary_sql.MERGED_DICTIONARY)
    assert_rows_equal(merged_df.drop("token_id"), expected.drop_columns("token_id"))
    assert_rows_equal(merged_df.select("token_id"), expected.select(["token_id"]))
    assert any(status == "inserted" for *_, status in initial_rows)
    assert {row[:2] for row in initial_rows} < {row[:2] for row in as_tuples(merged_df)}


def test_streaming_model_is_updated_once_per_year(spark, data, folder, output):
    rows = data.rows("phrased_docs")
    reference = ReferenceModel(data)
    for year in sorted({row["app_year"] for row in rows}):
        reference.update(get_phrased_texts(data, app_year=year))
    folder.copy(data, "saved_models", "saved_terms")
    rows.sort(key=lambda row: row["app_year"])
    late = [row for row in rows[::7] if row["app_year"] == 2021]
    on_time = [row for row in rows if row not in late]
    deliveries = on_time[:450], on_time[450:], late
    weights = run_incrementally(
        spark,
        documents.stream_update_model,
        folder,
        output,
        "phrased_docs",
        *deliveries,
    )
    assert_rows_equal(weights, reference.weight_rows(), 1e-7)
    latest_model = load_model(spark, output)
    assert (latest_model.updates_done, latest_model.docs_seen) == (
        reference.updates_done,
        reference.docs_seen,
    )


def test_additional_batch_for_latest_year_reads_only_new_rows(
    spark, data, folder, monkeypatch
):
    rows = data.rows("phrased_docs", app_year=2024)
    row_counts = []

    def update_model_spy(bags_df, *models):
        row_counts.append(bags_df.count())
        return update_model(bags_df, *models)

    monkeypatch.setattr(documents, "update_model", update_model_spy)
    folder.copy(data, "saved_models", "saved_terms")
    for delivery in (rows[:9], rows[9:14], rows[14:16]):
        folder.write("phrased_docs", delivery)
    weights_df = documents.stream_update_model(spark, folder.path, files_per_batch=1)
    reference = ReferenceModel(data)
    reference.update([row["phrased_text"] for row in rows[:16]])
    assert_rows_equal(weights_df, reference.weight_rows(), 1e-7)
    assert sorted(row_counts) == [2, 5, 9]
