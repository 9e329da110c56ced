"""Tests for phrase mining, phrase joining and the end-to-end essay phrasing jobs."""

import logging

import pytest

from tests import plain_text
from tests.plain_text import ReferencePhraser, get_essay_sentences
from tests.support import (
    as_tuples,
    assert_rows_equal,
    mark_incomplete,
    read_dataset_lines,
    report,
    versions,
)
from themeloom.plans import cleaning, cleaning_sql, phrases, phrases_sql, phrasing
from themeloom.sources.models import load_phrases
from themeloom.sources.resources import Language
from themeloom.sources.store import Store
from themeloom.sources.tables import load_table


def cleaned_answers(data, split):
    rows = as_tuples(data.sql(cleaning_sql.CLEAN_RESPONSES))
    return {
        (key, *applicant_fields): answer
        for key, row_split, *applicant_fields, answer in rows
        if row_split == split and answer is not None
    }


@pytest.mark.parametrize(
    "job, statement",
    [
        (phrases.count_phrase_candidates, phrases_sql.PAIR_COUNTS),
        (phrases.learn_bigram_phrases, phrases_sql.BIGRAM_PHRASES),
        (phrases.phrase_threshold_sweep, phrases_sql.PHRASES_BY_SETTING),
        (phrases.phrase_model_drift, phrases_sql.PHRASE_DRIFT),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_sql(spark, data, job, statement):
    assert_rows_equal(job(spark, data.path), data.sql(statement))


def test_merges_new_year_without_recomputing_earlier_years(spark, data, folder, output):
    folder.copy(data, "word_lists")
    folder.write(
        "sentence_docs",
        [row for row in data.rows("sentence_docs") if row["app_year"] < 2024],
    )
    phrases.merge_phrase_counts(spark, folder.path, output)
    existing_versions = versions(output)
    folder.write("sentence_docs", data.rows("sentence_docs", app_year=2024))
    merged_df = phrases.merge_phrase_counts(spark, folder.path, output)
    assert_rows_equal(merged_df, data.sql(phrases_sql.PHRASES_BY_YEAR))
    new_versions = set(versions(output, "models")) - set(existing_versions)
    assert {path.parts[-3] for path in new_versions} == {"as_of_2024"}


@pytest.mark.parametrize("filter_bits", [100, None])
def test_approx_phrase_mining_is_close_to_exact(spark, data, filter_bits):
    sentences = [
        tokens for essay in get_essay_sentences(data).values() for tokens in essay
    ]
    exact = ReferencePhraser(data).learn(sentences, threshold=57)
    estimates_df = phrases.approx_phrase_mining(
        spark, data.path, filter_bits=filter_bits
    )
    estimates = {
        tuple(pair): (count, score) for *pair, count, score in as_tuples(estimates_df)
    }
    assert {pair for pair, (_, score) in exact.items() if score > 63} <= set(estimates)
    for pair, (count, score) in estimates.items():
        assert count == exact[pair][0] and 60 < score == pytest.approx(
            exact[pair][1], rel=0.05
        )


def test_second_pass_trains_on_first_pass_output(spark, data, output):
    reference = ReferencePhraser(data)
    sentences = [
        tokens for essay in get_essay_sentences(data).values() for tokens in essay
    ]
    bigrams = reference.learn(sentences)
    trigrams = reference.learn(
        [reference.join(tokens, bigrams) for tokens in sentences]
    )
    expected = [
        (pass_no, *pair, *stats)
        for pass_no, learned_phrases in ((1, bigrams), (2, trigrams))
        for pair, stats in learned_phrases.items()
    ]
    assert trigrams
    assert_rows_equal(phrases.learn_trigram_phrases(spark, data.path, output), expected)
    assert_rows_equal(load_phrases(spark, data.path, output), expected)
    saved_df = Store(spark, output).load("training/resp_motive/trigram_sentences")
    expected_lines = [
        (" ".join(reference.join(reference.join(tokens, bigrams), trigrams)),)
        for tokens in sentences
    ]
    assert_rows_equal(saved_df.selectExpr("explode(sentence_lines)"), expected_lines)


def test_saved_phrases_join_from_left_to_right(spark, data, output):
    reference, expected = ReferencePhraser(data), []
    for essay_id, sentences in get_essay_sentences(data).items():
        for sent_no, tokens in enumerate(sentences):
            if bigram_tokens := reference.join(tokens, reference.saved[0]):
                expected.append(
                    (
                        essay_id,
                        sent_no,
                        bigram_tokens,
                        reference.join(bigram_tokens, reference.saved[1]),
                    )
                )
    assert (3, 2, ["x_y", "z", "x_y", "z", "x"], ["x_y_z", "x_y_z", "x"]) in expected
    assert_rows_equal(phrases.apply_saved_phrases(spark, data.path, output), expected)
    assert sorted(read_dataset_lines(output, "trigram_lines")) == sorted(
        " ".join(row[3]) for row in expected
    )


def test_training_essays_are_phrased_with_every_stage_saved(
    spark, data, output, caplog
):
    answers = cleaned_answers(data, "training")
    expected = ReferencePhraser(data).phrase_training(answers)
    with caplog.at_level(logging.INFO, "themeloom"):
        phrased_df = phrasing.phrase_training_responses(spark, data.path, output)
    assert_rows_equal(phrased_df, [(*key, text) for key, text in expected.items()])
    prefix = "training/resp_motive"
    assert sorted(read_dataset_lines(output, f"{prefix}/term_lines")) == sorted(
        expected.values()
    )
    assert len(read_dataset_lines(output, f"{prefix}/rewritten_lines")) == len(expected)
    (cutoff_report,) = report(output, f"{prefix}/reports/length_cut")
    assert int(cutoff_report["cut"]) == len(answers) - len(expected)
    for stage in ("unigram_sentences", "bigram_sentences", "trigram_sentences"):
        (stage_log,) = [
            message for message in caplog.messages if message.startswith(stage)
        ]
        assert len(stage_log.splitlines()) == 11 and versions(
            output, f"{prefix}/{stage}"
        )


def test_inference_essays_are_phrased_from_a_processed_table(spark, data, output):
    reference = ReferencePhraser(data)
    expected = [
        (*key, reference.phrase(reference.sentences(answer), *reference.saved))
        for key, answer in cleaned_answers(data, "inference").items()
    ]
    cleaning.clean_responses(spark, data.path, output)
    existing_versions = set(versions(output))
    assert_rows_equal(
        phrasing.phrase_inference_responses(spark, data.path, output, processed=output),
        expected,
    )
    assert set(versions(output)) - existing_versions == set(
        versions(output, "inference")
    )


def test_phrases_are_learned_per_answer_column(spark, data):
    reference, expected = ReferencePhraser(data), []
    for column in ("resp_motive", "resp_obstacle", "resp_remarks"):
        answers = {
            row["response_id"]: plain_text.reference_repair_text(row[column])
            for row in data.rows("responses", data_split="training")
            if row[column] is not None and not plain_text.is_placeholder(row[column])
        }
        expected += [
            (key, column, text)
            for key, text in reference.phrase_training(answers).items()
        ]
    assert_rows_equal(phrasing.phrase_all_answer_columns(spark, data.path), expected)


def test_phrasing_resumes_after_interruption(spark, data, output):
    reference = ReferencePhraser(data)
    essays = get_essay_sentences(data)
    trigrams = reference.learn(
        [
            reference.join(s, reference.saved[0])
            for essay in essays.values()
            for s in essay
        ]
    )
    expected = [
        (key, reference.phrase(essay, reference.saved[0], trigrams))
        for key, essay in essays.items()
    ]
    assert_rows_equal(phrasing.resume_phrasing(spark, data.path, output), expected)

    mark_incomplete(output, "training/resp_motive/phrased")
    existing_versions = set(versions(output))
    assert_rows_equal(phrasing.resume_phrasing(spark, data.path, output), expected)
    final_versions = versions(output)
    assert [path.parent.name for path in set(final_versions) - existing_versions] == [
        "phrased"
    ]
    phrasing.resume_phrasing(spark, data.path, output)
    assert versions(output) == final_versions


def test_phrasing_fails_if_the_document_count_changes(spark, data, output):
    pipeline = phrasing.PhrasingPipeline(
        Store(spark, output), Language(spark, data.path)
    )
    essays_df = load_table(spark, data.path, "sentence_docs")
    with pytest.raises(ValueError, match="rows"):
        pipeline.to_documents(
            essays_df, load_phrases(spark, data.path), essays_df.count() + 1
        )
    assert not versions(output)
