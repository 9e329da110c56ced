"""Tests for length features, text repair and export of the answer columns."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests import plain_text
from tests.support import as_tuples, assert_rows_equal, report
from themeloom.operators import lengths
from themeloom.plans import answers, answers_sql
from themeloom.runtime import create_small_df
from themeloom.sources.lines import read_lines, save_lines
from themeloom.sources.store import Store


@pytest.mark.parametrize(
    "job, statement",
    [
        (answers.answer_length_features, answers_sql.LENGTH_FEATURES),
        (answers.answer_column_coverage, answers_sql.COLUMN_COVERAGE),
        (answers.null_shortest_answers, answers_sql.ANSWERS_WITHOUT_SHORTEST),
        (answers.repair_answer_text, answers_sql.REPAIRED_ESSAYS),
        (answers.export_document_lines, answers_sql.DOCUMENT_LINES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, data, job, statement):
    assert_rows_equal(job(spark, data.path), data.sql(statement))


def test_replaces_stale_length_columns(spark):
    stale_df = create_small_df(
        spark, [("a b  a", 99, 7)], "resp_x string, resp_x_len int, resp_gone_len int"
    )
    features_df = lengths.with_length_features(stale_df)
    assert features_df.columns == ["resp_x", "resp_x_len", "resp_x_unique_words"]
    assert_rows_equal(features_df, [("a b  a", 3, 2)])


@given(
    st.lists(st.integers(0, 500), min_size=1), st.sampled_from([0.0025, 0.1, 0.5, 0.99])
)
def test_minimum_length_is_ceiling_of_quantile(word_counts, quantile):
    histogram = [
        (length, word_counts.count(length)) for length in sorted(set(word_counts))
    ]
    assert lengths.minimum_length(histogram, quantile) == math.ceil(
        round(np.quantile(word_counts, quantile), 9)
    )


def test_threshold_of_one_or_more_is_a_word_count(spark, folder, output):
    texts = ["one two", "one two three", "n/a"]
    folder.write(
        "responses",
        [
            dict(response_id=n, data_split="training", resp_motive=t)
            for n, t in enumerate(texts)
        ],
    )
    result_df = answers.null_shortest_answers(spark, folder.path, output, threshold=3)
    assert_rows_equal(
        result_df, [(0, "resp_motive", 2, 3, None), (1, "resp_motive", 3, 3, texts[1])]
    )
    first_row = report(output, "reports/length_cut")[0]
    assert first_row == {
        "answer_column": "resp_motive",
        "min_words": "3",
        "kept": "1",
        "cut": "1",
    }


def test_approx_quantiles_are_within_error_bounds(spark, data):
    estimates = as_tuples(answers.approx_length_quantiles(spark, data.path))
    assert len(estimates) == 2 * len(answers.BASIS_POINTS)
    for split in ("training", "inference"):
        essays = plain_text.get_raw_essays(data, data_split=split).values()
        word_counts = np.array(
            [
                len(plain_text.words(e))
                for e in essays
                if not plain_text.is_placeholder(e)
            ]
        )
        for _, basis_points, count, estimate in (
            row for row in estimates if row[0] == split
        ):
            assert count == len(word_counts) and estimate in word_counts
            assert (word_counts < estimate).sum() <= (basis_points + 5) / 10_000 * count
            assert (word_counts <= estimate).sum() >= (
                basis_points - 5
            ) / 10_000 * count - 1


def test_lines_round_trip(spark, output):
    texts = [
        "\ufeffopens the file",
        "two\nlines",
        "carriage\rreturn\r",
        "",
        "\ufeffagain",
    ]
    df = create_small_df(spark, [(text,) for text in texts], "text string").coalesce(1)
    written = save_lines(Store(spark, output), "lines", df, "text")
    assert written.rows == len(texts)
    assert_rows_equal(
        read_lines(spark, written.path, unescape=True), [(t, t.split()) for t in texts]
    )
