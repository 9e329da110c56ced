"""Tests for dictionaries, bags of words and vocabulary reports."""

from collections import Counter, defaultdict

import pytest

from tests.plain_text import words
from tests.support import (
    as_tuples,
    assert_rows_equal,
    read_dataset_lines,
    report,
    versions,
)
from themeloom.plans import dictionary, dictionary_sql


def terms_by_year(data):
    counts_by_year = defaultdict(Counter)
    for row in data.rows("phrased_docs"):
        counts_by_year[row["app_year"]].update(words(row["phrased_text"]))
    return counts_by_year


@pytest.mark.parametrize(
    "job, statement",
    [
        (dictionary.build_dictionary, dictionary_sql.DICTIONARY),
        (dictionary.list_dictionary, dictionary_sql.TERMS_BY_FREQUENCY),
        (dictionary.dictionary_cut_report, dictionary_sql.DICTIONARY_CUTS),
        (dictionary.bag_of_words_new, dictionary_sql.NEW_BAGS_OF_WORDS),
        (dictionary.unknown_term_rates, dictionary_sql.UNKNOWN_TERM_RATES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_sql(spark, data, job, statement):
    assert_rows_equal(job(spark, data.path), data.sql(statement))


def test_dictionary_limits(spark, folder, output):
    texts = [
        " ".join(f"in{count}" for count in (4, 5, 6, 7, 8) if n < count)
        for n in range(10)
    ]
    folder.write(
        "phrased_docs",
        [
            dict(doc_id=n, data_split="training", phrased_text=t)
            for n, t in enumerate(texts)
        ],
    )
    dictionary_df = dictionary.build_dictionary(
        spark, folder.path, output, no_above=0.7
    )
    assert_rows_equal(dictionary_df, [("in7", 0, 7), ("in6", 1, 6), ("in5", 2, 5)])
    (sizes,) = report(output, "models/resp_motive/reports/dictionary_size")
    assert sizes == {"terms_found": "5", "terms_kept": "3"}
    assert_rows_equal(
        dictionary.build_dictionary(spark, folder.path, keep_n=1), [("in8", 0, 8)]
    )


def test_merge_dictionary_is_idempotent(spark, data, output):
    for _ in range(2):
        merged_df = dictionary.merge_dictionary(spark, data.path, output)
        assert_rows_equal(merged_df, data.sql(dictionary_sql.MERGED_DICTIONARY))
    assert {len(versions(path.parent)) for path in versions(output)} == {1}


def test_sparse_corpus_is_written_in_coordinate_format_and_can_be_listed(
    spark, data, output
):
    expected = data.sql(dictionary_sql.CORPUS_CELLS)
    assert_rows_equal(
        dictionary.write_sparse_corpus(spark, data.path, output), expected
    )
    dataset_name = "models/resp_motive/corpus_matrix"
    cells = as_tuples(expected)
    assert sorted(read_dataset_lines(output, dataset_name)) == sorted(
        f"{r} {c} {n}" for _, _, r, c, n in cells
    )
    shape = len(data.rows("phrased_docs", data_split="training")), max(
        cell[3] for cell in cells
    )
    header = (
        (versions(output, dataset_name)[-1] / "_header.mtx").read_text().splitlines()
    )
    assert header[1] == f"{shape[0]} {shape[1]} {len(cells)}"

    terms_df = dictionary.list_dictionary(spark, data.path, output, models=output)
    assert_rows_equal(terms_df, data.sql(dictionary_sql.TERMS_BY_FREQUENCY))
    first_doc_counts = [
        (row["token"], int(row["occurrences"]))
        for row in report(output, "reports/first_document")
    ]
    assert_rows_equal(
        first_doc_counts,
        [(token, count) for _, token, row, _, count in cells if row == 1],
    )


def test_vocabulary_estimates_are_within_five_percent(spark, data):
    counts_by_year = terms_by_year(data)
    seen_terms = set()
    estimates = sorted(as_tuples(dictionary.approx_vocabulary_size(spark, data.path)))
    assert [row[0] for row in estimates] == sorted(counts_by_year)
    for year, occurrences, year_terms, cumulative_terms in estimates:
        seen_terms |= set(counts_by_year[year])
        assert occurrences == counts_by_year[year].total()
        assert (year_terms, cumulative_terms) == pytest.approx(
            (len(counts_by_year[year]), len(seen_terms)), rel=0.05
        )


@pytest.mark.parametrize("share", [0.001, 0.02])
def test_frequent_term_estimates_are_within_error_bounds(spark, data, share):
    counts_by_year = terms_by_year(data)
    estimates = {
        (y, t): rest
        for y, t, *rest in as_tuples(
            dictionary.approx_frequent_terms(spark, data.path, share)
        )
    }
    for year, counts in counts_by_year.items():
        assert all(
            (year, term) in estimates
            for term, n in counts.items()
            if n >= share * counts.total()
        )
    for (year, term), (frequency, total) in estimates.items():
        assert (
            total == counts_by_year[year].total()
            and counts_by_year[year][term] >= share / 2 * total
        )
        assert abs(frequency - counts_by_year[year][term]) <= share / 2 * total
