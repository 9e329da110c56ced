"""Tests for reports on small synthetic inputs with hand-computed expected results."""

import math
from datetime import UTC, date, datetime

from tests.support import assert_rows_equal
from themeloom.plans import (
    answers,
    cleaning,
    dictionary,
    phrases,
    quality,
    themes,
    wording,
)
from themeloom.streaming import documents, intake


def write_rows(folder, table, columns, *rows, **common_fields):
    folder.write(
        table, [dict(zip(columns.split(), row), **common_fields) for row in rows]
    )


def write_model(folder, key, weights):
    model = dict(
        model_key=key, num_topics=20, alpha=[0.1] * 20, docs_seen=1, updates_done=1
    )
    folder.write(
        "saved_models", [{**model, "saved_at": datetime(2020, 1, 1, tzinfo=UTC)}]
    )
    terms = [(token_id, *term) for token_id, term in enumerate(weights.items())]
    common_fields = dict(model_key=key, doc_freq=5, eta=0.1)
    write_rows(folder, "saved_terms", "token_id token weights", *terms, **common_fields)


def write_two_candidate_phrases(folder):
    """'new york' 10 times and 'bill of rights' 4 times, among 2000 distinct words and pairs."""
    unigrams = [f"word{i}" for i in range(1994)]
    lines = (
        ["new york"] * 9,
        ["new york", "bill of rights"],
        ["bill of rights"] * 3 + unigrams,
    )
    write_rows(
        folder,
        "sentence_docs",
        "essay_id sentence_lines",
        *enumerate(lines),
        app_year=2021,
    )
    folder.write("word_lists", [dict(list_name="connector", entry="of")])


def write_one_theme(folder):
    """Write collinear points at 0, 1, 3 and 8, with centroid distances of 3, 2, 0 and 5."""
    points = ([x] + [0.0] * 111 for x in (0.0, 1.0, 3.0, 8.0))
    write_rows(folder, "doc_vectors", "doc_id embedding", *enumerate(points))
    write_rows(folder, "phrased_docs", "doc_id", [0], [1], [2], [3], reader_theme=2)


def test_excluded_applicants(spark, folder):
    rows = [
        (1, 7, "2020", "a"),
        (2, 7, "2,020", "a"),
        (3, 7, "2021", "b"),
        (4, 7, "2021", "b"),
    ]
    rows += [(5, 8, "2020", "c"), (6, 8, "2020", None)]
    columns = "response_id applicant_id app_year resp_motive"
    write_rows(folder, "responses", columns, *rows, data_split="training")
    excluded_df = cleaning.multi_applicant_report(spark, folder.path)
    assert_rows_equal(excluded_df, [("training", 7, [2020], 2, 3)])


def test_answer_column_coverage(spark, folder):
    rows = (
        (1, "an essay", "N/A"),
        (1, "an essay", "N/A"),
        (2, None, ""),
        (3, "x", "thanks"),
    )
    write_rows(folder, "responses", "response_id resp_motive resp_remarks", *rows)
    assert_rows_equal(
        answers.answer_column_coverage(spark, folder.path),
        [
            ("resp_remarks", 1, 3, 1, 3),
            ("resp_motive", 2, 2, 1, 3),
            ("resp_obstacle", 3, 0, 0, 3),
        ],
    )


def test_entities_rank_by_applicant_count_before_mention_count(spark, folder):
    rows = (1, 10, "Rome Rome Rome Oslo"), (2, 11, "OSLO")
    write_rows(
        folder,
        "responses",
        "response_id applicant_id resp_motive",
        *rows,
        app_year="2021",
    )
    spans = [dict(start_char=start, end_char=start + 4) for start in (0, 0, 5, 10, 15)]
    write_rows(folder, "entity_spans", "response_id spans", (1, spans), (2, spans))
    ranked_df = wording.entity_mentions_by_year(spark, folder.path)
    assert_rows_equal(ranked_df, [(2021, 1, "oslo", 2, 2), (2021, 2, "rome", 1, 3)])


def test_phrase_threshold_sweep(spark, folder):
    write_two_candidate_phrases(folder)
    # Scores are 8 * 2000 / 100 and 2 * 2000 / 16 at a minimum count of 2, and 100 and -125 at 5.
    sweep_df = phrases.phrase_threshold_sweep(spark, folder.path, thresholds=(60, 160))
    expected = [
        (2, 60, 2, 14, 3),
        (2, 160, 1, 4, 2),
        (5, 60, 1, 10, 2),
        (5, 160, 0, 0, 0),
    ]
    assert_rows_equal(sweep_df, expected)


def test_phrase_drift(spark, folder):
    write_two_candidate_phrases(folder)
    saved = ("bill", "of", "rights"), ("old", "", "times")
    write_rows(
        folder,
        "saved_phrases",
        "first_word middle last_word",
        *saved,
        pass_no=1,
        score=70,
    )
    expected = [
        ("new", "", "york", "new", 10, 100.0, None),
        (*saved[0], "lost", 4, -125.0, 70.0),
        (*saved[1], "lost", 0, None, 70.0),
    ]
    assert_rows_equal(phrases.phrase_model_drift(spark, folder.path), expected)


def test_dictionary_pruning_report(spark, folder):
    texts = enumerate(["a a b", "a b", "a c", None])
    write_rows(
        folder, "phrased_docs", "doc_id phrased_text", *texts, data_split="training"
    )
    report_df = dictionary.dictionary_cut_report(
        spark, folder.path, (2,), (50, 100), (0, 1)
    )
    expected = [(2, 50, 0, 1, 2, 2), (2, 50, 1, 1, 2, 2)]
    expected += [(2, 100, 0, 2, 6, 1), (2, 100, 1, 1, 4, 1)]
    assert_rows_equal(report_df, expected)


def test_unknown_term_rates(spark, folder):
    write_model(folder, "lda20", {"a": [1.0] * 20})
    rows = (1, 2020, "a x x"), (2, 2020, "y"), (3, 2021, None)
    write_rows(folder, "phrased_docs", "doc_id app_year phrased_text", *rows)
    rates_df = dictionary.unknown_term_rates(spark, folder.path)
    assert_rows_equal(
        rates_df, [("lda20", 2020, 4, 3, 2, 0.75, 1), ("lda20", 2021, 0, 0, 0, None, 1)]
    )


def test_topic_alignment_across_model_versions(spark, folder):
    """Topic 0's term weights change from 9:1 to 1:9; all other topics remain uniform."""
    skewed, uniform = [9.0] + [1.0] * 19, [1.0] * 20
    write_model(folder, "lda20_old", {"a": skewed, "b": uniform})
    write_model(folder, "lda20", {"b": skewed, "a": uniform})
    distance = math.sqrt(1 - math.sqrt(0.45) - math.sqrt(0.05))
    expected = [
        (0, 1, distance, False),
        *((topic, 1, 0.0, topic == 1) for topic in range(1, 20)),
    ]
    assert_rows_equal(
        quality.align_model_versions(spark, folder.path), expected, tolerance=1e-7
    )


def test_compactness_and_centroid_distance_histogram(spark, folder):
    write_one_theme(folder)
    assert_rows_equal(
        themes.theme_compactness(spark, folder.path), [(2, 4, 2.5, 2.5, 4.4, 5.0, 2)]
    )
    histogram_df = themes.centroid_distance_histogram(spark, folder.path, width=2)
    assert_rows_equal(histogram_df, [(2, 0, 0.0, 1), (2, 1, 2.0, 2), (2, 2, 4.0, 1)])


def test_daily_intake(spark, folder):
    day1_end = datetime(2021, 3, 1, 23, 59, tzinfo=UTC)
    day2_start = datetime(2021, 3, 2, tzinfo=UTC)
    columns = "response_id submitted_at resp_motive"
    write_rows(
        folder, "responses", columns, (1, day1_end, "two words"), (2, day2_start, "n/a")
    )
    write_rows(
        folder,
        "responses",
        columns,
        (1, day1_end, "two words"),
        (3, day1_end, None),
        (4, None),
    )
    daily_df = intake.stream_daily_intake(spark, folder.path, files_per_batch=1)
    assert_rows_equal(
        daily_df, [(date(2021, 3, 1), 2, 1, 0, 1, 2), (date(2021, 3, 2), 1, 0, 1, 0, 0)]
    )


def test_late_arriving_document_backdates_emerging_term(spark, folder):
    write_model(folder, "lda20", {"known": [1.0] * 20})
    for days, text in (([2, 3, 4, 5, 6], "known new new"), ([1], "new rare")):
        rows = [(day, datetime(2021, 1, day, tzinfo=UTC)) for day in days]
        write_rows(
            folder, "phrased_docs", "doc_id phrased_at", *rows, phrased_text=text
        )
    terms_df = documents.stream_emerging_terms(spark, folder.path, files_per_batch=1)
    assert_rows_equal(
        terms_df, [("new", 6, datetime(2021, 1, 1), datetime(2021, 1, 5))]
    )
