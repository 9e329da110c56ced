"""Test line rules against reference SQL, quality labels, and hand-written cases."""

import pyarrow.parquet as pq
import pytest

from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import DataFolder, assert_rows_equal
from themeloom.llm import jobs, jobs_sql
from themeloom.llm.line_rules import LineRules, apply_line_rules
from themeloom.runtime import create_small_df

# Synthetic web page lines, each paired with the rule expected to remove it (None if kept).
LINES = [
    ("Home | News | Sport | Weather.", "navigation"),
    ("» Read more...", "navigation"),
    ("This site uses cookies to work.", "boilerplate"),
    ("© 2024 Someone. ALL RIGHTS RESERVED.", "boilerplate"),
    ("Posted in general", "punctuation"),
    ("BUY!! NOW!! cheap$$$ pills###.", "punctuation"),
    ("She said, “It costs $5 | not more!”", None),
    ("", None),
    ("今日は晴れです。", None),
    ("今日は晴れです。", "boilerplate"),
]


def numbered_words(start, count):
    return " ".join(f"w{number:03d}" for number in range(start, start + count))


def test_base_metrics_match_sql_on_corpus_and_edge_cases(spark, corpus, tmp_path):
    texts = [row["text"] for row in corpus.rows("documents")]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(1, 400_000),
        "a a a",
        "a a a a",
        "a b\nc a b c",
        "x\n \nx\n \nx\r",
    ]
    documents = make_documents_df(spark, texts)
    pq.write_table(
        documents.union(documents.limit(3)).toArrow(), tmp_path / "documents.parquet"
    )
    expected = DataFolder(tmp_path).sql(jobs_sql.BASE_METRICS_SQL)
    result = jobs.clean_document_lines(spark, str(tmp_path))
    assert_rows_equal(result.select(expected.column_names), expected)
    assert result.where(
        "(kept AND base_failed) OR kept IS NULL OR clean_text IS NULL"
    ).isEmpty()


def test_kept_flag_agrees_with_quality_labels(spark, corpus):
    labels = jobs.read_table(spark, corpus.path, "labels")
    result = jobs.clean_document_lines(spark, corpus.path).where("NOT base_failed")
    rows = result.join(labels, "doc_id").select("kept", "quality").toPandas()
    assert (
        rows[rows.quality == 1].kept.mean() > 0.98
        and rows[rows.quality == 0].kept.mean() < 0.1
    )


def test_each_rule_removes_matching_lines(spark):
    article = generate_text(2, 200)
    documents = make_documents_df(
        spark, ["\n".join([*(line for line, _ in LINES), article])]
    )
    cleaned = apply_line_rules(
        with_conflicting_columns(documents, "findings kept n_words")
    ).first()
    assert cleaned.clean_text == "\n".join(
        [*(line for line, rule in LINES if not rule), article]
    )
    assert cleaned.n_navigation_lines == cleaned.n_punctuation_lines == 2
    assert (
        cleaned.n_boilerplate_lines == 3 and cleaned.kept and cleaned.findings == "mine"
    )


def test_removes_long_notices_but_keeps_incidental_mentions(spark):
    # Synthetic boilerplate notices.
    notices = [
        f"This site uses cookies {numbered_words(0, 27)}.",
        f"Licensed under {numbered_words(100, 60)}. See the file. All rights reserved.",
    ]
    article = f"{numbered_words(200, 70)}. She read the privacy policy. {numbered_words(300, 70)}."
    result = apply_line_rules(
        make_documents_df(spark, ["\n".join([*notices, article])])
    )
    assert_rows_equal(
        result.select("clean_text", "n_boilerplate_lines", "kept"), [(article, 2, True)]
    )


def test_long_lines_require_terminal_punctuation(spark):
    texts = [
        numbered_words(0, 60),
        numbered_words(0, 151) + ".",
        numbered_words(0, 150) + ".",
    ]
    result = apply_line_rules(make_documents_df(spark, texts))
    expected = [(60, 1, False), (151, 1, False), (150, 0, True)]
    assert_rows_equal(result.select("n_words", "n_punctuation_lines", "kept"), expected)


@pytest.mark.parametrize(
    ("text", "base_failed", "kept"),
    [
        (numbered_words(0, 49) + ".", True, False),
        (numbered_words(0, 50) + ".", False, True),
        (
            f"{numbered_words(0, 15)} {numbered_words(50, 30)}. {numbered_words(0, 15)}",
            False,
            True,
        ),
        (
            f"{numbered_words(0, 15)} {numbered_words(50, 29)}. {numbered_words(0, 15)}",
            True,
            False,
        ),
        (f"{numbered_words(0, 30)}.\n{numbered_words(50, 30)}x", False, True),
        (f"{numbered_words(0, 30)}.\n{numbered_words(50, 30)}xx", False, False),
    ],
    ids=[
        "49 words",
        "50 words",
        "half repeats",
        "more repeats",
        "half lost",
        "more lost",
    ],
)
def test_keeps_documents_exactly_at_each_threshold(spark, text, base_failed, kept):
    result = apply_line_rules(make_documents_df(spark, [text]))
    assert_rows_equal(result.select("base_failed", "kept"), [(base_failed, kept)])


def test_custom_rules_and_empty_input(spark):
    rules = LineRules(
        menu_items=(), boilerplate_phrases=("(ad)",), min_words=1, max_loss=1
    )
    result = apply_line_rules(
        make_documents_df(spark, ["Home.\nAn (AD) here.\nAn ad here."]), rules
    )
    assert_rows_equal(
        result.select("clean_text", "kept"), [("Home.\nAn ad here.", True)]
    )
    assert apply_line_rules(create_small_df(spark, [], DOCUMENT_SCHEMA)).count() == 0
