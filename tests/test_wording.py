"""Tests for spelling rules, named entity recognition and lemmatisation."""

from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.plain_text import (
    ReferencePhraser,
    leftmost_longest,
    get_raw_essays,
    compile_whole_word_pattern,
)
from tests.support import as_tuples, assert_rows_equal, read_dataset_lines, report
from themeloom.operators.recognizer import recognize_names
from themeloom.operators.spelling import SpellingRules
from themeloom.plans import wording, wording_sql
from themeloom.runtime import create_small_df
from themeloom.sources.models import get_model_store
from themeloom.sources.store import Store

_LETTERS = "aAb é.-_"


def make_spelling_rules(pairs, **options):
    return SpellingRules(tuple(range(len(pairs))), *zip(*pairs), **options)


@pytest.mark.parametrize(
    "job, statement",
    [
        (wording.join_entity_spans, wording_sql.FUSED_ESSAYS),
        (wording.entity_mentions_by_year, wording_sql.TOP_MENTIONS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_sql(spark, data, job, statement):
    assert_rows_equal(job(spark, data.path), data.sql(statement))


def test_lemma_sentences_match_sql_and_are_written(spark, data, output):
    expected = data.sql(wording_sql.LEMMA_SENTENCES)
    assert_rows_equal(wording.lemma_sentences(spark, data.path, output), expected)
    assert sorted(read_dataset_lines(output, "sentence_lines")) == sorted(
        map(" ".join, expected["lemmas"].to_pylist())
    )


def test_rules_apply_in_order_and_their_hits_are_counted(spark, data):
    ref = ReferencePhraser(data)
    essays = get_raw_essays(data)
    texts, hits = zip(*map(ref.normalize, essays.values()))
    assert_rows_equal(wording.normalize_terms(spark, data.path), zip(essays, texts))

    expected = []
    for (rule_no, _, _), pattern, rule_hits in zip(
        ref.rules, ref.patterns, np.array(hits).T
    ):
        raw_hits = sum(len(pattern.findall(essay)) for essay in essays.values())
        applied = int(rule_hits.sum())
        expected.append(
            (
                rule_no,
                applied,
                int((rule_hits > 0).sum()),
                raw_hits,
                raw_hits > 0 and applied == 0,
            )
        )
    assert any(is_shadowed for *_, is_shadowed in expected)
    assert_rows_equal(wording.term_rule_hits(spark, data.path), expected)


@settings(max_examples=1000)
@given(
    st.lists(
        st.tuples(
            st.text(_LETTERS, min_size=1, max_size=3), st.text(_LETTERS, max_size=3)
        ),
        min_size=1,
    ),
    st.text(_LETTERS, max_size=60),
)
def test_rules_match_sequential_regex_substitution(pairs, text):
    rules, expected = make_spelling_rules(pairs), text
    for term, replacement in pairs:
        expected = compile_whole_word_pattern(term, regex.IGNORECASE).sub(
            replacement, expected
        )
    assert rules.rewrite(rules.finder(), text)[0] == expected


@pytest.mark.parametrize(
    "options, expected",
    [
        ({}, "X bus X"),
        ({"ignore_case": False}, "X bus us"),
        ({"exact_case": [0]}, "X bus us"),
        ({"whole_words": False}, "X bX X"),
    ],
)
def test_matching_options(options, expected):
    rules = make_spelling_rules([("US", "X")], **options)
    assert rules.rewrite(rules.finder(), "US bus us")[0] == expected


def test_longest_match_takes_precedence(spark, data):
    ref, expected = ReferencePhraser(data), []
    for key, text in get_raw_essays(data).items():
        matches = leftmost_longest(ref.patterns, text)
        for start, end, rule in reversed(matches):
            text = text[:start] + ref.rules[rule][2] + text[end:]
        expected.append((key, text, len(matches)))
    assert_rows_equal(wording.normalize_terms_longest_first(spark, data.path), expected)


def test_listed_names_are_found(spark, data):
    ref = ReferencePhraser(data)
    expected = [
        (key, *span)
        for key, text in get_raw_essays(data).items()
        for span in ref.find_names(text)
    ]
    assert_rows_equal(wording.find_listed_names(spark, data.path), expected)


def get_review_labels(data, essays):
    reviewed = [
        r
        for r in data.rows("entity_spans")
        if r["spans"] is not None and r["response_id"] in essays
    ]
    spans = {
        (r["response_id"], s["start_char"], s["end_char"])
        for r in reviewed
        for s in r["spans"]
        if s
    }
    labels = {
        s for s in spans if None not in s and 0 <= s[1] < s[2] <= len(essays[s[0]])
    }
    return labels, {row["response_id"] for row in reviewed}


def test_recogniser_outperforms_name_lookup_on_unseen_essays(spark, data, output):
    training, unseen = (
        get_raw_essays(data, data_split=split) for split in ("training", "inference")
    )
    name_counts = Counter(
        training[key][start:end]
        for key, start, end in get_review_labels(data, training)[0]
    )
    patterns = [
        compile_whole_word_pattern(name)
        for name, count in name_counts.items()
        if count >= 2
    ]
    labels, reviewed_ids = get_review_labels(data, unseen)

    def f1(predictions):
        evaluated = {span for span in predictions if span[0] in reviewed_ids}
        return 2 * len(evaluated & labels) / (len(evaluated) + len(labels))

    baseline = [
        (key, *span[:2])
        for key in unseen
        for span in leftmost_longest(patterns, unseen[key])
    ]
    predictions = sorted(
        as_tuples(wording.learn_name_recognizer(spark, data.path, output))
    )
    assert f1(predictions) >= f1(baseline) > 0.5
    assert float(report(output, "reports/name_recognizer")[0]["f1"]) == pytest.approx(
        f1(predictions)
    )
    assert all(0 <= start < end <= len(unseen[key]) for key, start, end in predictions)
    assert all(a[0] != b[0] or a[2] <= b[1] for a, b in pairwise(predictions))

    name_rows = wording.mark_learned_names(spark, data.path, models=output).collect()
    ref = ReferencePhraser(data)
    normalized = {key: ref.normalize(text)[0] for key, text in unseen.items()}
    unseen_rows = [row for row in name_rows if row.response_id in normalized]
    assert all(
        row.name == normalized[row.response_id][row.start_char : row.end_char]
        for row in unseen_rows
    )
    assert {"person", "place", "org"} <= {row.kind for row in unseen_rows}


def test_detects_sentence_boundaries_in_unseen_essays_without_punctuation(spark, data):
    ref = ReferencePhraser(data)
    unseen = get_raw_essays(data, data_split="inference")
    sentences = defaultdict(list)
    for key, _, lemmas in sorted(
        as_tuples(wording.lemma_sentences_learned_ends(spark, data.path))
    ):
        sentences[key].append(lemmas)

    def get_boundaries(get_sentences):
        return {
            (key, end)
            for key in unseen
            for end in accumulate(map(len, get_sentences(key)[:-1]))
        }

    predicted = get_boundaries(sentences.__getitem__)
    expected = get_boundaries(lambda key: ref.lemmatize(unseen[key]))
    assert 2 * len(predicted & expected) / (len(predicted) + len(expected)) > 0.85


def test_mid_sentence_capitalised_word_is_not_lemmatised(spark, folder, output):
    texts = ["", "?", "Walkers met Walkers The walkers left"]
    folder.write(
        "word_lists", [dict(list_name="lemma", entry="walkers", lemma="walker")]
    )
    folder.write(
        "responses",
        [dict(response_id=n, resp_motive=text) for n, text in enumerate(texts)],
    )
    unseen_odds = {"opening_small": -9.0, "opening_capital": -1.0, "closing": 0.0}
    schema = "word string, opening_small double, opening_capital double, closing double"
    odds_df = create_small_df(spark, [("the", -9.0, 9.0, 0.0)], schema)
    get_model_store(Store(spark, output)).save("segmenter", odds_df, unseen=unseen_odds)
    sentences_df = wording.lemma_sentences_learned_ends(
        spark, folder.path, models=output
    )
    assert_rows_equal(
        sentences_df,
        [(2, 0, ["walker", "met", "walkers"]), (2, 1, ["the", "walker", "left"])],
    )


def test_capitalised_sequences_are_tagged_by_shape(spark):
    essay = "😀 Ann Lee met the Bank of Åsa. (Bo Dahl left) with Eva Ek"
    texts_df = create_small_df(
        spark, [(1, essay), (2, "")], "response_id bigint, text string"
    )
    shapes = [
        ("2 words opening a sentence", "person"),
        ("3 words within a sentence", "org"),
    ]
    recognizer_df = create_small_df(
        spark, shapes, "cue string, kind string"
    ).selectExpr(
        "*",
        "true AS is_shape",
        "true AS accepted",
        "9 AS candidates",
        "0.9D AS confidence",
    )
    expected = [(2, 9, "Ann Lee", "person"), (18, 29, "Bank of Åsa", "org")]
    expected += [(32, 39, "Bo Dahl", "person")]
    assert_rows_equal(
        recognize_names(texts_df, recognizer_df).drop("response_id", "confidence"),
        expected,
    )
