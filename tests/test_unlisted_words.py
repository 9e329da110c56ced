"""Tests for unlisted names and lemmas, and Unicode normalisation. Added texts are synthetic."""

import random
import unicodedata
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.plain_text import WORD, ReferencePhraser, get_raw_essays
from tests.support import as_tuples, assert_rows_equal, report
from themeloom.functions import tagging
from themeloom.functions.word_shapes import Words
from themeloom.operators import name_tagger
from themeloom.operators.inflection import Inflections
from themeloom.operators.names import build_name_table
from themeloom.operators.side_table import DistributedSideTable, SideTable
from themeloom.operators.unicode_forms import joining_characters, remap_offsets
from themeloom.plans import wording
from themeloom.runtime import create_small_df
from themeloom.sources.store import Store

# Ligatures, width variants, and characters that compose, reorder or decompose under NFKC.
EDGE_CASE_CHARACTERS = "ae ﬁ…½²Ａｶﾞ̣́̈̈́´\xa0Å각각ୋཱི😀"


def nfkc(text):
    return unicodedata.normalize("NFKC", text)


def reference_offset(text, offset, step):
    while nfkc(text[:offset]) + nfkc(text[offset:]) != nfkc(text):
        offset += step
    return len(nfkc(text[:offset]))


def get_annotated_spans(data):
    """Return the valid spans of each essay annotated by the external entity recogniser."""
    essays = get_raw_essays(data)
    annotations = defaultdict(set)
    for row in data.rows("entity_spans"):
        if row["spans"] is not None and (key := row["response_id"]) in essays:
            pairs = (
                (span["start_char"], span["end_char"]) for span in row["spans"] if span
            )
            non_null = (pair for pair in pairs if None not in pair)
            annotations[key] |= {
                (a, b) for a, b in non_null if 0 <= a < b <= len(essays[key])
            }
    return annotations


@settings(max_examples=400)
@given(st.text(EDGE_CASE_CHARACTERS, max_size=12))
def test_offsets_remap_to_nearest_normalisation_boundary(text):
    offsets = range(len(text) + 1)
    expected = {
        i: (reference_offset(text, i, -1), reference_offset(text, i, 1))
        for i in offsets
    }
    assert remap_offsets(text, offsets, joining_characters()) == expected


def test_essays_are_normalised_with_their_spans(spark, data, folder):
    rng, keys = random.Random(1), range(-900, -700)
    folder.copy(data, "responses", "entity_spans")
    texts = {key: "".join(rng.choices(EDGE_CASE_CHARACTERS, k=20)) for key in keys}
    folder.write(
        "responses", [dict(response_id=key, resp_motive=texts[key]) for key in keys]
    )
    spans = [dict(start_char=n % 20, end_char=rng.randrange(22)) for n in range(900)]
    folder.write(
        "entity_spans", [dict(response_id=rng.choice(keys), spans=[s]) for s in spans]
    )
    annotations = get_annotated_spans(folder)
    expected = []
    for key, text in get_raw_essays(folder).items():
        starts = [
            reference_offset(text, start, -1) for start, _ in sorted(annotations[key])
        ]
        ends = [reference_offset(text, end, 1) for _, end in sorted(annotations[key])]
        expected.append((key, nfkc(text), starts, ends))
    assert_rows_equal(
        wording.normalize_unicode_with_spans(spark, folder.path), expected
    )


def test_unlisted_forms_are_lemmatised_by_suffix_stripping(spark, data, output):
    ref = ReferencePhraser(data)
    listed, ref.lemmas = {
        entry: lemma for entry, lemma in ref.lemmas.items() if lemma
    }, {}
    sentences = (
        line for text in get_raw_essays(data).values() for line in ref.lemmatize(text)
    )
    counts = Counter(
        form for sentence in sentences for form in sentence if form not in listed
    )
    rows = as_tuples(wording.lemmatize_unlisted_forms(spark, data.path, output))
    assert_rows_equal([row[:2] for row in rows], counts.items())
    known_lemmas = set(listed.values())
    hits_by_group = defaultdict(list)
    for token, _, lemma in rows:
        stem = regex.sub("(?<=.)(s|ed|ing)$", "", token)
        hits_by_group["bare" if stem == token else stem in known_lemmas].append(
            lemma == stem
        )
    assert len(hits_by_group) == 3 and all(
        np.mean(hits) > 0.99 for hits in hits_by_group.values()
    )

    saved = as_tuples(
        Store(spark, output).load("word_lists").filter("list_name = 'lemma'")
    )
    learned = {token: lemma for token, _, lemma in rows}
    assert {(entry, lemma) for _, entry, lemma in saved if lemma} == (
        listed | learned
    ).items()
    (metrics,) = report(output, "reports/lemma_accuracy")
    assert (
        float(metrics["accuracy"]) > 0.97 > 0.3 > float(metrics["accuracy_unchanged"])
    )


def test_inflection_rules_prefer_longer_suffixes_and_known_lemmas(spark):
    pairs = (
        "cats:cat dogs:dog cups:cup pens:pen cities:city ladies:lady copies:copy class:class "
        "boss:boss kiss:kiss walked:walk jumped:jump asked:ask played:play baked:bake liked:like "
        "saved:save hope:hope went:go"
    )
    rows = [pair.split(":") for pair in pairs.split()]
    examples_df = create_small_df(spark, rows, "entry string, lemma string")
    expected = "birds:bird ponies:pony moss:moss hoped:hope climbed:climb bent:bent s:s 漢字:漢字"
    expected = [pair.split(":") for pair in expected.split()]
    forms_df = create_small_df(spark, [pair[:1] for pair in expected], "entry string")
    assert_rows_equal(Inflections.learn(examples_df).guess(forms_df), expected)


def test_crf_decoding_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    model = rng.normal(size=(9, 3))
    features = rng.integers(6, size=(6, 2))
    is_start = np.array([1, 0, 0, 1, 1, 0], bool)
    tags = (1, 2, 0, 1, 0, 1)

    def score_paths():
        for path in product(range(3), repeat=6):
            steps = list(zip(is_start, (0, *path), path))
            if not any(tag == 2 and (first or prev == 0) for first, prev, tag in steps):
                transition_score = sum(
                    model[6 + prev, tag] for first, prev, tag in steps if not first
                )
                yield path, transition_score + sum(
                    model[row, tag].sum() for row, tag in zip(features, path)
                )

    def log_likelihood():
        path_scores = dict(score_paths())
        return path_scores[tags] - np.logaddexp.reduce(list(path_scores.values()))

    best_path, _ = max(score_paths(), key=lambda scored_path: scored_path[1])
    assert tuple(tagging.viterbi_decode(model, features, is_start)) == best_path
    for row, grads in zip(
        *tagging.likelihood_gradient(model, features, is_start, np.array(tags))
    ):
        for tag, grad in enumerate(grads):
            baseline = log_likelihood()
            model[row, tag] += 1e-7
            assert (log_likelihood() - baseline) / 1e-7 == pytest.approx(grad, abs=1e-4)


@given(st.lists(st.text("aAİß_7٣𠮷 \n.,'́\x00", max_size=9), max_size=4))
def test_word_offsets_match_regex_spans(texts):
    words = Words.of(pa.array(texts, pa.string()))
    pattern = regex.compile(f"{WORD}+")
    expected = [
        (n, *m.span()) for n, text in enumerate(texts) for m in pattern.finditer(text)
    ]
    assert list(zip(words.owner, words.starts, words.ends)) == expected


def test_tagger_outperforms_capitalisation_and_cue_baselines(spark, data, output):
    essays = get_raw_essays(data)
    annotations = get_annotated_spans(data)
    listed = {name.lower() for name in ReferencePhraser(data).names}

    def f1(spans, eval_ids=annotations, excluded=listed):
        predictions, labels = (
            {
                (k, a, b)
                for k, a, b in group
                if k in eval_ids and essays[k][a:b].lower() not in excluded
            }
            for group in (
                spans,
                [(key, *span) for key in annotations for span in annotations[key]],
            )
        )
        return 2 * len(predictions & labels) / (len(predictions) + len(labels))

    rows = sorted(as_tuples(wording.find_unlisted_names(spark, data.path, output)))
    assert all(
        essays[k][a:b] == name and name.lower() not in listed for k, a, b, name in rows
    )
    assert all(
        prev[0] != curr[0] or prev[2] <= curr[1] for prev, curr in zip(rows, rows[1:])
    )
    pattern = regex.compile(rf"(?<!{WORD})\p{{Lu}}{WORD}*(?: \p{{Lu}}{WORD}*)+")
    baseline = [
        (key, *m.span()) for key, text in essays.items() for m in pattern.finditer(text)
    ]
    spans, (metrics,) = [row[:3] for row in rows], report(
        output, "reports/unlisted_names"
    )
    assert f1(spans) >= 1.5 * f1(baseline) and float(metrics["f1"]) == pytest.approx(
        f1(spans)
    )

    inference_ids = annotations.keys() & {
        r["response_id"] for r in data.rows("responses", data_split="inference")
    }
    cue_spans = as_tuples(wording.learn_name_recognizer(spark, data.path))
    listed_spans = [
        row[:3] for row in as_tuples(wording.find_listed_names(spark, data.path))
    ]
    assert f1(spans, inference_ids) > f1(cue_spans, inference_ids)
    assert f1(spans + listed_spans, inference_ids, excluded=()) > f1(
        cue_spans, inference_ids, excluded=()
    )


def test_word_features_match_with_and_without_broadcast(spark, data, request):
    texts = [*list(get_raw_essays(data).items())[-60:], (1, ""), (2, "?!")]
    essays_df = create_small_df(spark, texts, "response_id bigint, text string")
    names_df = create_small_df(spark, zip(ReferencePhraser(data).names), "name string")
    expected = as_tuples(
        name_tagger.extract_word_features(essays_df, build_name_table(names_df))
    )
    request.getfixturevalue("little_broadcast")
    assert_rows_equal(
        name_tagger.extract_word_features(essays_df, build_name_table(names_df)),
        expected,
    )


def test_distributed_usage_lookup_uses_only_capitalised_words(spark):
    texts = [
        "we met at Oak Hill and went home",
        "no name stands here",
        "",
        "Oak Hill, at last",
    ]
    lookup_keys = name_tagger._usage_keys(pa.array(texts))
    assert [len(keys) for keys in lookup_keys.to_pylist()] == [5, 0, 0, 3]

    essays_df = create_small_df(
        spark, enumerate(3 * texts), "response_id bigint, text string"
    )
    empty_spans = (
        "cast(array() AS array<struct<start_char: int, end_char: int>>) AS spans"
    )
    annotated_df = essays_df.selectExpr("*", empty_spans)
    usage_df = name_tagger.count_usage(essays_df)
    expected_df = name_tagger.extract_features_from_spans(
        annotated_df, SideTable.of(usage_df)
    )
    assert_rows_equal(
        name_tagger.extract_features_from_spans(
            annotated_df, DistributedSideTable(usage_df)
        ),
        as_tuples(expected_df),
    )


def test_batch_tokenisation_matches_per_text_tokenisation():
    texts = [f"Text {n} of É_{n}, SAID we. " * (n % 4 * 500) for n in range(24)]
    per_text = (Words.of(pa.array([text])) for text in texts)
    reindexed = [
        words._replace(owner=words.owner + n) for n, words in enumerate(per_text)
    ]
    for actual, expected in zip(
        Words.of(pa.array(texts)), zip(*reindexed), strict=True
    ):
        assert np.array_equal(actual, np.concatenate(expected))
