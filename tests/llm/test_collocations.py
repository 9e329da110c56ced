"""Tests for collocation mining against brute-force n-gram counts."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal
from themeloom.llm import collocations, jobs, jobs_sql, phrase_counts
from themeloom.llm.collocations import MiningConfig, mine_collocations
from themeloom.llm.phrase_counts import count_phrases, partition_prefixes
from themeloom.llm.suffix_tree import Suffixes
from themeloom.runtime import create_small_df

TEXT_SCHEMA = "lang string, text string"
ROWS = [
    *(
        (lang, text)
        for lang in ("en", None, "und", "", "a b")
        for text in EDGE_CASE_TEXTS * 3
    ),
    *(
        ("en" if seed % 3 else "fr", generate_text(seed % 25, 300))
        for seed in range(40)
    ),
    ("en", "ho " * 20_000),
    ("en", "New\tYork  City; new york. NEW YORK times\x0bnew\ryork," * 12),
]


def reference_ngram_counts(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:end])
                    ] += 1
    return counts


def reference_collocations(rows, config):
    freq = reference_ngram_counts(rows, config.max_words)
    candidates = {
        key: n for key, n in freq.items() if len(key[1]) > 1 and n >= config.min_count
    }
    subsumed = {
        (lang, words[i:j])
        for (lang, words), n in candidates.items()
        for i in range(len(words))
        for j in range(i + 2, len(words) + 1)
        if j - i < len(words)
        and 100 * n >= config.absorbed_percent * freq[lang, words[i:j]]
    }
    scored = []
    for (lang, words), n in candidates.items():
        splits = [
            (freq[lang, words[:k]], freq[lang, words[k:]]) for k in range(1, len(words))
        ]
        left, right = min(
            splits, key=lambda split: 10**6 * n * n // (split[0] * split[1])
        )
        if (lang, words) not in subsumed:
            score = 10**6 * n * n // (left * right)
            scored.append(
                (lang, " ".join(words), n, left, right, freq[lang, ()], score)
            )
    ranks = Counter()
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        if ranks[lang] <= config.per_language:
            yield lang, ranks[lang], *rest


def test_job_matches_reference_sql(spark, corpus):
    assert_rows_equal(
        jobs.list_collocations(spark, corpus.path),
        corpus.sql(jobs_sql.COLLOCATIONS_SQL),
    )


@pytest.mark.parametrize("budget", [8, 400, 10**6])
def test_counts_are_exact_at_any_prefix_split_depth(spark, budget):
    counts_df = count_phrases(
        create_small_df(spark, ROWS, TEXT_SCHEMA).repartition(4), 3, 6, budget
    )
    expected = reference_ngram_counts(ROWS, 3).items()
    assert_rows_equal(
        counts_df,
        [(lang, " ".join(words), n) for (lang, words), n in expected if n >= 6],
    )


@pytest.mark.parametrize("coded", [0, 20])
def test_counts_are_exact_with_small_encoding_dictionary(spark, monkeypatch, coded):
    monkeypatch.setattr(phrase_counts, "_CODED_WORDS", coded)
    counts_df = count_phrases(
        create_small_df(spark, ROWS, TEXT_SCHEMA).repartition(4), 3, 2, 400
    )
    expected = reference_ngram_counts(ROWS, 3).items()
    assert_rows_equal(
        counts_df,
        [(lang, " ".join(words), n) for (lang, words), n in expected if n >= 2],
    )


def test_only_most_frequent_short_words_are_dictionary_encoded(spark, monkeypatch):
    monkeypatch.setattr(phrase_counts, "_CODED_WORDS", 3)
    text = f"{'x' * 33} " * 9 + "the " * 8 + "of " * 4 + "rare words"
    plan = partition_prefixes(create_small_df(spark, [("en", text)], TEXT_SCHEMA), 3)
    assert plan.common.to_pylist() == ["", "of", "the"]


def test_edge_case_rows_match_reference(spark):
    docs_df = with_conflicting_columns(
        create_small_df(spark, ROWS, TEXT_SCHEMA), "phrase a words group n"
    )
    config = MiningConfig(min_count=3)
    assert_rows_equal(
        mine_collocations(docs_df, config, 500), reference_collocations(ROWS, config)
    )


def test_longer_phrases_and_small_top_k_without_broadcast(spark, little_broadcast):
    config = MiningConfig(max_words=4, min_count=2, absorbed_percent=80, per_language=7)
    result_df = mine_collocations(
        create_small_df(spark, ROWS, TEXT_SCHEMA), config, 500
    )
    assert_rows_equal(result_df, reference_collocations(ROWS, config))


def test_prefix_groups_stay_within_budget_on_skewed_text(spark):
    texts = [generate_text(seed, 500).replace(" ", " the ") for seed in range(20)]
    plan = partition_prefixes(
        create_small_df(spark, [("en", t) for t in texts], TEXT_SCHEMA), 3, 1000
    )
    suffixes = Suffixes.of_texts(pa.array(["en"] * 20), pa.array(texts), 3)
    group_sizes = np.bincount(plan.groups_of(suffixes))
    assert len(plan.split) and group_sizes.max() <= 1000 and group_sizes.mean() > 450


def test_scores_are_exact_when_products_exceed_64_bits(spark, monkeypatch):
    freq = 10**15 + 1
    left = 3 * 10**15 + 3
    right = 10**15 + 2
    counts = [
        ("en", "", 10**16),
        ("en", "x", left),
        ("en", "y", right),
        ("en", "x y", freq),
    ]
    counts_df = create_small_df(
        spark, counts, "lang string, phrase string, frequency bigint"
    )
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts_df)
    assert mine_collocations(counts_df).first().score == 10**6 * freq * freq // (
        left * right
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " .")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert mine_collocations(create_small_df(spark, rows, TEXT_SCHEMA)).isEmpty()


def test_candidates_are_not_exploded_twice_when_counts_exceed_broadcast_threshold(
    spark, little_broadcast, monkeypatch, capsys
):
    rows = [("en", "red hot pepper. red wine. " * 10)]
    counts = [
        (lang, " ".join(words), n)
        for (lang, words), n in reference_ngram_counts(rows, 3).items()
    ]
    counts_df = create_small_df(
        spark, counts, "lang string, phrase string, frequency bigint"
    )
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts_df)
    result_df = mine_collocations(counts_df)
    result_df.explain()
    assert capsys.readouterr().out.count("Generate explode(sequence") <= 1
    assert_rows_equal(result_df, reference_collocations(rows, MiningConfig()))
