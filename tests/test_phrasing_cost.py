"""Tests that optimized phrasing steps match naive implementations. Texts are synthetic."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tests.support import assert_rows_equal
from themeloom.functions import tagging
from themeloom.operators import name_tagger
from themeloom.operators.lemmas import count_forms
from themeloom.operators.names import build_name_table
from themeloom.operators.pair_counts import choose_bucket_count
from themeloom.operators.phrase_mining import Counts
from themeloom.runtime import create_small_df

CONNECTORS = ["of", "the"]


def reference_counts(documents):
    counts = Counter()
    for line in (line for lines in documents for line in lines or () if line):
        tokens = line.split()
        word_indices = [i for i, token in enumerate(tokens) if token not in CONNECTORS]
        counts.update((tokens[i], None, None) for i in word_indices)
        for first, last in pairwise(word_indices):
            counts[tokens[first], " ".join(tokens[first + 1 : last]), tokens[last]] += 1
    return counts


@pytest.mark.parametrize("more_than", [0, 5])
def test_rare_entries_are_counted_but_not_stored(spark, many_partitions, more_than):
    documents = [
        [f"the art of the mind w{n} of", f"w{n % 7} é\nw{n % 8}"] for n in range(40)
    ]
    documents += [None, [], [None, "", "of the"], ["alone"]]
    df = create_small_df(
        spark, zip(documents), "sentence_lines array<string>"
    ).repartition(9)
    actual = Counts.of(df, CONNECTORS, more_than)
    expected = reference_counts(documents)
    assert actual.entries == len(expected)
    assert_rows_equal(
        actual.table, [(*entry, n) for entry, n in expected.items() if n > more_than]
    )


@pytest.mark.parametrize("documents", [[], [None], [["", "of the"]], [["alone"]]])
def test_documents_without_pairs_are_counted(spark, documents):
    df = create_small_df(spark, zip(documents), "sentence_lines array<string>")
    actual = Counts.of(df, CONNECTORS, 5)
    assert (actual.entries, actual.table.count()) == (
        len(reference_counts(documents)),
        0,
    )


def test_bucket_count_scales_with_input_partitions(spark):
    small_count, large_count = (
        choose_bucket_count(spark.range(1_000, numPartitions=n)) for n in (3, 30)
    )
    assert large_count == 10 * small_count


def test_shared_features_are_equivalent_to_per_token_features():
    rng, num_tokens = np.random.default_rng(0), 3_000
    model = 5 * rng.normal(size=(43, 3))
    features = rng.integers(40, size=(num_tokens, 2))
    shared = tagging.Shared(
        rng.integers(40, size=(9, 3)), rng.integers(7, size=num_tokens)
    )
    is_start = np.isin(np.arange(num_tokens), [0, 1, 4, 20, 2_990])
    tags = rng.integers(2, size=num_tokens)
    expanded_features = np.hstack([features, shared.features[shared.kinds]])

    def compute_gradient(*args):
        row_indices, gradient = tagging.likelihood_gradient(model, *args)
        return gradient[np.argsort(row_indices)]

    decoded_tags = tagging.viterbi_decode(model, features, is_start, shared)
    assert np.array_equal(
        decoded_tags, tagging.viterbi_decode(model, expanded_features, is_start)
    )
    actual = compute_gradient(features, is_start, tags, shared.within(slice(None)))
    assert np.isfinite(actual).all() and actual == pytest.approx(
        compute_gradient(expanded_features, is_start, tags)
    )


def test_shared_features_do_not_grow_with_repeated_text(spark):
    text = "We met Ann Lee at the Old Mill, in May. It was OK. " * 100
    essays_df = create_small_df(
        spark, [(1, text), (2, "")], "response_id bigint, text string"
    )
    names = build_name_table(create_small_df(spark, [("Ann Lee",)], "name string"))
    (batch,) = (
        name_tagger.extract_word_features(essays_df, names)
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    token_features, is_start, shared = name_tagger._build_features(batch)
    assert len(token_features) == len(shared.kinds) == 1_300 and is_start.sum() == 200
    assert len(shared.features) <= 13


def test_count_forms_normalizes_punctuation(spark):
    essays = [
        "Well-being, the owl's. Owl! (owl) - 12 a",
        "well_being -the- a.b",
        "",
        None,
    ]
    texts_df = create_small_df(spark, zip(essays), "text string")
    assert_rows_equal(
        count_forms(texts_df), [("well_being", 2), ("the", 2), ("owl", 3), ("ab", 1)]
    )
