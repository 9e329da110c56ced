"""Test sharding, line rules, quality scores and packing against independent reference implementations."""

import hashlib
import itertools
import re
from collections import Counter
from functools import cache

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal
from themeloom.llm.line_rules import (
    BOILERPLATE_PHRASES,
    MENU_ITEMS,
    SEPARATORS,
    apply_line_rules,
)
from themeloom.llm.packing_plan import plan_packing
from themeloom.llm.quality_classifier import (
    QualityModel,
    TrainingConfig,
    classify_quality,
)
from themeloom.llm.sharding import assign_shards

SENTENCE_END = re.compile(r"""[.!?…؟।]["'”’»)\]]*(?:[ \t\f\r]|\Z)|[。！？]""")


def reference_shard_table(shards, size):
    preferences, table = {}, [None] * size
    for shard in shards:
        digest = hashlib.sha256(b"%d" % shard).hexdigest()
        offset, step = int(digest[:16], 16), int(digest[16:32], 16) % (size - 1) + 1
        preferences[shard] = [(offset + step * i) % size for i in range(size)]
    for i in range(size):
        shard = shards[i % len(shards)]
        table[[slot for slot in preferences[shard] if table[slot] is None][0]] = shard
    return table


def test_shard_assignment_matches_reference_lookup_table(spark):
    shards, size = [0, 1, 2, 5, 8], 251
    table = reference_shard_table(shards, size)
    hashes = (xxhash.xxh64_digest(key.to_bytes(8, "little"), 42) for key in range(2000))
    slots = [int.from_bytes(digest, signed=True) % size for digest in hashes]
    sharded = assign_shards(spark.range(2000), shards, "id", size)
    assert_rows_equal(
        sharded, [(key, slot, table[slot]) for key, slot in enumerate(slots)]
    )


def fails_line_rules(line, previous_lines):
    words = split_words(line)
    normalized = re.sub(r"^[\W_]+|[\W_]+$", "", line).lower()
    num_separators = sum(word in SEPARATORS for word in words)
    num_symbols = sum(character in "#*$%&|<>!" for character in line)
    sentence_ends = [match.end() for match in SENTENCE_END.finditer(line)]
    sentences = [
        line[a:b] for a, b in itertools.pairwise([0, *sentence_ends, len(line)])
    ]
    boilerplate_chars = sum(
        len(s) for s in sentences if any(p in s.lower() for p in BOILERPLATE_PHRASES)
    )
    return bool(words) and (
        normalized in MENU_ITEMS
        or (num_separators > 1 and num_separators > 0.2 * len(words))
        or line in previous_lines
        or (
            boilerplate_chars > 0
            and (len(words) <= 30 or boilerplate_chars > 0.4 * len(line))
        )
        or len(words) > 150 * len(sentence_ends)
        or (num_symbols > 2 and num_symbols > len(words) / 2)
    )


def reference_clean_lines(text):
    lines = (text or "").split("\n")
    words = split_words(text)
    clean_text = "\n".join(
        line for i, line in enumerate(lines) if not fails_line_rules(line, lines[:i])
    )
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    within_max_loss = 2 * len("".join(split_words(clean_text))) >= len("".join(words))
    return (
        clean_text,
        len(repeated_positions),
        base_failed,
        within_max_loss and not base_failed,
    )


def test_line_cleaning_matches_reference(spark, corpus):
    noisy_lines = [
        "Home",
        "a | b | c.",
        "We use cookies.",
        "No end",
        "Wow!!! $$$",
        "Again.",
        "Again.",
    ]
    texts = [*EDGE_CASE_TEXTS, *(row["text"] for row in corpus.rows("documents"))]
    texts += [
        "\n".join([generate_text(num_words, num_words), *noisy_lines * 2])
        for num_words in range(10, 200, 10)
    ]
    cleaned = apply_line_rules(make_documents_df(spark, texts))
    actual = cleaned.select(
        "doc_id", "clean_text", "n_repeat_words", "base_failed", "kept"
    )
    assert_rows_equal(
        actual,
        [(doc_id, *reference_clean_lines(text)) for doc_id, text in enumerate(texts)],
    )


def reference_mix_hash(value):
    value %= 2**64
    value = (value ^ value >> 32) * 0xD6E8FEB86659FD93 % 2**64
    return value ^ value >> 32


def reference_text_hash(text):
    return reference_mix_hash(
        sum(byte * 0x9E3779B97F4A7C15**i for i, byte in enumerate(text.encode()))
    )


def reference_quality_score(model, text):
    words = [f"<{word}>" for word in split_words(text)]
    features = [reference_mix_hash(reference_text_hash(word)) for word in words]
    for word, size in itertools.product(words, (3, 4)):
        features += [
            reference_text_hash(word[i : i + size]) for i in range(len(word) - size + 1)
        ]
    for left, right in itertools.pairwise(words):
        features.append(
            0
            if left == right
            else reference_mix_hash(
                reference_text_hash(left)
                + reference_mix_hash(reference_text_hash(right))
            )
        )
    vectors = model.vectors[[feature % len(model.vectors) for feature in features]]
    exp_logits = np.exp(
        model.output @ (vectors.sum(axis=0) / max(len(features), 1)) + model.bias
    )
    return float(exp_logits[1] / exp_logits.sum())


def test_quality_score_is_softmax_of_mean_ngram_embedding(spark):
    rng = np.random.default_rng(0)
    shapes = ((1000, 8), (2, 8), 2)
    model = QualityModel(
        TrainingConfig(buckets=1000), *(rng.normal(size=shape) for shape in shapes)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "so so so",
        *(generate_text(num_words, num_words) for num_words in (1, 2, 7, 300)),
    ]
    scores = classify_quality(make_documents_df(spark, texts), model).select(
        "doc_id", "score"
    )
    assert_rows_equal(
        scores,
        [
            (doc_id, reference_quality_score(model, text))
            for doc_id, text in enumerate(texts)
        ],
    )


def planned_sequence_lengths(lengths, capacity, **planner_kwargs):
    loads = Counter()
    for step in plan_packing(Counter(lengths), capacity, **planner_kwargs):
        for chunk_index in range(step.pieces):
            loads[step.first_sequence + chunk_index // step.per_sequence] += step.length
    return sorted(loads.values())


@given(st.lists(st.integers(1, 40), max_size=120))
def test_small_chunk_packing_matches_best_fit_decreasing(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max((load for load in loads if load + length <= 40), default=0)
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    assert planned_sequence_lengths(lengths, 40, large_share=1) == sorted(loads)


@cache
def fewest_sequences(lengths, capacity, loads=()):
    """Return the minimum sequence count by exhaustive search over chunk assignments."""
    if not lengths:
        return len(loads)
    candidates = (
        tuple(sorted([*loads[:i], load + lengths[0], *loads[i + 1 :]]))
        for i, load in enumerate([*loads, 0])
        if load + lengths[0] <= capacity
    )
    return min(
        fewest_sequences(lengths[1:], capacity, candidate) for candidate in candidates
    )


@pytest.mark.parametrize("shortest", [1, 14])
def test_packing_is_within_one_sequence_of_optimal(shortest):
    cases = (
        np.random.default_rng(shortest).integers(shortest, 41, size=(60, 9)).tolist()
    )
    optimality_gaps = [
        len(planned_sequence_lengths(case, 40)) - fewest_sequences(tuple(case), 40)
        for case in cases
    ]
    assert set(optimality_gaps) <= {0, 1} and sum(optimality_gaps) <= 0.1 * len(cases)
