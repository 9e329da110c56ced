"""Test SimHash fingerprints and near-duplicate groups against a brute-force all-pairs comparison."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.brute_force import find_component_roots
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import as_tuples, assert_rows_equal
from themeloom.llm import jobs
from themeloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from themeloom.llm.vantage_tree import (
    find_pairs_within_distance,
    build_hamming_edges,
    build_shard_trees,
    find_candidate_shards,
)
from themeloom.runtime import create_small_df


def reference_simhash(text, width=3):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    shingles = (" ".join(words[start : start + width]) for start in starts)
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def brute_force_close_pairs(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    distances = np.bitwise_count(fingerprints[:, None] ^ fingerprints)
    return set(map(tuple, np.argwhere(distances <= max_distance).tolist()))


def make_fingerprint_chains(count):
    """Generate fingerprint chains and one dense cluster by flipping up to five bits of earlier fingerprints."""
    rng = np.random.default_rng(3)
    fingerprints = rng.integers(2**64, size=count // 3, dtype=np.uint64).tolist()
    while len(fingerprints) < count:
        parent = (
            fingerprints[0]
            if len(fingerprints) % 2
            else fingerprints[rng.integers(len(fingerprints))]
        )
        flipped_bits = rng.choice(64, rng.integers(1, 6), replace=False)
        fingerprints.append(parent ^ sum(1 << int(bit) for bit in flipped_bits))
    return np.unique(np.array(fingerprints, np.uint64))


def test_job_matches_all_pairs_comparison(spark, corpus, tmp_path):
    rows = corpus.rows("documents")
    rows += [
        {"doc_id": -1 - row["doc_id"], "text": row["text"] + " Edited."}
        for row in rows[::3]
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    ids = [row["doc_id"] for row in rows]
    fingerprints = [reference_simhash(row["text"]) for row in rows]
    roots = find_component_roots(
        (ids[a], ids[b]) for a, b in brute_force_close_pairs(fingerprints, 3)
    )
    assert len(set(roots.values())) < len(set(fingerprints))
    actual = jobs.group_similar_documents(spark, str(tmp_path))
    assert actual.columns == ["doc_id", "fingerprint", "component_id"]
    assert_rows_equal(
        actual,
        [
            (doc_id, f"{value:016x}", roots[doc_id])
            for doc_id, value in zip(ids, fingerprints)
        ],
    )


@pytest.mark.parametrize("width", [1, 3, 5])
def test_edge_case_and_very_long_texts(spark, width):
    texts = [*EDGE_CASE_TEXTS, "a b c d", generate_text(1, 60_000)]
    documents = with_conflicting_columns(
        make_documents_df(spark, texts), "id fingerprint component_id"
    )
    actual = sorted(
        as_tuples(find_near_duplicate_groups(documents, shingle_words=width))
    )
    assert [value % 2**64 for _, value, _ in actual] == [
        reference_simhash(t, width) for t in texts
    ]
    assert [component for *_, component in actual] == [0, 0, 0, *range(3, len(texts))]


@pytest.mark.parametrize("reach", [0, 3, 6])
def test_vantage_tree_finds_all_pairs_within_distance(reach):
    fingerprints = make_fingerprint_chains(3000)
    actual = {
        pair
        for batch in find_pairs_within_distance(fingerprints, fingerprints, reach)
        for pair in zip(*batch)
    }
    assert actual == brute_force_close_pairs(fingerprints, reach)


def test_shards_are_balanced_and_mostly_pruned_by_triangle_inequality():
    fingerprints = np.random.default_rng(4).integers(
        2**64, size=50_000, dtype=np.uint64
    )
    for tree in build_shard_trees(fingerprints[:4096], 64)[0]:
        shard_sizes = [
            len(rows) for _, rows in find_candidate_shards(tree, fingerprints, 0)
        ]
        num_probes = sum(
            len(rows) for _, rows in find_candidate_shards(tree, fingerprints, 3)
        )
        assert (
            sum(shard_sizes) == len(fingerprints)
            and max(shard_sizes) < 2 * len(fingerprints) / 64
        )
        assert num_probes < len(shard_sizes) * len(fingerprints) / 10


def test_shards_are_balanced_when_fingerprints_share_upper_bits():
    fingerprints = np.unique(
        np.random.default_rng(5).integers(2**32, size=20_000, dtype=np.uint64)
    )
    for tree in build_shard_trees(fingerprints[::10], 16)[0]:
        assert (
            max(len(rows) for _, rows in find_candidate_shards(tree, fingerprints, 0))
            < len(fingerprints) / 8
        )


def test_connected_components_are_preserved_across_shard_boundaries(spark):
    fingerprints = make_fingerprint_chains(3000)
    df = create_small_df(
        spark, enumerate(fingerprints.view(np.int64)), "node bigint, fingerprint bigint"
    )
    edges = as_tuples(build_hamming_edges(df, len(fingerprints), 3, shard_rows=100))
    pairs = [(a, b) for a, b in brute_force_close_pairs(fingerprints, 3) if a != b]
    assert find_component_roots(edges) == find_component_roots(pairs)


def test_duplicate_rows_null_ids_and_empty_input(spark):
    first, second, third = (generate_text(seed, 300) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (7, first),
        (None, first),
        (None, second),
        (9, third),
    ]
    documents = create_small_df(spark, rows, DOCUMENT_SCHEMA)
    groups = find_near_duplicate_groups(documents).drop("fingerprint")
    assert_rows_equal(groups, [(5, 5), (5, 5), (7, 5), (None, 5), (None, None), (9, 9)])
    with_conflicts = with_conflicting_columns(documents, "document_key component_id")
    deduplicated = drop_near_duplicates(with_conflicts)
    assert deduplicated.columns == with_conflicts.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "text"), [(5, first), (None, second), (9, third)]
    )
    assert (
        drop_near_duplicates(create_small_df(spark, [], DOCUMENT_SCHEMA)).count() == 0
    )


def test_keeps_non_duplicate_row_when_rows_share_an_id(spark):
    duplicate, second, third = (generate_text(seed, 300) for seed in range(3))
    rows = [
        (3, duplicate),
        (5, duplicate),
        (5, second),
        (6, third),
        (6, duplicate),
        *[(7, duplicate)] * 2,
    ]
    documents = with_conflicting_columns(
        create_small_df(spark, rows, DOCUMENT_SCHEMA), "unseen rows row merit"
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "text"), [(3, duplicate), (5, second), (6, third)]
    )
