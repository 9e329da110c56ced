"""Tests for near-duplicate embedding detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from tests.llm.brute_force import find_component_roots
from tests.llm.samples import with_conflicting_columns
from tests.support import as_tuples, assert_rows_equal
from themeloom.llm import jobs
from themeloom.llm.embedding_dedup import LshConfig, find_embedding_groups
from themeloom.llm.vector_sketches import Sketcher
from themeloom.runtime import materialize, create_small_df

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def make_embeddings_df(spark, vectors):
    return materialize(
        create_small_df(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    )


def brute_force_groups(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    roots = find_component_roots(np.argwhere(adjacency).tolist())
    return [
        (i, adjacency[i].sum() - 1, roots[i], roots[i] == i)
        for i in range(len(vectors))
    ]


def make_vectors_at_cosine(vectors, cosine, rng):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_correlated_vectors(rng, num_rows, dim):
    """Generate unit vectors with a mean pairwise cosine similarity of about 0.7."""
    vectors = math.sqrt(0.7 / 0.3) + rng.normal(size=(num_rows, dim))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_job_matches_brute_force(spark, corpus):
    vectors = np.array([row["embedding"] for row in corpus.rows("embeddings")])
    result_df = jobs.group_similar_embeddings(spark, corpus.path)
    assert result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert_rows_equal(result_df, brute_force_groups(vectors))


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(1)
    above, below = rng.normal(size=(2, 800, 64))
    neighbours = make_vectors_at_cosine(above, 0.900001, rng), make_vectors_at_cosine(
        below, 0.899999, rng
    )
    vectors = np.vstack([above, neighbours[0], below, neighbours[1]])
    n_links = np.array(
        sorted(as_tuples(find_embedding_groups(make_embeddings_df(spark, vectors))))
    )[:, 1]
    assert (
        n_links[:1600].mean() > 0.97 and n_links.max() == 1 and not n_links[1600:].any()
    )


@pytest.mark.parametrize("sample_rows", [0, 1024])
def test_links_are_counted_once_in_dense_duplicate_clusters(spark, sample_rows):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(2, 32))
    tight = centres[0] + rng.normal(scale=0.03, size=(300, 32))
    border = centres[0] + rng.normal(scale=0.35, size=(60, 32))
    loose = centres[1] + rng.normal(scale=0.3, size=(150, 32))
    duplicates = np.vstack([tight[:40], loose[[0] * 30]])
    noise = rng.normal(size=(99, 32))
    vectors = rng.permutation(np.vstack([tight, border, loose, duplicates, noise]))
    config = LshConfig(recall=1 - 1e-7, block_rows=64, sample_rows=sample_rows)
    assert_rows_equal(
        find_embedding_groups(make_embeddings_df(spark, vectors), search=config),
        brute_force_groups(vectors),
    )


def test_handles_edge_case_vectors_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = list(enumerate(invalid_vectors * 2, start=100))
    rows += [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1e300, 1e299]), (3, [1e-300, 0.0])]
    rows += [(4, [1.0, 0.0, 0.0]), (5, [-1.0, 0.0]), (None, [1.0, 0.0])]
    embeddings_df = with_conflicting_columns(
        create_small_df(spark, rows, EMBEDDING_SCHEMA), "id vector digest kept"
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(100, 112), 4, 5, None]]
    expected += [(1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (3, 3, 1, False)]
    assert_rows_equal(find_embedding_groups(embeddings_df), expected)
    assert (
        find_embedding_groups(create_small_df(spark, [], EMBEDDING_SCHEMA)).count() == 0
    )


@pytest.mark.parametrize("rows", [0, 500, 10**6, 10**10])
def test_lsh_parameters_meet_target_recall_at_any_row_count(rows):
    tables, bits = LshConfig().shape(rows)
    assert (1 - (1 - math.acos(0.9) / math.pi) ** bits) ** tables <= 0.01


def test_correlated_vectors_use_more_hyperplanes_at_same_recall():
    num_rows = 10**7
    collision_prob = 1 - math.acos(0.7) / math.pi
    tables, bits = LshConfig().shape(num_rows, [0.7])
    assert (1 - (1 - math.acos(0.9) / math.pi) ** bits) ** tables <= 0.01
    assert (
        num_rows * collision_prob**bits < 2000 and tables * collision_prob**bits < 0.1
    )


def test_recall_on_correlated_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = make_correlated_vectors(rng, 5000, 96)
    vectors = np.vstack(
        [vectors, make_vectors_at_cosine(vectors[:1000], 0.900001, rng)]
    )
    n_links = np.array(
        sorted(as_tuples(find_embedding_groups(make_embeddings_df(spark, vectors))))
    )[:, 1]
    expected = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    assert (n_links <= expected).all() and n_links.sum() > 0.95 * expected.sum()


@pytest.mark.parametrize("width", [48, 768])
def test_sketch_filter_has_no_false_negatives_and_few_false_positives(width):
    rng = np.random.default_rng(4)
    vectors = make_correlated_vectors(rng, 600, width)
    sketcher = Sketcher.fit([vectors], 0.9, seed=0)
    is_candidate = sketcher.near(
        sketcher.sketch(vectors),
        sketcher.sketch(make_vectors_at_cosine(vectors, 0.9, rng)),
    )
    assert is_candidate.diagonal().all() and is_candidate.sum() < 1.2 * len(vectors)
