"""Tests for BM25 search against brute-force scoring of every query-document pair."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from themeloom.functions.sparse import SparseRows
from themeloom.llm import jobs, jobs_sql
from themeloom.llm.ball_tree import BallTree, TopLists
from themeloom.llm.lexical_search import BM25Params, SearchLimits, search_documents
from themeloom.runtime import create_small_df

QUERY_SCHEMA = "item_id bigint, text string"


def extract_terms(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def reference_bm25_search(documents, queries, top_k=10, k1=8, b=90):
    term_freqs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in documents
        if extract_terms(text)
    ]
    total_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freq = Counter(t for _, tf in term_freqs for t in tf)
    query_terms = defaultdict(set)
    for item_id, text in queries:
        query_terms[item_id].update(extract_terms(text))

    def score_term(term, tf):
        idf = math.floor(
            1000 * math.log((2 * len(term_freqs) + 2) / (2 * doc_freq[term] + 1))
        )
        length_norm = 100 - b + b * tf.total() * len(term_freqs) // total_terms
        return idf * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))

    for item_id, terms in query_terms.items():
        scores = (
            (-sum(score_term(t, tf) for t in terms & tf.keys()), doc_id)
            for doc_id, tf in term_freqs
        )
        matches = sorted(row for row in scores if row[0] and row[1] is not None)
        for rank, (score, doc_id) in enumerate(matches[:top_k], 1):
            yield item_id, rank, doc_id, -score


def to_sparse_rows(matrix):
    rows, columns = np.nonzero(matrix)
    return SparseRows.of(rows, columns, matrix[rows, columns], len(matrix))


def test_job_matches_reference_sql(spark, corpus):
    assert_rows_equal(
        jobs.search_benchmark(spark, corpus.path), corpus.sql(jobs_sql.TOP_MATCHES_SQL)
    )


@pytest.mark.parametrize(
    "results, scoring, sizes",
    [
        (10, BM25Params(), SearchLimits()),
        (3, BM25Params(12, 75), SearchLimits(2500, 300, 2)),
    ],
)
def test_edge_case_rows_and_ties_match_reference_ranking(
    spark, results, scoring, sizes
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 5 + seed) for seed in range(90)),
        generate_text(0, 100_000),
    ]
    documents = [*enumerate(texts), *((500 - n, "tied x_y") for n in range(30))]
    documents += [(None, "one two"), (-1, "One"), (-1, "One")]
    queries = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "TIED",
                "y",
                "absent",
                *(generate_text(n, 12) for n in range(9)),
            ]
        )
    ]
    queries += [(None, "one"), (None, "two"), (7, "TIED")]
    result_df = search_documents(
        with_conflicting_columns(
            create_small_df(spark, documents, DOCUMENT_SCHEMA), "terms score item_id"
        ),
        with_conflicting_columns(
            create_small_df(spark, queries, QUERY_SCHEMA), "term block rank doc_id"
        ),
        results,
        scoring,
        sizes,
    )
    assert_rows_equal(
        result_df, reference_bm25_search(documents, queries, results, *scoring)
    )


@pytest.mark.parametrize(
    "texts, asked", [([], ["a"]), (["a"], []), ([None, "?"], ["a", None])]
)
def test_returns_no_rows_when_documents_or_queries_have_no_terms(spark, texts, asked):
    queries_df = create_small_df(spark, enumerate(asked), QUERY_SCHEMA)
    result_df = search_documents(make_documents_df(spark, texts), queries_df)
    assert (
        result_df.columns == ["item_id", "rank", "doc_id", "score"]
        and result_df.isEmpty()
    )


@pytest.mark.parametrize("rows", [1, 2, 3, 17, 640])
def test_ball_tree_search_is_exact_and_prunes_unrelated_topics(rows):
    rng = np.random.default_rng(rows)
    topics = np.repeat(np.eye(16, dtype=np.int64), 6, axis=1)
    vectors = topics[np.arange(rows) % 16] * rng.integers(9 * 10**9, 10**10, (rows, 96))
    ids = rng.permutation(rows)
    top_hits = TopLists.empty(16, 5)
    num_scored = BallTree(to_sparse_rows(vectors), ids, 96, leaf_size=5).search(
        to_sparse_rows(topics), top_hits
    )
    for query, scores, doc_ids in zip(topics, *top_hits):
        expected = sorted(
            (-score, doc) for score, doc in zip(vectors @ query, ids) if score
        )[:5]
        assert [
            (-score, doc) for score, doc in zip(scores, doc_ids) if score
        ] == expected
    assert num_scored < 16 * 128 / 4


def test_tight_upper_bound_is_not_rounded_below_score():
    for value in (1, 3, 10**10 + 7, 2**40 + 1):
        vectors = np.array([[value] * 7, [3 * value] * 7])
        tree = BallTree(to_sparse_rows(vectors), np.arange(2), 7)
        (bound,) = tree.bounds(to_sparse_rows(np.ones((1, 7), int)), np.array([1]))
        assert 21 * value <= bound <= 21 * value * (1 + 1e-6) + 1
