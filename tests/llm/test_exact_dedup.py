"""Tests for exact deduplication against an in-memory dictionary of digests."""

import hashlib
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from themeloom.llm import jobs, jobs_sql
from themeloom.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from themeloom.runtime import create_small_df

LONG_TEXT = generate_text(1, 200_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a b",
    "a\t\r\n b",
    "a\x0bb",
    " a b",
    "a b ",
    "a b",
    "A b",
    " ",
]
ROWS = [
    *enumerate(
        [
            *TEXTS,
            LONG_TEXT,
            LONG_TEXT + "!",
            LONG_TEXT.replace(" ", "  "),
            *reversed(TEXTS),
        ]
    ),
    *[(-5, "again")] * 3,
    *[(None, "one"), (None, "no id"), (None, "no  id"), (3, "an id twice")],
]


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex.open(spark, str(tmp_path / "it's an index"), buckets=4)


def reference_dedup(rows, known_digests):
    """Yield the expected deduplication result for each row of a batch, updating ``known_digests``."""
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    normalised = (re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text in rows)
    digests = [hashlib.sha256(text.encode()).digest() for text in normalised]
    group_sizes, seen = Counter(digests), set()
    for (doc_id, _), digest in zip(rows, digests):
        keep_id = known_digests.setdefault(digest, doc_id)
        yield doc_id, keep_id, group_sizes[
            digest
        ], keep_id == doc_id and digest not in seen, digest
        seen.add(digest)


def test_job_matches_reference_sql(spark, corpus):
    result_df = jobs.flag_exact_duplicates(spark, corpus.path)
    assert_rows_equal(result_df, corpus.sql(jobs_sql.EXACT_DUPLICATES_SQL))
    assert not uses_python_udf(result_df)


@pytest.mark.parametrize("waves", [1, 3])
def test_edge_case_rows_match_reference_for_any_wave_count(spark, index, waves):
    docs_df = create_small_df(spark, ROWS, DOCUMENT_SCHEMA).repartition(3)
    conflicting_df = with_conflicting_columns(
        docs_df, "digest row_no keep_id kept salt"
    )
    assert_rows_equal(
        find_exact_duplicate_groups(conflicting_df, index, waves),
        reference_dedup(ROWS, {}),
    )


def test_index_survives_drop_table_and_batch_replay_is_idempotent(spark, tmp_path):
    first = [(7, "old"), (8, "old"), (9, "also old")]
    second = [(1, "old"), (3, "new"), (2, "new")]
    known_digests = {}
    for batch, buckets in [(first, 4), (second, 9), (second, 9), (first, 2)]:
        index = DigestIndex.open(spark, str(tmp_path), buckets)
        result_df = find_exact_duplicate_groups(
            create_small_df(spark, batch, DOCUMENT_SCHEMA), index
        )
        assert_rows_equal(result_df, reference_dedup(batch, known_digests))
        assert_rows_equal(index.entries(), known_digests.items())
        assert index.buckets == 4
        spark.sql(f"DROP TABLE {index.table}")


def test_rerun_recovers_from_failure_between_waves(spark, index, monkeypatch):
    rows = [(n, str(n % 30)) for n in range(40)]
    original_add = DigestIndex.add

    def add_then_fail(self, entries):
        original_add(self, entries)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DigestIndex, "add", add_then_fail)
        find_exact_duplicate_groups(
            create_small_df(spark, rows, DOCUMENT_SCHEMA), index
        )
    assert 0 < index.entries().count() < 30
    result_df = find_exact_duplicate_groups(
        create_small_df(spark, rows, DOCUMENT_SCHEMA), index
    )
    assert_rows_equal(result_df, reference_dedup(rows, {}))


def test_rebucketed_copy_preserves_index_state(spark, index, tmp_path):
    first = [(n, str(n)) for n in range(99)]
    second = [(-1, "5"), (-2, "new")]
    known_digests = {}
    result_df = find_exact_duplicate_groups(
        create_small_df(spark, first, DOCUMENT_SCHEMA), index
    )
    assert_rows_equal(result_df, reference_dedup(first, known_digests))
    for _ in range(2):
        rebucketed = index.copy_to(str(tmp_path / "larger"), buckets=6)
        assert len(list(tmp_path.glob("larger/*.parquet"))) == 6
    result_df = find_exact_duplicate_groups(
        create_small_df(spark, second, DOCUMENT_SCHEMA), rebucketed
    )
    assert_rows_equal(result_df, reference_dedup(second, known_digests))
    assert_rows_equal(rebucketed.entries(), known_digests.items())
    assert index.entries().count() == len(first)


def test_index_is_bucketed_sorted_and_not_shuffled_in_join(spark, tmp_path):
    index = DigestIndex.open(spark, str(tmp_path), buckets=4)
    result_df = find_exact_duplicate_groups(
        make_documents_df(spark, map(str, range(400))), index, waves=2
    )
    parts = [
        pq.read_table(part)["digest"].to_pylist() for part in tmp_path.glob("*.parquet")
    ]
    assert len(parts) == 2 * 4 and all(part == sorted(part) for part in parts)
    digests_df = spark.createDataFrame(result_df.select("digest").toArrow())
    plan = index.unseen(digests_df)._jdf.queryExecution().executedPlan().toString()
    assert re.search("SortMergeJoin .* LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_drop_duplicates_keeps_one_row_per_text_and_preserves_columns(spark, index):
    docs_df = with_conflicting_columns(
        create_small_df(spark, ROWS, DOCUMENT_SCHEMA), "digest stays kept"
    )
    deduped_df = drop_exact_duplicates(docs_df, index)
    assert deduped_df.columns == docs_df.columns
    expected = [(row[0], "mine") for row in reference_dedup(ROWS, {}) if row[3]]
    assert_rows_equal(deduped_df.select("doc_id", "digest"), expected)


def test_empty_batch_returns_no_rows(spark, index):
    assert find_exact_duplicate_groups(make_documents_df(spark, []), index).isEmpty()
    assert drop_exact_duplicates(make_documents_df(spark, []), index).isEmpty()
