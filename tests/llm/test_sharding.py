"""Test the shard lookup table and shard assignment."""

from collections import Counter

import pytest
import xxhash

from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import as_tuples, assert_rows_equal
from themeloom.llm import jobs
from themeloom.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    build_lookup_table,
    write_shards,
)
from themeloom.runtime import create_small_df


def hash_to_slot(key, table_size):
    digest = xxhash.xxh64_digest(key.to_bytes(8, "little", signed=True), 42)
    return int.from_bytes(digest, signed=True) % table_size


@pytest.mark.parametrize(
    ("shards", "size"), [(1, 2), (7, 7), (10, 1009), (64, TABLE_SIZE)]
)
def test_slots_are_evenly_distributed_across_shards(shards, size):
    slot_counts = Counter(build_lookup_table(shards, size))
    assert (
        set(slot_counts) == set(range(shards))
        and max(slot_counts.values()) - min(slot_counts.values()) <= 1
    )


@pytest.mark.parametrize("changed", [range(65), set(range(64)) - {17}])
def test_adding_or_removing_a_shard_reassigns_few_slots(changed):
    num_reassigned = sum(
        a != b for a, b in zip(build_lookup_table(64), build_lookup_table(changed))
    )
    assert num_reassigned < 2 * TABLE_SIZE / 64


@pytest.mark.parametrize(("shards", "size"), [(4, 100), (4, 1), (0, 7), (8, 7)])
def test_rejects_invalid_shard_count_or_table_size(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_job_assigns_shards_by_lookup_table_and_writes_all_documents(
    spark, corpus, tmp_path
):
    table = build_lookup_table(jobs.SHARDS)
    rows = corpus.rows("documents")
    slots = [hash_to_slot(row["doc_id"], TABLE_SIZE) for row in rows]
    expected = [(*row.values(), slot, table[slot]) for row, slot in zip(rows, slots)]
    sharded = jobs.shard_documents(spark, corpus.path)
    assert not uses_python_udf(sharded)
    assert_rows_equal(sharded, expected)
    assert_rows_equal(write_shards(sharded, str(tmp_path / "shards")), expected)
    assert len(list(tmp_path.glob("shards/shard=*"))) == jobs.SHARDS


def test_edge_case_rows_and_empty_input(spark, tmp_path):
    rows = [
        (doc_id, text)
        for doc_id in (None, -1, 3, 3)
        for text in [*EDGE_CASE_TEXTS, generate_text(1, 50_000)]
    ]
    documents = with_conflicting_columns(
        create_small_df(spark, rows, DOCUMENT_SCHEMA), "slot SHARD"
    )
    sharded = assign_shards(documents, 5, table_size=101)
    assert sharded.columns == ["doc_id", "text", "odd.`name", "slot", "shard"]
    assert_rows_equal(sharded.select("doc_id", "text"), rows)
    assignments = as_tuples(sharded.select("doc_id", "shard").distinct())
    assert len(assignments) == 3 and all(0 <= shard < 5 for _, shard in assignments)
    empty_df = assign_shards(
        create_small_df(spark, [], DOCUMENT_SCHEMA), 5, table_size=101
    )
    assert write_shards(empty_df, str(tmp_path / "none")).count() == 0
