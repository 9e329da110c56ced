"""Tests for the code paths used when tables are too large to broadcast or sort in one task."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from tests.support import as_tuples, assert_rows_equal
from themeloom.operators import ordering, sharing, side_table
from themeloom.operators.side_table import (
    DistributedSideTable,
    SideTable,
    BroadcastSideTable,
)
from themeloom.plans import (
    dictionary,
    phrases,
    phrasing,
    quality,
    scoring,
    themes,
    updating,
    wording,
)
from themeloom.runtime import create_small_df
from themeloom.streaming import documents


@pytest.mark.parametrize(
    "job",
    [
        phrasing.phrase_inference_responses,
        wording.find_listed_names,
        phrases.count_phrase_candidates,
        phrases.apply_saved_phrases,
        dictionary.unknown_term_rates,
        scoring.infer_topics,
        updating.update_saved_model,
        quality.model_perplexity,
        themes.centroid_distances,
        wording.lemma_sentences_learned_ends,
        documents.stream_emerging_terms,
    ],
)
def test_result_is_the_same_without_broadcasting(
    spark, data, request, monkeypatch, job
):
    broadcast_result = as_tuples(job(spark, data.path))
    request.getfixturevalue("little_broadcast")
    monkeypatch.setattr(side_table, "ROWS_PER_BLOCK", 37)
    assert_rows_equal(job(spark, data.path), broadcast_result)


def test_broadcast_limit_applies_to_rows_and_bytes(spark, little_broadcast):
    long_key_df = spark.range(1).select(lit("long" * 200).alias("key"))
    assert isinstance(SideTable.of(spark.range(4)), BroadcastSideTable)
    assert isinstance(SideTable.of(spark.range(5)), DistributedSideTable)
    assert isinstance(SideTable.of(long_key_df), DistributedSideTable)
    with pytest.raises(ValueError, match="more than 3 rows"):
        sharing.collect_bounded(spark.range(4), "numbers", limit=3)


def test_ordering_splits_skewed_group_across_partitions(spark, many_partitions):
    rows = [(0 if n % 5 else n % 3, n, n * 7919 % 101) for n in range(2_000)]
    df = create_small_df(spark, rows, "team int, id int, amount int")
    numbered_df = ordering.number_rows(df, ["team", "id"], "place", start=1)
    assert_rows_equal(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted(rows), 1)],
    )

    partitioned_df = ordering.range_partition_and_sort(df, ["team", "id"])
    assert partitioned_df.filter("team = 0").select("range_no").distinct().count() > 4
    totals_df = ordering.with_exclusive_running_total(
        partitioned_df, "team", "id", "amount", "before"
    ).select("id", "before")
    assert_rows_equal(
        totals_df,
        [(n, sum(a for t, _, a in rows[:n] if t == team)) for team, n, _ in rows],
    )

    positions_df = ordering.with_group_positions(df, "team", ["amount", "id"])
    quantiles_df = positions_df.groupBy("team").agg(
        ordering.interpolated_quantile("amount", 0.9)
    )
    assert_rows_equal(
        quantiles_df,
        [
            (k, float(np.quantile([a for t, _, a in rows if t == k], 0.9)))
            for k in range(3)
        ],
    )


def test_oversized_keys_are_not_broadcast_regardless_of_row_count(
    spark, little_broadcast
):
    df = spark.range(3).selectExpr(
        "repeat(string(id), 1 + id * 300) AS key", "100 AS uses"
    )
    assert_rows_equal(sharing.select_hot_keys(df, "uses"), [("0", 100)])
    assert_rows_equal(sharing.join_skewed(df.select("key"), df, ["key"], "uses"), df)


def test_large_matrices_are_summed_by_blockwise_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(sharing, "TASKS_PER_SUM", 2)
    width = 8_200

    def build_diagonal_matrix(batch):
        matrix = np.zeros((width, width), np.int8)
        matrix[batch["id"], batch["id"]] = 1
        return matrix

    df = spark.range(0, 3 * width, 100, numPartitions=3).selectExpr(
        f"id % {width} AS id"
    )
    total = sharing.sum_over_batches(df, build_diagonal_matrix, (width, width))
    assert total.trace() == total.sum() == 3 * width / 100 and total[8_100, 8_100] == 3


def test_top_per_group_supports_large_limits(spark):
    df = spark.range(5_000).selectExpr("id % 2 AS team", "id")
    top_df = ordering.top_per_group(df, ["team"], ["id"], 1_500, "place")
    assert_rows_equal(top_df, [(n % 2, n, n // 2 + 1) for n in range(3_000)])


@pytest.mark.parametrize(
    "make_table", [SideTable.of, DistributedSideTable], ids=["small", "large"]
)
def test_kernel_receives_all_rows_intact_in_size_bounded_batches(spark, make_table):
    def measure_batches(batches, _):
        for batch in batches:
            lengths = [len(text) for text in batch["text"].to_pylist()]
            yield pa.record_batch({"bytes": [batch.nbytes], "lengths": [lengths]})

    df = spark.range(0, 3000, 1, 1).selectExpr(
        "repeat('x', if(id = 7, 3000000, 2000)) AS text"
    )
    schema = "bytes bigint, lengths array<bigint>"
    lookup_keys = expr("array(0L)")
    batch_stats = (
        make_table(spark.range(1))
        .map(df, measure_batches, schema, "id", lookup_keys)
        .collect()
    )
    assert sorted(n for stats in batch_stats for n in stats.lengths) == [
        2000
    ] * 2999 + [3_000_000]
    assert [stats.lengths for stats in batch_stats if stats.bytes > 2**20] == [
        [3_000_000]
    ]
