"""Tests for connected components and the salted join it uses to handle skew."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.brute_force import find_component_roots
from tests.support import assert_rows_equal
from themeloom.llm.components import connected_components
from themeloom.llm.frames import salted_left_join
from themeloom.runtime import session_settings, create_small_df

PAIR_SCHEMA = "one bigint, other bigint"


def expected_roots(edges):
    return [
        (node, root)
        for node, root in find_component_roots(edges).items()
        if node != root
    ]


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_chain_across_partitions_resolves_to_one_root(
    spark, many_partitions, shuffled
):
    ids = random.Random(1).sample(range(300), 300) if shuffled else range(300)
    edges = list(zip(ids, ids[1:]))
    assert_rows_equal(
        connected_components(create_small_df(spark, edges, PAIR_SCHEMA)),
        expected_roots(edges),
    )


def test_handles_node_degree_above_merge_limit(spark):
    rng = random.Random(2)
    edges = [(10_000, leaf) for leaf in range(-50, 150)]
    edges += [(rng.randrange(200, 600), rng.randrange(200, 600)) for _ in range(150)]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 16}):
        result_df = connected_components(
            create_small_df(spark, edges, PAIR_SCHEMA), links_per_merge=40
        )
    assert_rows_equal(result_df, expected_roots(edges))


def test_handles_duplicate_edges_self_loops_nulls_and_empty_input(spark):
    edges = [(2, 1), (1, 2), (2, 1), (3, 3), (None, 4), (5, None)]
    assert_rows_equal(
        connected_components(create_small_df(spark, edges, PAIR_SCHEMA)), [(2, 1)]
    )
    assert connected_components(create_small_df(spark, [], PAIR_SCHEMA)).count() == 0


def test_salted_join_spreads_hot_key_across_partitions(spark, many_partitions):
    skewed_df = spark.range(4000).selectExpr(
        "id", "IF(id < 3600, 0, id) AS key", "'mine' AS salt"
    )
    lookup_df = spark.range(3800).selectExpr("id AS key", "id + 1 AS value")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = salted_left_join(skewed_df, lookup_df, ["key"])
        result = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert len(result) == 4000 and set(result.salt) == {"mine"}
    assert (
        result.value == result.key + 1
    ).sum() == 3800 and result.value.isna().sum() == 200
    assert result.task.value_counts().max() < 2000
