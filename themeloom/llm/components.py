"""Distributed connected components for graphs too large for one machine.

Edges always point from a ``node`` to a smaller ``root``. Following Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014), two steps alternate until the graph is a star forest:
each edge is redirected to the smallest root of its root, and roots that share a node are merged.
Each task merges all of its edges at once, so most graphs converge in two or three iterations.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from themeloom.functions.arrays import Batches, to_numpy
from themeloom.llm.frames import salted_left_join
from themeloom.runtime import materialize

EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_MERGE = 1_000_000


def union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each index pair in place; ``parents`` maps an index to the smallest one in its set."""
    while (disjoint := parents[left] != parents[right]).any():
        left = parents[left[disjoint]]
        right = parents[right[disjoint]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents[:] = grandparents


def to_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a star forest that links each id to the smallest id in its component."""
    ids, positions = np.unique(np.concatenate([left, right]), return_inverse=True)
    parents = np.arange(len(ids))
    union_sets(parents, positions[: len(left)], positions[len(left) :])
    non_root = ids != ids[parents]
    return pa.record_batch({"node": ids[non_root], "root": ids[parents[non_root]]})


def merged_links(batches: Batches, links_per_merge: int = EDGES_PER_MERGE) -> Batches:
    """Merge a partition's edges into stars, in chunks of about ``links_per_merge`` edges."""

    def merge_batches(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (
            np.concatenate([to_numpy(batch[side]) for batch in buffer])
            for side in (0, 1)
        )
        return to_star_edges(*endpoints)

    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges > links_per_merge:
            star_edges = merge_batches(buffer)
            # Carry the last node over, since it may have more edges in the next batch.
            buffer, num_edges = [star_edges[-1:]], 1
            yield star_edges[:-1]
    if buffer:
        yield merge_batches(buffer)


def _merge_shared_nodes(edges: DataFrame, links_per_merge: int) -> DataFrame:
    by_node = edges.repartition("node").sortWithinPartitions("node")
    return by_node.mapInArrow(
        partial(merged_links, links_per_merge=links_per_merge), EDGE_SCHEMA
    )


def _compress_paths(edges: DataFrame) -> DataFrame:
    min_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    return salted_left_join(edges, min_roots, ["root"]).select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, as_node, as_root)"
    )
    usage_counts = roles.groupBy("id").agg(
        (F.sum("as_node") + F.max("as_root")).alias("uses")
    )
    return usage_counts.filter("uses > 1").count() == 0


def connected_components(
    pairs: DataFrame, links_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Map each id in a two-column edge list to the smallest id in its connected component.

    The result has columns ``node`` and ``root`` and omits ids that are their own root. Pairs are
    undirected and may be duplicated. Self-loops and pairs containing a null are ignored.
    """
    edges = (
        pairs.toDF("one", "other")
        .filter("one != other")
        .selectExpr(
            "bigint(greatest(one, other)) AS node", "bigint(least(one, other)) AS root"
        )
    )
    while True:
        edges = materialize(_merge_shared_nodes(edges, links_per_merge))
        if _is_star_forest(edges):
            return edges
        edges = _compress_paths(edges)
