"""Link all 64-bit fingerprints within a Hamming distance k using vantage-point trees.

Each tree node splits fingerprints at their median distance from a vantage point. By the triangle
inequality, the neighbours of a query at distance d from that point lie between d - k and d + k,
so branches outside that range can be pruned.

The upper levels of a tree partition the fingerprints into shards. Each fingerprint is indexed in
its home shard and is also replicated as a query to the lower-numbered shards that its search
radius overlaps. The lower levels are built within each task.

Distances concentrate around the median, so with k = 3 over half of all queries overlap each
boundary. However, neighbours differ by at most k // 2 bits in at least one 32-bit half. Two trees
are therefore built, with upper levels that each compare one half, so a fingerprint is sent to
about s^0.35 of s shards rather than s^0.63.
"""

import math
from collections.abc import Iterator
from itertools import count, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from themeloom.functions.arrays import Batches, to_numpy
from themeloom.llm.components import EDGE_SCHEMA, to_star_edges, merged_links
from themeloom.llm.frames import sample_by_hash

SHARD_ROWS = 250_000
SAMPLE_PER_SHARD = 64
MAX_SAMPLE = 4_000_000
ALL_BITS = np.uint64(0xFFFFFFFF_FFFFFFFF)
HALF_MASKS = np.uint64(0x00000000_FFFFFFFF), np.uint64(0xFFFFFFFF_00000000)

_LEAF_ROWS = 256
_QUERIES_PER_SEARCH = 500_000
_PAIRS_PER_STEP = 1_000_000


class Split(NamedTuple):
    """A split whose inner branch is within ``radius`` of ``vantage`` on the ``measured`` bits."""

    vantage: np.uint64
    radius: int
    measured: np.uint64

    def branches(
        self, fingerprints: np.ndarray, margin: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the fingerprints within ``margin`` of the inner and outer branches."""
        distances = np.bitwise_count(
            (fingerprints ^ self.vantage) & self.measured
        ).astype(np.int16)
        margin = margin if self.measured == ALL_BITS else margin // 2
        return distances <= self.radius + margin, distances > self.radius - margin


class Node(NamedTuple):
    """An upper-level tree node. An integer child is a shard ID."""

    split: Split
    inner: "Node | int"
    outer: "Node | int"


def find_median_split(
    fingerprints: np.ndarray, rng: np.random.Generator, bit_mask: np.uint64 = ALL_BITS
) -> Split:
    """Find the most balanced split around a randomly chosen fingerprint.

    Requires at least two distinct fingerprints. Falls back to comparing all bits if most of them
    equal the vantage point under ``bit_mask``.
    """
    vantage = rng.choice(fingerprints)
    cum_counts = np.cumsum(
        np.bincount(np.bitwise_count((fingerprints ^ vantage) & bit_mask))
    )
    if 2 * cum_counts[0] > len(fingerprints):
        return find_median_split(fingerprints, rng)
    return Split(
        vantage,
        int(np.argmin(np.abs(2 * cum_counts[:-1] - len(fingerprints)))),
        bit_mask,
    )


def build_shard_trees(
    sample: np.ndarray, num_shards: int
) -> tuple[list[Node | int], int]:
    """Build one tree per 32-bit half and return the trees and their total shard count.

    Each tree splits the sample into about ``num_shards`` balanced shards.
    """
    rng, shard_ids = np.random.default_rng(0), count()

    def build_subtree(fingerprints: np.ndarray, bit_mask: np.uint64) -> Node | int:
        if len(fingerprints) <= max(1, math.ceil(1.5 * len(sample) / num_shards)):
            return next(shard_ids)
        split = find_median_split(fingerprints, rng, bit_mask)
        return Node(
            split,
            *(
                build_subtree(fingerprints[mask], bit_mask)
                for mask in split.branches(fingerprints)
            ),
        )

    return [build_subtree(sample, bit_mask) for bit_mask in HALF_MASKS], next(shard_ids)


def find_candidate_shards(
    tree: Node | int, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each shard ID with the indices of the fingerprints that may have a neighbour in it."""
    stack = [(tree, np.arange(len(fingerprints)))]
    while stack:
        node, indices = stack.pop()
        if isinstance(node, int):
            yield node, indices
            continue
        branches = zip(
            (node.inner, node.outer),
            node.split.branches(fingerprints[indices], max_distance),
        )
        stack += [(child, indices[mask]) for child, mask in branches if mask.any()]


def find_pairs_within_distance(
    points: np.ndarray, queries: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all (point, query) pairs within ``max_distance``, leaf by leaf.

    ``points`` must be distinct.
    """
    rng = np.random.default_rng(0)
    stack = [(np.arange(len(points)), np.arange(len(queries)))]
    while stack:
        point_idx, query_idx = stack.pop()
        if not (len(point_idx) and len(query_idx)):
            continue
        if len(point_idx) > _LEAF_ROWS:
            split = find_median_split(points[point_idx], rng)
            masks = zip(
                split.branches(points[point_idx]),
                split.branches(queries[query_idx], max_distance),
            )
            stack += [
                (point_idx[point_mask], query_idx[query_mask])
                for point_mask, query_mask in masks
            ]
            continue
        for chunk in np.array_split(
            query_idx, 1 + len(query_idx) * len(point_idx) // _PAIRS_PER_STEP
        ):
            distances = np.bitwise_count(points[point_idx, None] ^ queries[chunk])
            rows, cols = np.divmod(
                np.flatnonzero(distances <= max_distance), len(chunk)
            )
            yield point_idx[rows], chunk[cols]


def _get_fingerprints(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return to_numpy(rows["fingerprint"]).view(np.uint64)


def _route_to_shards(table: pa.Table, tree: Node | int, max_distance: int) -> Batches:
    """Route rows by ``section``: ``2 * shard`` if indexed there, ``2 * shard + 1`` if a query."""
    fingerprints = _get_fingerprints(table)
    home_shards = np.empty(len(table), np.int32)
    for shard, member_idx in find_candidate_shards(tree, fingerprints, 0):
        home_shards[member_idx] = shard
    for shard, candidate_idx in find_candidate_shards(tree, fingerprints, max_distance):
        routed_idx = candidate_idx[home_shards[candidate_idx] >= shard]
        section = 2 * shard + (home_shards[routed_idx] != shard).astype(np.int32)
        yield from table.take(routed_idx).append_column(
            "section", [section]
        ).to_batches()


def _link_neighbours(points: pa.Table, queries: pa.Table, max_distance: int) -> Batches:
    point_nodes = to_numpy(points["node"])
    query_nodes = to_numpy(queries["node"])
    for point_idx, query_idx in find_pairs_within_distance(
        _get_fingerprints(points), _get_fingerprints(queries), max_distance
    ):
        yield to_star_edges(point_nodes[point_idx], query_nodes[query_idx])


def _split_by_section(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        boundaries = np.flatnonzero(np.diff(to_numpy(batch["section"]))) + 1
        yield from (
            batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])
        )


def _coalesce_batches(batches: Batches, target_rows: int) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def build_hamming_edges(
    fingerprints: DataFrame,
    num_rows: int,
    max_distance: int,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Build edges with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` has ``num_rows`` distinct ``fingerprint`` values, each with a ``node`` ID. The
    shard trees are fitted on ``SAMPLE_PER_SHARD`` rows per shard, capped at ``MAX_SAMPLE``; the
    sample only affects shard balance. Each task holds one shard in memory and streams the queries
    from other shards.
    """
    sc = fingerprints.sparkSession.sparkContext
    num_shards = max(
        1,
        math.ceil(num_rows / shard_rows),
        min(sc.defaultParallelism, num_rows // 1000),
    )
    hashed_df = fingerprints.select(
        "fingerprint", xxhash64("fingerprint").alias("draw")
    )
    sample = sample_by_hash(
        hashed_df, min(num_shards * SAMPLE_PER_SHARD, MAX_SAMPLE), num_rows
    ).toArrow()
    trees, num_partitions = build_shard_trees(_get_fingerprints(sample), num_shards)

    def route_batches(batches: Batches) -> Batches:
        for table in _coalesce_batches(batches, _QUERIES_PER_SEARCH):
            for tree in trees:
                yield from _route_to_shards(table, tree, max_distance)

    def search_partition(batches: Batches) -> Batches:
        points, points_section = None, None
        for section, chunks in groupby(
            _split_by_section(batches), lambda chunk: chunk["section"][0].as_py()
        ):
            if section % 2 == 0:
                points = pa.Table.from_batches(chunks)
                points_section = section
                yield from _link_neighbours(points, points, max_distance)
            elif section - 1 == points_section:
                for queries in _coalesce_batches(chunks, _QUERIES_PER_SEARCH):
                    yield from _link_neighbours(points, queries, max_distance)

    return (
        fingerprints.select("fingerprint", "node")
        .mapInArrow(route_batches, "fingerprint bigint, node bigint, section int")
        .repartitionById(num_partitions, expr("int(section div 2)"))
        .sortWithinPartitions("section")
        .mapInArrow(
            lambda batches: merged_links(filter(len, search_partition(batches))),
            EDGE_SCHEMA,
        )
    )
