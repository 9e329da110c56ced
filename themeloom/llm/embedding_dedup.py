"""Near-duplicate detection for embeddings using random-hyperplane LSH (Charikar, 2002).

Each hash table buckets a vector by the signs of its projections. Only a compact sketch is shuffled
at first. Candidates with similar sketches are then joined to their full vectors and verified by
exact cosine similarity. A pair is counted only in the first table where it collides. Pairs are
never shuffled: each task returns per-vector link counts and a spanning star forest.

Encoder outputs often share a dominant direction, so unrelated vectors agree on most signs. The
collision rate is estimated from a sample, and the tables get more hyperplanes to compensate.

Three optimisations keep dense clusters cheap. Identical vectors are hashed once. Large buckets are
split into blocks that are compared pairwise. Vectors within half the threshold angle of a centroid
are all linked by the triangle inequality, so links within such a ball are counted without
comparing its vectors.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    when,
    xxhash64,
)

from themeloom.functions.arrays import (
    Batches,
    derive_schema,
    contiguous,
    from_matrix,
    to_matrix,
    to_numpy,
    with_columns,
)
from themeloom.llm.components import connected_components, union_sets
from themeloom.llm.frames import column, joinable, salted_left_join, sample_by_hash
from themeloom.llm.texts import to_bytes_and_offsets, mix_bits
from themeloom.llm.vector_sketches import Sketcher
from themeloom.runtime import materialize, materialize_with_count

NO_BALL = -1

_VALID_ROW_FILTER = (
    "id IS NOT NULL AND exists(vector, x -> x != 0) "
    "AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
)
_DIGEST_COLUMNS = ["digest", "second_digest"]
_BUCKET_KEYS = ["table_no", "code"]
_TILE_KEYS = [*_BUCKET_KEYS, "low", "high"]
_MIN_BALL_SAMPLE = 16
_CODE_BITS = 62
# Approximate cost of shuffling a sketch to one more hash table, measured in sketch comparisons.
_COMPARISONS_PER_ROW = 1000


@dataclass(frozen=True)
class LshConfig:
    """Configuration for the LSH similarity search.

    A pair exactly at ``threshold`` is found with probability at least ``recall``, regardless of
    input size; more similar pairs are more likely to be found. Buckets hold about ``bucket_rows``
    vectors, and a task compares two blocks of about ``block_rows`` at a time. Dense clusters and
    collision rates are estimated from ``sample_rows`` vectors, which affects cost but not recall.
    """

    threshold: float = 0.9
    recall: float = 0.99
    bucket_rows: int = 256
    block_rows: int = 1024
    sample_rows: int = 1024
    seed: int = 7

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")

    def bucket_bits(self, num_rows: int) -> int:
        """Return the number of bits in a bucket id for ``num_rows`` vectors."""
        return max(4, math.ceil(math.log2(max(num_rows, 1) / self.bucket_rows)))

    def shape(self, num_rows: int, cosines: Sequence[float] = ()) -> tuple[int, int]:
        """Return the cheapest (table count, hyperplanes per table) that meets the target recall.

        ``cosines`` holds sampled similarities below the threshold, used to estimate bucket sizes.
        """
        pair_counts, bin_edges = np.histogram(cosines, 400, (-1, 1))
        bit_match_probs = 1 - np.arccos(bin_edges[1:]) / np.pi

        def count_required_tables(bits: int) -> int:
            collision_prob = (1 - math.acos(self.threshold) / math.pi) ** bits
            return math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))

        def estimate_cost(bits: int) -> float:
            collisions = (
                num_rows * (pair_counts @ bit_match_probs**bits) / max(len(cosines), 1)
            )
            return count_required_tables(bits) * (_COMPARISONS_PER_ROW + collisions)

        bits = min(range(self.bucket_bits(num_rows), _CODE_BITS + 1), key=estimate_cost)
        return count_required_tables(bits), bits

    @property
    def ball_cosine(self) -> float:
        """The cosine of slightly less than half the threshold angle."""
        return math.cos(0.499 * math.acos(self.threshold))


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, matrix) per vector dimension, with rows rescaled to avoid overflow."""
    dims = to_numpy(pc.list_value_length(vectors))
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        matrix = to_matrix(vectors.take(rows), dim)
        _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
        yield rows, np.ldexp(matrix, -exponents)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _sample_unit_vectors(
    distinct: DataFrame, num_rows: int, search: LshConfig
) -> list[np.ndarray]:
    """Sample vectors by hash and return one matrix of unit vectors per dimension."""
    sample = sample_by_hash(
        distinct.selectExpr("vector", "digest AS draw"), search.sample_rows, num_rows
    )
    return [
        _normalize_rows(matrix)
        for _, matrix in _group_by_dimension(contiguous(sample.toArrow()["vector"]))
    ]


def _find_dense_centroids(
    sample: list[np.ndarray], search: LshConfig
) -> dict[int, np.ndarray]:
    """Return the centroids of dense clusters in the sample, keyed by vector dimension."""
    centroids = {}
    for vectors in sample:
        adjacency = vectors @ vectors.T >= search.ball_cosine
        while (
            cluster := adjacency[adjacency.sum(axis=1).argmax()].copy()
        ).sum() >= _MIN_BALL_SAMPLE:
            centroids.setdefault(vectors.shape[1], []).append(
                vectors[cluster].mean(axis=0)
            )
            adjacency[:, cluster] = False
    return {dim: np.array(means) for dim, means in centroids.items()}


def _with_lsh_hashes(
    distinct: DataFrame,
    num_rows: int,
    search: LshConfig,
    sample: list,
    sketcher: Sketcher,
) -> DataFrame:
    """Add each vector's bucket ``codes`` (one per hash table), ``sketch`` and ``ball`` id."""
    cosines = np.concatenate(
        [[], *((unit_vectors @ unit_vectors.T).ravel() for unit_vectors in sample)]
    )
    num_tables, bits = search.shape(num_rows, cosines[cosines < search.threshold])
    centroids = _find_dense_centroids(sample, search)
    num_buckets = 1 << search.bucket_bits(num_rows)

    def assign_buckets(signs: np.ndarray) -> np.ndarray:
        """Map sign bits to bucket ids, rehashing when possible signatures outnumber buckets."""
        signatures = signs @ (1 << np.arange(bits))
        needs_rehash = 1 << bits > num_buckets
        return (
            mix_bits(signatures.view(np.uint64)).view(np.int64) % num_buckets
            if needs_rehash
            else signatures
        )

    def add_codes(batches: Batches) -> Batches:
        for batch in batches:
            codes = np.empty((len(batch), num_tables), np.int64)
            sketches = np.empty(len(batch), object)
            ball_ids = np.full(len(batch), NO_BALL)
            for positions, matrix in _group_by_dimension(batch["vector"]):
                dim = matrix.shape[1]
                rng = np.random.default_rng([search.seed, dim])
                for table in range(num_tables):
                    signs = matrix @ rng.standard_normal((dim, bits)) > 0
                    codes[positions, table] = dim * num_buckets + assign_buckets(signs)
                for position, sketch in zip(
                    positions, sketcher.sketch(_normalize_rows(matrix))
                ):
                    sketches[position] = sketch.tobytes()
                if dim in centroids:
                    in_ball = (
                        _cosine_similarities(matrix, centroids[dim])
                        >= search.ball_cosine
                    )
                    centroid_ids = dim * search.sample_rows + in_ball.argmax(axis=1)
                    ball_ids[positions] = np.where(
                        in_ball.any(axis=1), centroid_ids, NO_BALL
                    )
            sketch = pa.array(sketches, pa.binary())
            yield with_columns(
                batch, [], codes=from_matrix(codes), sketch=sketch, ball=ball_ids
            )

    vectors = distinct.select("node", "copies", "vector")
    added_fields = "codes array<bigint>, sketch binary, ball bigint"
    return vectors.mapInArrow(add_codes, derive_schema(vectors, [], added_fields))


def _replicate_to_tiles(hashed: DataFrame, search: LshConfig) -> DataFrame:
    """Replicate each sketch to every tile (block pair ``low``, ``high``) containing its ``block``.

    In a large bucket, the largest ball's blocks are numbered last and never paired with each other.
    """
    members = hashed.select(
        "node", "sketch", "ball", posexplode("codes").alias(*_BUCKET_KEYS)
    )
    ball_size = f"IF(ball = {NO_BALL}, 0, count)"
    large_buckets = (
        members.groupBy(*_BUCKET_KEYS, "ball")
        .count()
        .groupBy(*_BUCKET_KEYS)
        .agg(
            expr("sum(count) AS total"),
            expr(f"max(struct({ball_size} AS size, ball)) AS core"),
        )
        .filter(f"total > {search.block_rows} OR core.size > {search.bucket_rows}")
        .selectExpr(
            *_BUCKET_KEYS,
            f"nullif(core.ball, {NO_BALL}) AS core",
            f"ceil(core.size / {search.bucket_rows}) AS core_blocks",
            f"ceil((total - core.size) / {search.block_rows}) AS loose_blocks",
        )
    )
    return (
        members.join(joinable(large_buckets), _BUCKET_KEYS, "left")
        .fillna({"core_blocks": 0, "loose_blocks": 1})
        .filter("loose_blocks > 0")
        .selectExpr(
            *members.columns,
            "IF(ball <=> core, loose_blocks + pmod(xxhash64(node), core_blocks), "
            "pmod(xxhash64(node), loose_blocks)) AS block",
            "explode(sequence(0L, loose_blocks + IF(ball <=> core, 0, core_blocks) - 1)) AS other",
        )
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("other")
    )


def _find_close_pairs(
    tile: pa.Table, are_close: Callable[..., np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of close pairs between a tile's two blocks, excluding same-ball pairs."""
    ball_ids = to_numpy(tile["ball"])
    blocks = to_numpy(tile["block"])
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    low_rows = np.flatnonzero(blocks == low)
    high_rows = np.flatnonzero(blocks == high)
    rows, columns = np.divmod(
        np.flatnonzero(are_close(low_rows, high_rows)), max(len(high_rows), 1)
    )
    left, right = low_rows[rows], high_rows[columns]
    mask = (ball_ids[left] != ball_ids[right]) | (ball_ids[right] == NO_BALL)
    mask &= (left < right) | (low != high)
    return left[mask], right[mask]


def _to_uint64_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return to_numpy(contiguous(lists).flatten()).view(np.uint64).reshape(len(lists), -1)


def _filter_by_sketch(tiles: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Keep the rows in each tile that belong to a candidate pair with similar sketches."""
    assignments = tiles.drop("sketch", "ball")
    output_columns = assignments.columns

    def filter_tile(tile: pa.Table) -> pa.Table:
        data, _ = to_bytes_and_offsets(contiguous(tile["sketch"]))
        sketches = np.frombuffer(data, np.int8).reshape(len(tile), -1)
        close_pairs = _find_close_pairs(
            tile, lambda a, b: sketcher.near(sketches[a], sketches[b])
        )
        return tile.select(output_columns).take(np.union1d(*close_pairs))

    return tiles.groupBy(*_TILE_KEYS).applyInArrow(
        filter_tile, assignments.schema.toNullable()
    )


def _verify_edges(tiles: DataFrame, threshold: float) -> DataFrame:
    """Verify candidate pairs by exact cosine similarity.

    For each tile and linked vector, return the number of ``links`` first found in that tile and the
    ``root`` of its tile-local component.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        nodes = to_numpy(tile["node"])
        copies = to_numpy(tile["copies"])
        ((_, matrix),) = _group_by_dimension(contiguous(tile["vector"]))
        left, right = _find_close_pairs(
            tile, lambda a, b: _cosine_similarities(matrix[a], matrix[b]) >= threshold
        )
        for earlier_codes in _to_uint64_matrix(tile["codes"]).T[
            : tile["table_no"][0].as_py()
        ]:
            is_new = earlier_codes[left] != earlier_codes[right]
            left, right = left[is_new], right[is_new]
        degrees = np.bincount(left, copies[right], len(tile))
        degrees += np.bincount(right, copies[left], len(tile))
        parents = np.arange(len(tile))
        union_sets(parents, left, right)
        edges = pa.table(
            {"node": nodes, "root": nodes[parents], "links": degrees.astype(np.int64)}
        )
        return edges.filter(degrees > 0)

    return tiles.groupBy(*_TILE_KEYS).applyInArrow(
        verify_tile, "node bigint, root bigint, links bigint"
    )


def _edges_within_balls(hashed: DataFrame) -> DataFrame:
    members = hashed.filter(col("ball") != NO_BALL)
    ball_stats = members.groupBy("ball").agg(
        F.min("node").alias("root"), F.sum("copies").alias("size")
    )
    # Safe to broadcast: there are fewer balls than sampled vectors.
    joined = members.join(broadcast(ball_stats), "ball")
    return joined.selectExpr("node", "root", "size - copies AS links")


def find_embedding_groups(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    search: LshConfig = LshConfig(),
) -> DataFrame:
    """Group near-duplicates, returning each row's id, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their double-precision cosine similarity meets the threshold; pairs below
    it are never linked. ``component_id`` is the smallest id in the row's connected component, and
    ``kept`` is true for rows with that id.

    Vectors that are null, empty or all zero, or contain a null, NaN or infinity, are never linked.
    Neither are rows with a null id, whose component is null. Vectors of different dimensions are
    not linked to each other. Duplicate rows are preserved in the output and linked to each other;
    otherwise, ids must be unique integers. Empty input gives an empty result, and other columns
    are not read.
    """
    is_valid = coalesce(expr(_VALID_ROW_FILTER), lit(False))
    rows = embeddings.select(
        column(id_column).cast("bigint").alias("id"),
        column(vector_column).alias("vector"),
    ).withColumns(
        {
            name: when(is_valid, xxhash64(lit(name), "vector"))
            for name in _DIGEST_COLUMNS
        }
    )
    distinct, num_distinct = materialize_with_count(
        rows.filter(is_valid)
        .groupBy(*_DIGEST_COLUMNS, "vector")
        .agg(F.min("id").alias("node"), count("*").alias("copies"))
    )
    sample = _sample_unit_vectors(distinct, num_distinct, search)
    sketcher = Sketcher.fit(sample, search.threshold, search.seed)
    hashed = materialize(
        _with_lsh_hashes(distinct, num_distinct, search, sample, sketcher)
    )
    candidates = _filter_by_sketch(_replicate_to_tiles(hashed, search), sketcher)
    verified = _verify_edges(
        candidates.join(hashed.drop("sketch"), "node"), search.threshold
    )
    edges = materialize(verified.unionByName(_edges_within_balls(hashed)))
    digest_components = (
        distinct.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(edges.select("node", "root")), "node", "left")
        .selectExpr(
            *_DIGEST_COLUMNS,
            "copies - 1 + coalesce(links, 0) AS links",
            "coalesce(root, node) AS root",
        )
    )
    component_id = coalesce("root", "id")
    return salted_left_join(
        rows.drop("vector"), digest_components, _DIGEST_COLUMNS
    ).select(
        col("id").alias(id_column),
        coalesce("links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )
