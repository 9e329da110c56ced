"""Centroid and distance computations for DataFrames with ``doc_id`` and ``embedding`` columns."""

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    avg,
    bit_xor,
    col,
    count,
    expr,
    first,
    floor,
    lit,
    min_by,
    pmod,
    posexplode,
    sqrt,
    var_pop,
    xxhash64,
)

from themeloom.functions.arrays import (
    Batches,
    from_matrix,
    to_matrix,
    to_numpy,
    with_columns,
)
from themeloom.functions.vectors import (
    embedding_error_reason,
    collect_ordered_list,
    squared_distance,
)
from themeloom.operators.ordering import interpolated_quantile, with_group_positions
from themeloom.operators.sharing import broadcast_bytes, row_bytes
from themeloom.operators.side_table import SideTable
from themeloom.runtime import materialize, create_small_df

EMBEDDING_SIZE = 112
MAX_ITERATIONS = 100

_NEAREST_COLUMNS = ["theme", "distance", "second_theme", "second_distance"]
_DISTANCES_PER_BATCH = 4_000_000


class Centres(NamedTuple):
    """A small in-memory set of centroids: ``labels`` in ascending order and their ``points``."""

    labels: np.ndarray
    points: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Centres":
        """Build from a non-empty Arrow table with a label column and a ``centroid`` column."""
        labels, points = table.sort_by(table.column_names[0]).columns
        return cls(to_numpy(labels), to_matrix(points, len(points[0])))

    def to_table(self, label_column: str) -> pa.Table:
        """Return an Arrow table with one row per label and its ``centroid``."""
        return pa.table(
            {label_column: self.labels, "centroid": from_matrix(self.points)}
        )

    def distance_matrix(self) -> np.ndarray:
        """Return the pairwise distances between centroids."""
        return self.distances_from(self.points)

    def distances_in(
        self, batches: Batches, column: str
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield batch slices with the distances from their ``column`` vectors to each centroid."""
        chunk_size = max(1, _DISTANCES_PER_BATCH // len(self.labels))
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                rows = batch.slice(start, chunk_size)
                yield rows, self.distances_from(
                    to_matrix(rows[column], self.points.shape[1])
                )

    def distances_from(self, points: np.ndarray) -> np.ndarray:
        """Return all point-to-centroid Euclidean distances, avoiding cancellation errors."""
        squared = np.empty((len(points), len(self.points)))
        for i, centroid in enumerate(self.points):
            diffs = points - centroid
            squared[:, i] = np.einsum("ij,ij->i", diffs, diffs)
        return np.sqrt(squared)


def get_valid_embeddings(df: DataFrame, size: int = EMBEDDING_SIZE) -> DataFrame:
    """Return the rows whose embedding has exactly ``size`` finite values."""
    return df.filter(embedding_error_reason("embedding", size).isNull())


def get_invalid_embeddings(df: DataFrame, size: int = EMBEDDING_SIZE) -> DataFrame:
    """Return the rows with an invalid embedding, adding a ``reason`` column."""
    validated_df = df.withColumn("reason", embedding_error_reason("embedding", size))
    return validated_df.filter("reason IS NOT NULL")


def embedding_key() -> Column:
    """Return a 128-bit hash of the embedding for use as a grouping or join key."""
    return array(xxhash64("embedding"), xxhash64(lit(1), "embedding")).alias("key")


def deduplicate_embeddings(df: DataFrame) -> DataFrame:
    """Return each distinct embedding with its ``key``, lowest ``id`` and row count (``weight``)."""
    return df.groupBy(embedding_key()).agg(
        F.min("doc_id").alias("id"),
        count("*").alias("weight"),
        any_value("embedding").alias("embedding"),
    )


def compute_centroids(df: DataFrame, label_column: str) -> DataFrame:
    """Compute ``documents``, ``centroid``, ``rms_distance`` and ``first_doc_id`` per label."""
    return (
        df.select(
            label_column, "doc_id", posexplode("embedding").alias("place", "value")
        )
        .groupBy(label_column, "place")
        .agg(
            count("*").alias("documents"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
            F.min("doc_id").alias("doc_id"),
        )
        .groupBy(label_column)
        .agg(
            F.max("documents").alias("documents"),
            collect_ordered_list("mean", "place").alias("centroid"),
            sqrt(F.sum("variance")).alias("rms_distance"),
            F.min("doc_id").alias("first_doc_id"),
        )
    )


def combine_centroids(batch_centroids: DataFrame, label_column: str) -> DataFrame:
    """Merge per-batch centroids into overall centroids, weighted by document count.

    The combined mean squared distance is the sum of the within-batch and between-batch terms,
    which avoids cancellation errors from subtracting large values.
    """
    merged_df = (
        batch_centroids.select(
            label_column, "documents", posexplode("centroid").alias("place", "value")
        )
        .groupBy(label_column, "place")
        .agg(expr("sum(documents * value) / sum(documents) AS mean"))
        .groupBy(label_column)
        .agg(collect_ordered_list("mean", "place").alias("merged"))
    )
    batch_mean_squared = col("rms_distance") ** 2 + squared_distance(
        "centroid", "merged"
    )
    mean_squared = F.sum(batch_mean_squared * col("documents")) / F.sum("documents")
    return (
        batch_centroids.join(merged_df, label_column)
        .groupBy(label_column)
        .agg(
            F.sum("documents").alias("documents"),
            first("merged").alias("centroid"),
            sqrt(mean_squared).alias("rms_distance"),
        )
    )


def with_centroid_distance(
    df: DataFrame, centroids: SideTable, label_column: str
) -> DataFrame:
    """Replace ``embedding`` with ``topic_distance``, the distance to its label's centroid."""
    distance = sqrt(squared_distance("embedding", "centroid"))
    joined_df = df.join(centroids.joinable, label_column)
    return joined_df.withColumn("topic_distance", distance).drop(
        "embedding", "centroid"
    )


def summarise_distances(df: DataFrame, label_column: str) -> DataFrame:
    """Summarise ``topic_distance`` per label: mean, exact quantiles, max and nearest document."""
    distances_df = materialize(df.select(label_column, "topic_distance", "doc_id"))
    return (
        with_group_positions(distances_df, label_column, ["topic_distance", "doc_id"])
        .groupBy(label_column)
        .agg(
            count("*").alias("documents"),
            avg("topic_distance").alias("mean_distance"),
            interpolated_quantile("topic_distance", 0.5).alias("median_distance"),
            interpolated_quantile("topic_distance", 0.9).alias("p90_distance"),
            F.max("topic_distance").alias("max_distance"),
            min_by("doc_id", "position").alias("nearest_doc_id"),
        )
    )


def bin_distances(df: DataFrame, label_column: str, width: float) -> DataFrame:
    """Count ``documents`` per label and ``topic_distance`` bin, omitting empty bins."""
    if width <= 0:
        raise ValueError("the width of a bin must be positive")
    return (
        df.groupBy(label_column, floor(col("topic_distance") / width).alias("bin"))
        .agg(count("*").alias("documents"))
        .select(
            label_column,
            "bin",
            (col("bin") * float(width)).alias("from_distance"),
            "documents",
        )
    )


def _broadcast_centroid_chunks(
    centroids: DataFrame, label_column: str
) -> Iterator[Broadcast]:
    """Broadcast the centroids in chunks, based on their measured size and the broadcast limit."""
    df = centroids.select(label_column, "centroid")
    spark = centroids.sparkSession
    (total_bytes,) = df.agg(F.sum(row_bytes(df))).first()
    num_parts = math.ceil((total_bytes or 0) / broadcast_bytes(spark))
    for part in range(num_parts):
        if rows := df.filter(
            pmod(xxhash64(label_column), lit(num_parts)) == part
        ).toArrow():
            yield spark.sparkContext.broadcast(rows)


def compute_pairwise_distances(centroids: DataFrame, label_column: str) -> DataFrame:
    """Compute the distance for every ordered pair of centroids."""

    def compute_distances(part: Broadcast, batches: Batches) -> Batches:
        others = Centres.of(part.value)
        for rows, distances in others.distances_in(batches, "centroid"):
            row_labels = np.repeat(to_numpy(rows[label_column]), len(others.labels))
            columns = [
                row_labels,
                np.tile(others.labels, rows.num_rows),
                distances.ravel(),
            ]
            yield pa.record_batch(
                columns, [f"{label_column}_a", f"{label_column}_b", "distance"]
            )

    schema = f"{label_column}_a int, {label_column}_b int, distance double"
    mappers = (
        partial(compute_distances, part)
        for part in _broadcast_centroid_chunks(centroids, label_column)
    )
    chunk_dfs = (centroids.mapInArrow(mapper, schema) for mapper in mappers)
    return reduce(
        DataFrame.union, chunk_dfs, create_small_df(centroids.sparkSession, [], schema)
    )


def _keep_two_nearest(part: Broadcast, batches: Batches) -> Batches:
    centroids = Centres.of(part.value)
    for rows, distances in centroids.distances_in(batches, "embedding"):
        prev_themes = [
            to_numpy(rows[name].fill_null(0)) for name in _NEAREST_COLUMNS[::2]
        ]
        prev_distances = [
            to_numpy(rows[name].fill_null(np.inf)) for name in _NEAREST_COLUMNS[1::2]
        ]
        themes = np.column_stack(
            [*prev_themes, np.broadcast_to(centroids.labels, distances.shape)]
        )
        distances = np.column_stack([*prev_distances, distances])
        columns = []
        for idx in np.lexsort((themes, distances))[:, :2].T:
            theme, distance = (
                values[np.arange(len(idx)), idx] for values in (themes, distances)
            )
            columns += [
                pa.array(values, mask=np.isinf(distance))
                for values in (theme, distance)
            ]
        yield with_columns(
            rows, _NEAREST_COLUMNS, **dict(zip(_NEAREST_COLUMNS, columns))
        )


def with_two_nearest(df: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the two nearest themes and their distances, breaking ties by the lowest ``theme``.

    If the centroids are too large for one broadcast, each chunk takes a separate pass. Returns no
    rows if there are no centroids.
    """
    column_types = zip(_NEAREST_COLUMNS, ["int", "double"] * 2)
    nearest_df = df.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in column_types}
    )
    for i, part in enumerate(_broadcast_centroid_chunks(centroids, "theme")):
        prev_df = materialize(nearest_df) if i else nearest_df
        nearest_df = prev_df.mapInArrow(
            partial(_keep_two_nearest, part), prev_df.schema
        )
    return nearest_df.filter("theme IS NOT NULL")


def _update_centroids(assigned_df: DataFrame, centroids: DataFrame) -> DataFrame:
    """Recompute cluster means, using a ``members`` checksum to flag clusters that ``changed``."""
    means_df = (
        assigned_df.select(
            "theme", xxhash64("doc_id").alias("id"), posexplode("embedding")
        )
        .groupBy("theme", "pos")
        .agg(avg("col").alias("mean"), bit_xor("id").alias("ids"))
        .groupBy("theme")
        .agg(
            collect_ordered_list("mean", "pos").alias("mean"), F.max("ids").alias("ids")
        )
    )
    return centroids.join(means_df, "theme", "left").selectExpr(
        "theme",
        "coalesce(mean, centroid) AS centroid",
        "ids AS members",
        "NOT ids <=> members AS changed",
    )


def refine_by_kmeans(
    df: DataFrame, centroids: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> tuple[DataFrame, DataFrame]:
    """Run Lloyd's k-means until assignments stop changing or ``max_iterations`` is reached.

    Returns the rows with ``theme`` and ``distance`` in place of the embedding, and the final
    centroids. Empty clusters keep their previous centroid. MLlib's KMeans is not used because it
    cannot be initialized from the given centroids.
    """
    if max_iterations < 1:
        raise ValueError("k-means takes at least one iteration")
    centroids = materialize(
        centroids.selectExpr("theme", "centroid", "bigint(NULL) AS members")
    )
    for _ in range(max_iterations):
        assigned_df = with_two_nearest(df, centroids).select(*df.columns, "theme")
        centroids = materialize(_update_centroids(assigned_df, centroids))
        if centroids.filter("changed").isEmpty():
            break
    centroids = centroids.select("theme", "centroid")
    distances_df = with_centroid_distance(assigned_df, SideTable.of(centroids), "theme")
    other_columns = df.drop("embedding").columns
    return (
        distances_df.selectExpr(*other_columns, "theme", "topic_distance AS distance"),
        centroids,
    )
