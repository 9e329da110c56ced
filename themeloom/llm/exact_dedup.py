"""Exact deduplication against a persistent digest index, without Python UDFs.

The index is a regular Spark table, bucketed and sorted by digest. Each batch is reduced to one row
per digest and sort-merge anti-joined against the index, and the new digests are appended. Texts
are read once and never shuffled. The index is never shuffled either, regardless of its size.
"""

import hashlib
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from themeloom.llm.frames import column, joinable, salted_left_join, unique_column_name
from themeloom.runtime import materialize
from themeloom.sources import files

NUM_BUCKETS = 32
NUM_PASSES = 2

_INDEX_SCHEMA = "digest binary, keep_id bigint"
_BUCKETS_FILE = "_buckets"
# Matches whitespace runs except a single space, which is by far the most common and needs no work.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}+|[\x09-\x0D]"


def text_digest(text: Column | str) -> Column:
    """Hash text with SHA-256, collapsing ASCII whitespace runs to a space; null hashes as empty."""
    normalised = regexp_replace(coalesce(text, lit("")), _IRREGULAR_SPACE, " ")
    return unhex(sha2(normalised, 256))


@dataclass(frozen=True)
class DigestIndex:
    """A persistent mapping from each ingested ``digest`` to its canonical row's ``keep_id``."""

    spark: SparkSession
    table: str
    buckets: int

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, buckets: int = NUM_BUCKETS
    ) -> "DigestIndex":
        """Open the index at ``path``, creating it with the given number of ``buckets`` if missing.

        The directory is self-contained: any later session can open it, with or without a metastore.
        Each bucket is read by one task, so allow one bucket per few million texts; see ``copy_to``.
        """
        if buckets < 1:
            raise ValueError(f"an index needs at least one bucket, not {buckets}")
        buckets_path = f"{path}/{_BUCKETS_FILE}"
        if not files.exists(spark, buckets_path):
            files.write_text(spark, buckets_path, str(buckets))
        buckets = int(files.read_text(spark, buckets_path))
        index_key = f"{files.qualify_path(spark, path)} {buckets}"
        table = f"digest_index_{hashlib.sha256(index_key.encode()).hexdigest()[:24]}"
        location = str(path).replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({_INDEX_SCHEMA}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        return cls(spark, table, buckets)

    def entries(self) -> DataFrame:
        """Refresh and return the index table with a sort-merge join hint."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table).hint("merge")

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return rows whose ``digest`` is not in the index, partitioned to match its buckets."""
        return digests.repartition(self.buckets, "digest").join(
            self.entries(), "digest", "anti"
        )

    def add(self, entries: DataFrame) -> None:
        """Append new entries, writing at most one file per bucket; digests must be distinct."""
        self.unseen(entries.select("digest", "keep_id")).write.insertInto(self.table)

    def copy_to(self, path: str, buckets: int) -> "DigestIndex":
        """Copy the index, e.g. into more ``buckets``, without reading text or changing the source.

        An existing index at ``path`` keeps its bucket count and entries and gains the missing ones.
        This can merge two indexes, and an interrupted copy can be completed by rerunning it.
        """
        target = self.open(self.spark, path, buckets)
        target.add(self.entries())
        return target


def _id_range_filters(df: DataFrame, waves: int) -> list[Column]:
    """Build filters that split rows into similar-sized ``doc_id`` ranges, ascending, nulls last."""
    probabilities = [i / waves for i in range(1, waves)]
    bounds = (
        sorted(set(df.approxQuantile("doc_id", probabilities, 0.01)))
        if probabilities
        else []
    )
    bound_filters = [coalesce(col("doc_id") <= bound, lit(False)) for bound in bounds]
    return [
        upper & ~lower
        for lower, upper in pairwise([lit(False), *bound_filters, lit(True)])
    ]


def find_exact_duplicate_groups(
    documents: DataFrame, index: DigestIndex, waves: int = NUM_PASSES
) -> DataFrame:
    """Ingest a batch of ``doc_id`` and ``text`` into the index and flag the rows to keep.

    Texts are duplicates if they match after collapsing ASCII whitespace runs. The result has
    ``doc_id``, ``keep_id``, ``group_size`` (rows in this batch with the same text), ``kept`` and
    ``digest``. An already indexed text keeps its original canonical row. For a new text, the row
    with the smallest id is kept.

    The batch is appended in ``waves`` passes over ascending id ranges, so an interrupted run loses
    at most one pass. The number of passes never affects the result, and ingestion is idempotent.

    Null text is treated as empty, and texts are not truncated. Null ids sort last. Only one of any
    identical rows is kept. Other columns are ignored, and empty input gives an empty result.
    """
    if waves < 1:
        raise ValueError(f"a delivery needs at least one wave, not {waves}")
    rows = materialize(
        documents.select(
            col("doc_id").cast("bigint"),
            text_digest("text").alias("digest"),
            monotonically_increasing_id().alias("row_no"),
        )
    )
    for id_filter in _id_range_filters(rows, waves):
        index.add(
            rows.filter(id_filter)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("keep_id"))
        )
    groups = rows.groupBy("digest").agg(
        count("*").alias("group_size"),
        coalesce(min_by("row_no", "doc_id"), F.min("row_no")).alias("first_row"),
    )
    joined = salted_left_join(
        rows, materialize(groups.join(index.entries(), "digest")), ["digest"]
    )
    is_canonical = expr("row_no = first_row AND doc_id <=> keep_id")
    return joined.select(
        "doc_id", "keep_id", "group_size", is_canonical.alias("kept"), "digest"
    )


def drop_exact_duplicates(documents: DataFrame, index: DigestIndex) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicate_groups``, with all their original columns.

    The lookup table holds only the keys of dropped rows. As long as it is small enough to
    broadcast, text is shuffled only for rows that share both id and digest.
    """
    flagged = find_exact_duplicate_groups(documents, index)
    key_column = unique_column_name(documents, "digest")
    keep_column = unique_column_name(documents, "stays")
    duplicate_keys = joinable(
        flagged.filter("NOT kept")
        .select(
            struct("doc_id", "digest").alias(key_column),
            expr("doc_id <=> keep_id").alias(keep_column),
        )
        .distinct()
    )
    join_key = struct(
        expr("bigint(doc_id) AS doc_id"), text_digest("text").alias("digest")
    )
    joined = documents.withColumn(key_column, join_key).join(
        duplicate_keys, key_column, "left"
    )
    canonical_rows = joined.filter(col(keep_column)).dropDuplicates([key_column])
    deduplicated = joined.filter(col(keep_column).isNull()).unionByName(canonical_rows)
    return deduplicated.select(*map(column, documents.columns))
