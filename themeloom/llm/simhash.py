"""Detect near-duplicate documents using SimHash fingerprints (Charikar, 2002) of word shingles."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    max_by,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from themeloom.llm.components import connected_components
from themeloom.llm.frames import column, joinable, salted_left_join, unique_column_name
from themeloom.llm.texts import to_bytes_and_offsets, map_texts, split_words
from themeloom.llm.vantage_tree import SHARD_ROWS, build_hamming_edges
from themeloom.runtime import materialize, materialize_with_count

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each shingle and the index of the text it belongs to."""
    words = split_words(pc.ascii_lower(texts))
    word_bytes, offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(words.values, "", " ")
    )
    word_counts = np.bincount(words.owner, minlength=len(texts))
    shingle_starts = np.arange(len(words.owner))
    shingle_ends = shingle_starts + np.minimum(word_counts, shingle_words)[words.owner]
    in_bounds = shingle_ends <= np.cumsum(word_counts)[words.owner]
    spans = zip(
        offsets[shingle_starts[in_bounds]].tolist(),
        (offsets[shingle_ends[in_bounds]] - 1).tolist(),
    )
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(word_bytes[start:end], HASH_SEED) for start, end in spans), "<u8"
    )
    return hashes, words.owner[in_bounds]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, text_indices = _hash_shingles(texts, shingle_words)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return pa.array(np.packbits(majority_bits, axis=1).view("<i8").ravel())


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in more than half of a text's XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Repeated shingles count each time. A
    text with fewer than ``shingle_words`` words forms one shingle; null or blank text returns zero.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the smallest connected id).

    Fingerprints within Hamming distance ``max_distance`` are connected, and the search is exact.
    They are deduplicated first, so a duplicate group can be any size. Texts are hashed in full;
    null and empty texts match each other. Duplicate rows are preserved. A row with a null id takes
    the component of a row with the same fingerprint and a non-null id, or null if there is none.
    Ids must be integers. Empty input returns no rows, and other columns are not read.
    """
    fingerprints_df = materialize(
        documents.select(
            column(id_column).cast("bigint").alias("id"),
            fingerprint(column(text_column), shingle_words).alias("fingerprint"),
        )
    )
    nodes_df, node_count = materialize_with_count(
        fingerprints_df.filter("id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("id").alias("node"))
    )
    roots_df = connected_components(
        build_hamming_edges(nodes_df, node_count, max_distance, shard_rows)
    )
    components_df = nodes_df.join(roots_df, "node", "left").select(
        "fingerprint", coalesce("root", "node").alias("component_id")
    )
    groups_df = salted_left_join(fingerprints_df, components_df, ["fingerprint"])
    return groups_df.withColumnRenamed("id", id_column)


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Rows that share an id count as one document, and one is kept unless all are near duplicates of
    documents with smaller ids. Rows with a null id are compared as usual, but kept only if their
    group has no non-null id. Temporary columns never collide with input columns. Text is not
    shuffled as long as the ids to drop are few enough to broadcast.
    """
    key_column = unique_column_name(documents, "document_key")
    fingerprint_column = unique_column_name(documents, "unseen")
    columns = [column(name) for name in documents.columns]
    text = column(text_column)
    surrogate_id = shiftrightunsigned(xxhash64(text), 2) + 2**62
    keyed_df = documents.withColumn(
        key_column, coalesce(column(id_column), surrogate_id)
    )
    groups_df = find_near_duplicate_groups(
        keyed_df, key_column, text_column, shingle_words, max_distance
    )
    root_fingerprint = when(col(key_column) == col("component_id"), col("fingerprint"))
    duplicate_keys_df = joinable(
        groups_df.groupBy(key_column)
        .agg(
            F.min(root_fingerprint).alias(fingerprint_column), count("*").alias("rows")
        )
        .filter(col(fingerprint_column).isNull() | (col("rows") > 1))
        .drop("rows")
    )
    deduplicated_df = keyed_df.join(duplicate_keys_df, key_column, "left_anti").select(
        *columns
    )
    shared_keys_df = duplicate_keys_df.filter(col(fingerprint_column).isNotNull())
    if shared_keys_df.isEmpty():
        return deduplicated_df
    # Rehash only rows that share an id, to find one that does not duplicate an earlier document.
    priority = struct(
        fingerprint(text, shingle_words) == col(fingerprint_column), xxhash64(text)
    )
    candidates_df = keyed_df.join(shared_keys_df, key_column).select(
        key_column, struct(*columns), priority
    )
    best_row = max_by("row", "merit").alias("best")
    return deduplicated_df.union(
        candidates_df.toDF("id", "row", "merit")
        .groupBy("id")
        .agg(best_row)
        .select("best.*")
    )
