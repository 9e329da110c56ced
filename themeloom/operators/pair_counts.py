"""Exact counts of words and word pairs, for jobs that keep only a small subset of them.

Most pairs are rare, so one row per pair would be shuffled and stored only to be discarded. Instead,
each task pre-aggregates a slice of text and emits one row per hash bucket. An entry always hashes
to the same bucket, so a bucket's totals are final and can be filtered before they become rows.
"""

import zlib
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from themeloom.functions.arrays import (
    Batches,
    Tokens,
    contiguous,
    slice_batches,
    index_in,
    split_tokens,
    to_lists,
    to_numpy,
)
from themeloom.functions.word_shapes import combine_hashes

BUCKETS_PER_TASK = 32

_MAX_SLICE_BYTES = 4 * 1024 * 1024


def choose_bucket_count(texts: DataFrame) -> int:
    """Scale the bucket count with the input so each bucket is a fraction of one task's data."""
    return BUCKETS_PER_TASK * max(1, texts.rdd.getNumPartitions())


def _sum_occurrences(counts: pa.Table) -> pa.Table:
    keys = counts.drop_columns("occurrences").column_names
    totals = counts.group_by(keys, use_threads=False).aggregate(
        [("occurrences", "sum")]
    )
    return totals.rename_columns({"occurrences_sum": "occurrences"})


def _count_slice(
    batch: pa.RecordBatch, connectors: pa.Array, by: Sequence[str]
) -> tuple[pa.Table, np.ndarray]:
    """Return the ``occurrences`` of each ``entry`` in a slice, and hashes stable across slices."""
    tokens = split_tokens(batch["lines"].flatten())
    encoded = tokens.values.dictionary_encode()
    token_ids = to_numpy(encoded.indices)
    is_word = (index_in(encoded.dictionary, connectors) < 0)[token_ids]
    word_ids = token_ids[is_word]
    line_indices = tokens.owner[is_word]
    row_indices = to_numpy(pc.list_parent_indices(batch["lines"]))[line_indices]
    preceding_connectors = Tokens(tokens.values, is_word.cumsum(), len(word_ids)).keep(
        pa.array(~is_word)
    )
    middles = preceding_connectors.joined().dictionary_encode()

    def count_by_keys(positions: np.ndarray, **keys: np.ndarray | pa.Array) -> pa.Table:
        groups = {name: batch[name].take(row_indices[positions]) for name in by}
        return _sum_occurrences(
            pa.table(
                {**keys, **groups, "occurrences": np.ones(len(positions), np.int64)}
            )
        )

    word_positions = np.flatnonzero(to_numpy(batch["with_words"])[row_indices])
    pair_ends = np.flatnonzero(np.diff(line_indices) == 0) + 1
    word_counts = count_by_keys(word_positions, first=word_ids[word_positions])
    middle_ids = middles.indices.take(pair_ends)
    pair_counts = count_by_keys(
        pair_ends,
        first=word_ids[pair_ends - 1],
        middle=middle_ids,
        last=word_ids[pair_ends],
    )
    counts = pa.concat_tables([pair_counts, word_counts], promote_options="default")

    middle_texts = pc.if_else(
        pc.equal(middles.dictionary, ""), None, middles.dictionary
    )
    first, last = (
        encoded.dictionary.take(counts[column]) for column in ("first", "last")
    )
    parts = first, middle_texts.take(counts["middle"]), last
    entries = pc.binary_join_element_wise(*parts, " ", null_handling="skip")
    # Single-word entries have a null last word, which becomes index -1: the appended zero.
    checksums = np.array(
        [*map(zlib.crc32, encoded.dictionary.cast(pa.binary()).to_pylist()), 0]
    )
    hashes = combine_hashes(
        *(
            checksums[to_numpy(counts[column].fill_null(-1))]
            for column in ("first", "last")
        )
    )
    return counts.select([*by, "occurrences"]).append_column("entry", entries), hashes


def _pack_buckets(counts: pa.Table, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Pack counts into one row per bucket: entries newline-delimited, other columns as lists."""
    order, (unique_buckets, sizes) = np.argsort(bucket_ids), np.unique(
        bucket_ids, return_counts=True
    )
    row_indices = np.repeat(np.arange(len(unique_buckets)), sizes)
    lists = {
        name: to_lists(
            contiguous(counts[name]).take(order), row_indices, len(unique_buckets)
        )
        for name in counts.column_names
    }
    return pa.record_batch(
        {
            "bucket": unique_buckets,
            **lists,
            "entry": pc.binary_join(lists["entry"], "\n"),
        }
    )


def count_and_select_entries(
    texts: DataFrame,
    num_buckets: int,
    select_entries: Callable[[pa.Table], pa.Table],
    schema: str,
    connectors: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the pairs in all ``lines``, plus single words in rows where ``with_words`` is true.

    A pair is two consecutive words and any connectors between them, joined by spaces.
    ``select_entries`` receives the total ``occurrences`` of each ``entry`` in one bucket, grouped
    by the ``by`` columns, and returns rows matching ``schema``.
    """
    connector_array = pa.array(connectors, pa.string())

    def count_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, _MAX_SLICE_BYTES):
            counts, hashes = _count_slice(batch, connector_array, by)
            yield _pack_buckets(counts, hashes % num_buckets)

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        lists = {name: bucket[name] for name in (*by, "occurrences")}
        lists["entry"] = pc.split_pattern(bucket["entry"], "\n")
        return select_entries(
            _sum_occurrences(
                pa.table({name: pc.list_flatten(lists[name]) for name in lists})
            )
        )

    group_fields = (f"`{name}` array<{dict(texts.dtypes)[name]}>" for name in by)
    packed_schema = ", ".join(
        ["bucket bigint", *group_fields, "occurrences array<bigint>", "entry string"]
    )
    partial_counts = texts.select(*by, "lines", "with_words").mapInArrow(
        count_batches, packed_schema
    )
    return partial_counts.groupBy("bucket").applyInArrow(aggregate_bucket, schema)
