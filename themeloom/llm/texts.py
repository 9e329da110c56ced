"""Vectorized helpers for slicing, tokenizing and hashing text columns within a task."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from themeloom.functions.arrays import Tokens, to_numpy
from themeloom.runtime import session_settings

SLICE_BYTES = 2 * 1024 * 1024
BATCH_BYTES = 1024 * 1024

_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches sent to Python to about ``BATCH_BYTES``.

    The default limit is 64 MB. The JVM holds several off-heap copies of each batch and the Python
    worker holds another, so slicing within the task cannot reduce this memory usage.
    """
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES}
    )


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Return row slices of about ``slice_bytes`` each, to bound a task's working memory."""
    ends = np.cumsum(to_numpy(pc.binary_length(texts)), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(ends // slice_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text column one slice at a time, treating nulls as empty strings."""

    @arrow_udf(result_type)
    def map_slices(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[rows].cast(pa.string())
            for rows in iter_text_slices(texts, slice_bytes)
        )
        return pa.concat_arrays([func(chunk) for chunk in chunks])

    return map_slices(sanitize_text(text))


def split_words(texts: pa.Array) -> Tokens:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = Tokens(
        word_lists.flatten(), to_numpy(pc.list_parent_indices(word_lists)), len(texts)
    )
    return words.keep(pc.not_equal(words.values, ""))


def encode(values: pa.Array | np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode values, returning the dictionary (in first-seen order) and the indices."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary, to_numpy(encoded.indices).astype(np.int64)


def to_bytes_and_offsets(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and the strings' start offsets followed by the total length."""
    single_list = pa.ListArray.from_arrays([0, len(strings)], strings.cast(pa.binary()))
    ends = np.cumsum(to_numpy(pc.binary_length(strings)), dtype=np.int64)
    return pc.binary_join(single_list, b"")[0].as_py(), np.concatenate([[0], ends])


def translate_bytes(texts: pa.Array, table: bytes) -> pa.Array:
    """Map each byte through a translation table, which must preserve UTF-8 validity."""
    data, offsets = to_bytes_and_offsets(texts)
    buffers = map(pa.py_buffer, (offsets.astype(np.int32), data.translate(table)))
    return pa.StringArray.from_buffers(len(texts), *buffers)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers so that each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX_MULTIPLIER
    return values ^ (values >> np.uint64(32))


class SpanHasher:
    """Vectorized hasher for spans of a byte string, based on prefix sums of a rolling hash."""

    def __init__(self, data: bytes):
        powers = np.cumprod(np.full(len(data), _HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(data) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(powers * np.frombuffer(data, np.uint8), out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix_bits(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string that is stable across processes."""
    data, offsets = to_bytes_and_offsets(strings)
    return SpanHasher(data)(offsets[:-1], offsets[1:])
