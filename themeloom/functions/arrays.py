"""Vectorised conversions between Arrow batches and numpy arrays."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 1024 * 1024

# Non-ASCII Unicode whitespace, in Arrow's regex syntax (RE2).
_WIDE_SPACE = (
    r"[\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)


class Tokens(NamedTuple):
    """Flattened tokens of a batch of texts; ``owner`` holds each token's source text index."""

    values: pa.Array
    owner: np.ndarray
    texts: int

    def keep(self, mask: pa.Array) -> "Tokens":
        """Return the tokens where ``mask`` is true."""
        return Tokens(self.values.filter(mask), self.owner[to_numpy(mask)], self.texts)

    def count_per_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the tokens in each text where ``mask`` is true."""
        return np.bincount(self.owner[mask], minlength=self.texts).astype(np.int32)

    def joined(self) -> pa.Array:
        """Join each text's tokens into a space-separated string."""
        return pc.binary_join(to_lists(self.values, self.owner, self.texts), " ")


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Batches:
    if len(batch) < 2 or batch.nbytes <= max_bytes:
        yield batch
    else:
        yield from _split_batch(batch[: len(batch) // 2], max_bytes)
        yield from _split_batch(batch[len(batch) // 2 :], max_bytes)


def slice_batches(batches: Batches, max_bytes: int = SLICE_BYTES) -> Batches:
    """Yield slices of at most ``max_bytes`` in row order; an oversized row gets its own slice.

    Token processing uses tens of times the text's size in memory, and workers retain that memory.
    """
    for batch in batches:
        yield from _split_batch(batch, max_bytes)
        pa.default_memory_pool().release_unused()


def contiguous(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a table or batch column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column without nulls to a numpy array."""
    return contiguous(column).to_numpy(zero_copy_only=False)


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of numeric lists of length ``width`` to a float64 matrix."""
    values = to_numpy(contiguous(column).flatten())
    return values.astype(np.float64, copy=False).reshape(len(column), width)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_lists(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, num_rows: int
) -> pa.Array:
    """Group ``values`` into one list per row by ``row_indices``, which must be non-decreasing."""
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def with_columns(batch: pa.RecordBatch, drop: list[str], **columns) -> pa.RecordBatch:
    """Return a batch with the ``drop`` columns removed and ``columns`` appended."""
    retained_columns = {
        name: batch[name] for name in batch.schema.names if name not in drop
    }
    return pa.record_batch({**retained_columns, **columns})


def derive_schema(df: DataFrame, drop: list[str], added_ddl: str) -> str:
    """Build the DDL schema for ``with_columns`` output; ``added_ddl`` declares the new columns."""
    retained_fields = [
        f"`{name}` {dtype}" for name, dtype in df.dtypes if name not in drop
    ]
    return ", ".join([*retained_fields, added_ddl])


def split_tokens(texts: pa.Array) -> Tokens:
    """Split texts on Unicode whitespace; a null text produces no tokens."""
    normalized = pc.replace_substring_regex(texts.cast(pa.string()), _WIDE_SPACE, " ")
    token_lists = pc.ascii_split_whitespace(normalized.fill_null(""))
    tokens = Tokens(
        token_lists.flatten(), to_numpy(pc.list_parent_indices(token_lists)), len(texts)
    )
    return tokens.keep(pc.not_equal(tokens.values, ""))


def lower_case(forms: pa.Array) -> pa.Array:
    """Lowercase word forms with full Unicode case mapping, which Spark uses and Arrow lacks."""
    return pa.array([form.lower() for form in forms.to_pylist()], pa.string())


def index_in(values: pa.Array, keys: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the index of each value in ``keys``, or -1 if it is not found."""
    return to_numpy(
        pc.index_in(values, contiguous(keys).cast(values.type)).fill_null(-1)
    )
