"""Pack tokenised documents into training sequences, splitting only those that exceed capacity."""

import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from themeloom.functions.arrays import Batches
from themeloom.llm.frames import column
from themeloom.llm.packing_plan import (
    NUM_GROUPS,
    LARGE_CHUNK_FRACTION,
    Placement,
    plan_packing,
)
from themeloom.llm.texts import to_bytes_and_offsets, iter_text_slices, sanitize_text
from themeloom.llm.tokens import ID_TYPE, TextEncoder
from themeloom.operators.ordering import number_rows
from themeloom.operators.sharing import collect_bounded
from themeloom.runtime import materialize, create_small_df

CAPACITY = 2048

_SLICE_BYTES = 4 * 1024 * 1024


def _chunk_tokens(doc_ids: pa.Array, tokens: pa.Array, capacity: int) -> pa.RecordBatch:
    data, offsets = to_bytes_and_offsets(tokens)
    lengths = np.diff(offsets) // ID_TYPE.itemsize
    doc_idx = np.repeat(np.arange(len(doc_ids)), -(-lengths // capacity))
    chunk_idx = np.arange(len(doc_idx)) - np.searchsorted(doc_idx, doc_idx)
    bounds = [
        *(offsets[doc_idx] + chunk_idx * capacity * ID_TYPE.itemsize).tolist(),
        len(data),
    ]
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": chunk_idx * capacity,
            "length": np.minimum(lengths[doc_idx] - chunk_idx * capacity, capacity),
            "ids": pa.array(
                [data[start:end] for start, end in zip(bounds, bounds[1:])], pa.binary()
            ),
        }
    )


def chunk_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    eos_token_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each full text, append ``eos_token_id``, and split it every ``capacity`` tokens.

    Each row has the document id, the zero-based chunk index ``piece``, the chunk's ``start`` and
    ``length`` in tokens, and its token ``ids`` as little-endian uint32 values. Null or empty text
    yields only the EOS token. Duplicate rows and null ids are processed like any other document,
    empty input returns no rows, and other columns are not read. The tokenizer file is read on the
    driver and broadcast to the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(file.read())
    eos_bytes = np.array(eos_token_id, ID_TYPE).tobytes()

    def tokenise(batches: Batches) -> Batches:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = None
        for batch in batches:
            encoder = encoder or TextEncoder(tokenizer_broadcast.value)
            for rows in iter_text_slices(batch["text"], _SLICE_BYTES):
                tokens = encoder(batch["text"][rows].cast(pa.string()))
                tokens_with_eos = pc.binary_join_element_wise(tokens, eos_bytes, b"")
                yield _chunk_tokens(batch["id"][rows], tokens_with_eos, capacity)
        # The Python worker is reused, and would otherwise hold its buffers while other stages run.
        pa.default_memory_pool().release_unused()

    texts_df = documents.select(
        column(id_column).alias("id"), sanitize_text(column(text_column)).alias("text")
    )
    schema = f"id {texts_df.dtypes[0][1]}, piece int, start bigint, length bigint, ids binary"
    return texts_df.mapInArrow(tokenise, schema).withColumnRenamed("id", id_column)


def pack_chunks(
    chunks: DataFrame,
    capacity: int = CAPACITY,
    n_groups: int = NUM_GROUPS,
    large_share: float = LARGE_CHUNK_FRACTION,
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset`` within it, both zero-based and contiguous.

    A single global plan is built from the histogram of ``length``; see ``packing_plan``. Chunks are
    then ranked by a range-partitioned sort, which splits even the most frequent length across
    partitions, and matched to the plan by rank. Length ties are broken by a hash of the columns,
    and duplicate rows each get their own position. A length that is null or outside 1 to
    ``capacity`` raises an error. Empty input returns no rows, and existing columns with the two
    output names are overwritten.
    """
    chunk_struct = struct(*map(column, chunks.drop("sequence_id", "offset").columns))
    materialized_df = materialize(
        chunks.select(
            chunk_struct.alias("piece"),
            coalesce(col("length").cast("bigint"), lit(0)).alias("length"),
            xxhash64(chunk_struct).alias("draw"),
            monotonically_increasing_id().alias("row_no"),
        )
    )
    counts = dict(
        collect_bounded(
            materialized_df.groupBy("length").count(), "the list of lengths", capacity
        )
    )
    plan_df = create_small_df(
        chunks.sparkSession,
        plan_packing(counts, capacity, n_groups, large_share),
        ", ".join(f"{name} bigint" for name in Placement._fields),
    )
    # Safe to broadcast: the capacity bounds the plan to a few thousand rows for any chunk count.
    return (
        number_rows(materialized_df, [desc("length"), "draw", "row_no"], "rank")
        .join(broadcast(plan_df), "length")
        .filter("rank >= first_rank AND rank < first_rank + pieces")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(
    packed_chunks: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per sequence with its ``length``, token ``ids`` and chunk start ``offsets``.

    Each of ``extra_columns`` is collected in the same chunk order into an array named ``<name>s``.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "ids", *extra_columns))
    ).alias("pieces")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks)
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            *(f"pieces.{name} AS {name}s" for name in ("offset", *extra_columns)),
        )
    )
