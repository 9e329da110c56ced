"""Build packed training sequences in training order.

Packing sorts chunks by length, which would undo any earlier interleaving of documents. Each source
is therefore packed separately, and its sequences become the blocks of a Pfair schedule. In any
prefix of the output, every source is less than one sequence away from its target share.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from themeloom.llm.frames import joinable, salted_left_join
from themeloom.llm.mixing import MixtureConfig, schedule_sources
from themeloom.llm.packing import CAPACITY, assemble_sequences, chunk_documents
from themeloom.llm.packing_plan import Placement, plan_packing
from themeloom.operators.ordering import with_group_positions
from themeloom.runtime import materialize, materialize_as_parquet


def _plan_packing_by_source(chunks: DataFrame, capacity: int) -> DataFrame:
    """Compute placement ``steps`` per source and chunk length; tasks read one row per length."""

    def plan_source(histogram: pa.Table) -> pa.Table:
        counts = dict(
            zip(histogram["length"].to_pylist(), histogram["count"].to_pylist())
        )
        steps = pa.Table.from_pylist(
            [step._asdict() for step in plan_packing(counts, capacity)]
        )
        return steps.append_column(
            "source_key", pa.repeat(histogram["source_key"][0], len(steps))
        )

    schema = ", ".join(
        [*(f"{name} bigint" for name in Placement._fields), "source_key string"]
    )
    return (
        chunks.groupBy("source_key", "length")
        .count()
        .repartition(chunks.sparkSession.sparkContext.defaultParallelism, "source_key")
        .groupBy("source_key")
        .applyInArrow(plan_source, schema)
        .groupBy("source_key", "length")
        .agg(collect_list(struct(*Placement._fields[1:])).alias("steps"))
    )


def _pack_by_source(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence`` (source key and number) and an ``offset`` within it."""
    metadata_df = chunks.selectExpr(
        "row_no", "source", "length", "draw", "to_json(struct(source)) AS source_key"
    )
    ranked_df = with_group_positions(
        metadata_df, "source_key", [desc("length"), "draw", "row_no"]
    )
    sequence_number_sql = "first_sequence + (position - first_rank) div per_sequence"
    return (
        salted_left_join(
            ranked_df,
            _plan_packing_by_source(metadata_df, capacity),
            ["source_key", "length"],
        )
        .selectExpr("*", "inline(steps)")
        .filter("position >= first_rank AND position < first_rank + pieces")
        .selectExpr(
            "row_no",
            "source",
            f"struct(source_key, {sequence_number_sql} AS number) AS sequence",
            "first_offset + (position - first_rank) % per_sequence * length AS offset",
        )
    )


def build_training_sequences(
    documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, seed: int = 0
) -> DataFrame:
    """Pack documents (``doc_id``, ``source``, ``text``) into sequences interleaved by source.

    Each row has a contiguous, zero-based ``sequence_id`` that orders the result; the ``source``,
    ``length`` and token ``ids``; and per-chunk arrays of ``offsets`` in the sequence, ``doc_ids``
    and ``starts`` in the document. Sources are weighted by sequence count, and ``seed`` randomises
    the order of their sequences. Texts are tokenised once and never shuffled. Token ids are
    shuffled once, or twice if the chunk placements are too large to broadcast.

    A null source is treated as a separate source, and a null or empty text yields only the end
    token. Long texts are chunked, not truncated. Duplicate rows and rows with null ids are kept.
    Ties are broken by hash for chunk lengths and by source name for scheduling deadlines. Other
    columns are not read, and empty input returns no rows.
    """
    texts_df = documents.selectExpr(
        "struct(doc_id, string(source) AS source) AS origin", "text"
    )
    chunks_df = materialize_as_parquet(
        chunk_documents(texts_df, tokenizer_file, capacity, id_column="origin").select(
            "origin.*",
            "start",
            "length",
            "ids",
            xxhash64("origin", "start", "ids").alias("draw"),
            monotonically_increasing_id().alias("row_no"),
        )
    )
    placements_df = materialize(_pack_by_source(chunks_df, capacity))
    mixture_config = MixtureConfig(keep_share=1, block_size=1, seed=seed)
    schedule_df = schedule_sources(
        placements_df.filter("offset = 0"), mixture_config, "sequence", size=lit(1)
    )
    assignments_df = placements_df.join(
        schedule_df.selectExpr("sequence", "slot AS sequence_id"), "sequence"
    )
    packed_df = chunks_df.join(
        joinable(assignments_df.select("row_no", "sequence_id", "offset")), "row_no"
    )
    return (
        assemble_sequences(
            packed_df.repartitionByRange("sequence_id"), ["source", "doc_id", "start"]
        )
        .withColumn("source", col("sources")[0])
        .select(
            "sequence_id", "source", "length", "ids", "offsets", "doc_ids", "starts"
        )
        .sortWithinPartitions("sequence_id")
    )
