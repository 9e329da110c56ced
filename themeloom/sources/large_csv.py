"""Split CSV files of any size into blocks of complete records in parallel.

A task cannot tell whether its chunk of lines starts inside a record, or whether a quote it leaves
open is ever closed. Each chunk is therefore reduced to a small summary, and the summaries are
scanned per file: backward to compute each chunk's lookahead, then forward to resolve its initial
parser state. Only the summaries and the records that span chunk boundaries are shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count_if,
    expr,
    lit,
    min_by,
    octet_length,
    regexp_like,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from themeloom.functions import csv_lines, csv_syntax
from themeloom.functions.arrays import Batches, to_numpy
from themeloom.functions.csv_lines import END_OF_FILE, UNKNOWN, Lookahead, LineBlock
from themeloom.functions.vectors import collect_ordered_list
from themeloom.operators.side_table import SideTable
from themeloom.runtime import materialize, materialize_as_parquet
from themeloom.sources import files

MAX_RECORD_BYTES = 16 * 1024 * 1024

_KEY = ["path", "split_start", "stretch_no"]
_KEY_SCHEMA = "path string, split_start bigint, stretch_no bigint"
_RUNS = pa.list_(
    pa.struct(zip(csv_lines.LineSegment._fields, ["int64", "int64", "bool", "bool"]))
)


def _read_chunks(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read files as chunks of ``lines``, materialized so all steps see the same boundaries."""

    def group_lines(batches: Batches) -> Batches:
        chunk_ids = count()
        for batch in batches:
            boundaries = np.flatnonzero(np.diff(to_numpy(batch["split_id"]))) + 1
            for start, end in pairwise([0, *boundaries, len(batch)]):
                lines = pa.ListArray.from_arrays(
                    [0, end - start], batch["line"][start:end]
                )
                split_key = batch.select(_KEY[:2]).slice(start, 1)
                yield pa.record_batch(
                    [*split_key.columns, [next(chunk_ids)], lines], [*_KEY, "lines"]
                )

    lines = spark.read.text([*map(files.literal, paths)], lineSep="\n").selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS split_id",
        "binary(value || '\\n') AS line",
    )
    chunks = lines.mapInArrow(
        group_lines, f"{_KEY_SCHEMA}, lines array<binary>"
    ).withColumns(
        {
            "path": expr("url_decode(replace(path, '+', '%2B'))"),
            "lines": col("lines").cast("array<string>"),
        }
    )
    return materialize_as_parquet(chunks)


def _detect_layouts(chunks: DataFrame, titles: Sequence[str]) -> SideTable:
    """Return the ``header`` and column layout of each non-blank file."""
    text_df = chunks.withColumn("text", array_join("lines", ""))
    header = min_by(csv_syntax.extract_header("text"), struct(*_KEY[1:])).alias(
        "header"
    )
    headers = (
        text_df.where(~col("text").rlike(csv_syntax.BLANK)).groupBy("path").agg(header)
    )
    return SideTable.of(csv_syntax.with_header_layout(headers, titles))


def _compute_line_flags(line: Column) -> Column:
    def classify(text: Column, complete_flag: int, open_flag: int) -> Column:
        is_complete, is_open = map(
            text.rlike, (csv_syntax.WHOLE_RECORD, csv_syntax.LEAVES_FIELD_OPEN)
        )
        return when(is_complete, complete_flag).when(is_open, open_flag).otherwise(0)

    between_records_flags = classify(line, csv_lines.WHOLE, csv_lines.OPENS)
    in_quotes_flags = classify(
        concat(lit('"'), line), csv_lines.CLOSES, csv_lines.KEEPS
    )
    looks_like_start = regexp_like(line, concat(lit(r"\A"), "record_start"))
    is_false_close = looks_like_start & line.rlike(csv_syntax.OPENING_THEN_STRAY_QUOTE)
    quoted_line_flags = (
        between_records_flags
        + in_quotes_flags.bitwiseAND(
            when(is_false_close, ~csv_lines.CLOSES).otherwise(~0)
        )
        + csv_lines.QUOTED
        + csv_lines.STRAY * line.rlike(csv_syntax.STRAY_QUOTE).cast("int")
        + csv_lines.REOPENS
        * (looks_like_start & line.rlike(csv_syntax.ONLY_OPENING_QUOTE)).cast("int")
    )
    flags = when(line.contains('"'), quoted_line_flags).otherwise(
        csv_lines.WHOLE + csv_lines.KEEPS
    )
    return flags + csv_lines.LOOKS_LIKE_START * looks_like_start.cast("int")


def _iter_chunks(batches: Batches) -> Iterator[tuple[dict, LineBlock]]:
    for batch in batches:
        rows = batch.drop_columns(list(LineBlock._fields)).to_pylist()
        for row, flags, sizes in zip(rows, batch["flags"], batch["sizes"]):
            yield row, LineBlock(to_numpy(flags.values), to_numpy(sizes.values))


def _sort_chunks(file: pa.Table) -> pa.Table:
    return file.sort_by([(name, "ascending") for name in _KEY])


def _compute_lookaheads(flags_df: DataFrame) -> DataFrame:
    """Compute the lookahead from the end of each chunk."""

    def summarize_chunks(batches: Batches) -> Batches:
        for key, chunk in _iter_chunks(batches):
            local_lookahead = Lookahead(
                *(values[0] for values in chunk.outlooks(UNKNOWN))
            )
            close_distances, *_ = chunk.outlooks(UNKNOWN._replace(stray=1.0))
            extra_fields = {
                "closes_before_stray": close_distances[0],
                "size": chunk.sizes.sum(),
            }
            yield pa.RecordBatch.from_pylist(
                [key | local_lookahead._asdict() | extra_fields]
            )

    def propagate_lookaheads(file: pa.Table) -> pa.Table:
        file = _sort_chunks(file)
        lookaheads = [END_OF_FILE]
        for row in file[1:].to_pylist()[::-1]:
            next_lookahead = lookaheads[-1]
            close_distance = row[
                "closes_before_stray" if next_lookahead.stray else "closes"
            ]
            fallbacks = (
                row["size"] + next_lookahead.closes,
                row["size"] + next_lookahead.restarts,
                next_lookahead.stray,
            )
            pairs = zip((close_distance, row["restarts"], row["stray"]), fallbacks)
            lookaheads.append(
                Lookahead(
                    *(
                        fallback if math.isnan(local) else local
                        for local, fallback in pairs
                    )
                )
            )
        return pa.table(
            [*file.select(_KEY).columns, *np.transpose(lookaheads[::-1])], column_names
        )

    column_names = [*_KEY, *Lookahead._fields]
    schema = f"{_KEY_SCHEMA}, closes double, restarts double, stray double"
    summaries = flags_df.mapInArrow(
        summarize_chunks, f"{schema}, closes_before_stray double, size bigint"
    )
    return summaries.groupBy("path").applyInArrow(propagate_lookaheads, schema)


def _runs(flags_df: DataFrame, max_bytes: int) -> DataFrame:
    """Compute each chunk's line segments (``runs``) from the previous chunk's exit state."""

    def parse_from_all_states(batches: Batches) -> Batches:
        for row, chunk in _iter_chunks(batches):
            exit_states, segments = zip(
                *chunk.readings(Lookahead(*map(row.pop, Lookahead._fields)), max_bytes)
            )
            segments_array = pa.array([segments], pa.list_(_RUNS))
            yield pa.RecordBatch.from_pylist(
                [row | {"exits": exit_states}]
            ).append_column("runs", segments_array)

    def resolve_segments(file: pa.Table) -> pa.Table:
        file = _sort_chunks(file)
        state = csv_lines.BETWEEN
        indices = []
        for chunk_index, exit_states in enumerate(file["exits"].to_pylist()):
            indices.append(chunk_index * len(exit_states) + state)
            state = exit_states[state]
        return file.select(_KEY).append_column(
            "runs", pc.list_flatten(file["runs"]).take(indices)
        )

    segments_type = from_arrow_type(_RUNS).simpleString()
    with_lookahead_df = flags_df.join(
        SideTable.of(_compute_lookaheads(flags_df)).joinable, _KEY
    )
    schema = f"{_KEY_SCHEMA}, exits array<bigint>, runs array<{segments_type}>"
    candidate_parses = with_lookahead_df.mapInArrow(parse_from_all_states, schema)
    return candidate_parses.groupBy("path").applyInArrow(
        resolve_segments, f"{_KEY_SCHEMA}, runs {segments_type}"
    )


def read_record_blocks(
    spark: SparkSession, paths: list[str], titles: Sequence[str]
) -> DataFrame:
    """Read files as blocks of complete records, with columns ``path``, ``place`` and ``text``.

    Only single-line records can exceed ``MAX_RECORD_BYTES``. A quoted field that would push a
    multiline record over the limit is treated as unterminated.
    """
    chunks = _read_chunks(spark, paths)
    flags_df = materialize(
        chunks.join(_detect_layouts(chunks, titles).joinable, "path").select(
            *_KEY,
            transform("lines", _compute_line_flags).alias("flags"),
            transform("lines", octet_length).alias("sizes"),
        )
    )
    segmented_df = chunks.join(
        SideTable.of(_runs(flags_df, MAX_RECORD_BYTES)).joinable, _KEY
    )

    def extract_segments(predicate: str) -> DataFrame:
        text_expr = (
            "array_join(slice(lines, int(run.first) + 1, int(run.lines)), '') AS text"
        )
        segment_expr = f"struct(struct(split_start, stretch_no, run.first) AS place, {text_expr}, run.continues)"
        return segmented_df.selectExpr(
            "path",
            f"inline(transform(filter(runs, {predicate}), run -> {segment_expr}))",
        )

    record_no = count_if(~col("continues")).over(
        Window.partitionBy("path").orderBy("place")
    )
    reassembled_df = (
        extract_segments("run -> run.continues OR run.unfinished")
        .withColumn("record_no", record_no)
        .groupBy("path", "record_no")
        .agg(F.min("place"), array_join(collect_ordered_list("text", "place"), ""))
    )
    complete_df = extract_segments("run -> NOT (run.continues OR run.unfinished)")
    return complete_df.drop("continues").union(
        materialize(reassembled_df.drop("record_no"))
    )
