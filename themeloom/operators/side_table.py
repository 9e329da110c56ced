"""Keyed lookup tables for Spark tasks, such as a dictionary or a model's term weights.

An operator defines one function over a batch of rows and an Arrow table. Depending on the side
table's size, this module supplies either the full broadcast table or only the rows the batch needs.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
)

from themeloom.functions.arrays import (
    SLICE_BYTES,
    Batches,
    contiguous,
    from_matrix,
    slice_batches,
    index_in,
    to_matrix,
)
from themeloom.operators.sharing import measure_for_broadcast, sum_over_batches
from themeloom.runtime import cached, materialize

ROWS_PER_BLOCK = 20_000

_BLOCK_KEY = ["_part", "_block"]
# A kernel may hash the table's keys per slice, so slices scale with the table to amortise the cost.
_SLICE_BYTES_PER_KEY = 4

Kernel = Callable[[Batches, pa.Table], Batches]
MeasureFunction = Callable[[pa.Table], np.ndarray]
TableTransform = Callable[[pa.Table], pa.Table]


class BatchSums(NamedTuple):
    """Partial sums from one bag-of-words batch in ``SideTable.accumulate``."""

    positions: np.ndarray
    vectors: np.ndarray
    overall: np.ndarray


class Blocks(NamedTuple):
    """Row blocks across ``tasks`` partitions, with each block's lookup keys in ``asked``."""

    rows: DataFrame
    asked: DataFrame
    tasks: int

    @classmethod
    def of(cls, rows: DataFrame, key: str, lookup_keys: Column) -> "Blocks":
        """Split each partition into blocks, keeping one task per input partition."""
        block_expr = f"monotonically_increasing_id() div {ROWS_PER_BLOCK} AS _block"
        blocks_df = materialize(
            rows.selectExpr("*", "spark_partition_id() AS _part", block_expr)
        )
        num_partitions = max(1, blocks_df.rdd.getNumPartitions())
        keys_df = blocks_df.select(
            *_BLOCK_KEY, explode(lookup_keys).alias(key)
        ).distinct()
        return cls(
            _repartition_blocks(blocks_df, num_partitions), keys_df, num_partitions
        )


Rows = DataFrame | Blocks


def _repartition_blocks(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition blocks by source partition ID, since hashing so few keys would cause skew."""
    return (
        df.toDF(*df.columns)
        .repartitionById(num_partitions, "_part")
        .sortWithinPartitions(*_BLOCK_KEY)
    )


def _run_kernel(kernel: Kernel, batches: Batches, table: pa.Table) -> Batches:
    max_bytes = max(SLICE_BYTES, _SLICE_BYTES_PER_KEY * table.num_rows)
    return kernel(slice_batches(batches, max_bytes), table)


class SideTable(ABC):
    """A lookup table for Spark tasks. Create instances with ``SideTable.of``."""

    frame: DataFrame

    @staticmethod
    def of(df: DataFrame) -> "SideTable":
        """Materialize a DataFrame and collect it only if it is small enough to broadcast."""
        materialized_df, can_broadcast = measure_for_broadcast(df)
        if can_broadcast:
            return BroadcastSideTable(df.sparkSession, materialized_df.toArrow())
        return DistributedSideTable(materialized_df)

    @property
    @abstractmethod
    def joinable(self) -> DataFrame:
        """The DataFrame to use in joins, with a broadcast hint if it is small."""

    @contextmanager
    def prepared(self, bags: DataFrame) -> Iterator[Rows]:
        """Prepare bags of words for repeated passes with this table or tables derived from it."""
        yield bags

    @abstractmethod
    def map(
        self, rows: Rows, kernel: Kernel, schema: str, key: str, lookup_keys: Column
    ) -> DataFrame:
        """Run ``kernel(batches, table)`` over the rows; ``lookup_keys`` lists each row's keys."""

    @abstractmethod
    def transform(self, transform_fn: TableTransform, schema: str) -> "SideTable":
        """Return a new table by applying a row-wise function, possibly in several batches."""

    @abstractmethod
    def total(self, measure_fn: MeasureFunction, shape: tuple[int, ...]) -> np.ndarray:
        """Sum the arrays from ``measure_fn``, which must accept any subset of the table's rows."""

    @abstractmethod
    def _attach(self, sums_df: DataFrame, width: int) -> tuple["SideTable", pa.Table]:
        """Return this table joined with per-token ``sums``, and the rows with a null token ID."""

    def accumulate(
        self,
        bags: Rows,
        aggregate_fn: Callable[[pa.RecordBatch, pa.Table], BatchSums],
        width: int,
        overall_rows: int = 0,
    ) -> tuple["SideTable", np.ndarray]:
        """Aggregate a vector per ``token_id`` and an overall matrix in one pass over bags of words.

        ``aggregate_fn`` returns a batch's vectors for distinct table positions. The result is this
        table with the vectors in a new ``sums`` column, and the matrix. Both are ``width`` wide.
        """

        def aggregate_batches(batches: Batches, table: pa.Table) -> Batches:
            sums = np.zeros((table.num_rows, width))
            overall = np.zeros((overall_rows, width))
            for batch in batches:
                batch_sums = aggregate_fn(batch, table)
                sums[batch_sums.positions] += batch_sums.vectors
                overall += batch_sums.overall
            nonzero_rows = np.flatnonzero(sums.any(axis=1))
            ids = contiguous(table["token_id"]).take(nonzero_rows)
            yield _build_sums_batch(
                ids, pa.nulls(len(nonzero_rows), pa.int64()), sums[nonzero_rows]
            )
            yield _build_sums_batch(
                pa.nulls(overall_rows, pa.int64()), np.arange(overall_rows), overall
            )

        schema = "token_id bigint, overall_row bigint, sums array<double>"
        sum_exprs = ", ".join(f"sum(sums[{index}])" for index in range(width))
        sums_df = (
            self.map(bags, aggregate_batches, schema, "token_id", col("token_ids"))
            .groupBy("token_id", "overall_row")
            .agg(expr(f"array({sum_exprs}) AS sums"))
        )
        table, overall = self._attach(sums_df, width)
        return table, to_matrix(overall.sort_by("overall_row")["sums"], width)


def _build_sums_batch(
    ids: pa.Array, numbers: pa.Array | np.ndarray, sums: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"token_id": ids, "overall_row": numbers, "sums": from_matrix(sums)}
    )


class BroadcastSideTable(SideTable):
    """A side table known to be small enough to broadcast, so lookups need no shuffle."""

    def __init__(self, spark: SparkSession, table: pa.Table):
        self._spark = spark
        self._table = pa.table([*map(contiguous, table.columns)], schema=table.schema)

    @cached_property
    def frame(self) -> DataFrame:
        return self._spark.createDataFrame(self._table)

    @property
    def joinable(self) -> DataFrame:
        return broadcast(self.frame)

    @cached_property
    def _broadcast(self) -> Broadcast:
        return self._spark.sparkContext.broadcast(self._table)

    def map(
        self, rows: Rows, kernel: Kernel, schema: str, key: str, lookup_keys: Column
    ) -> DataFrame:
        return self.map_whole(rows, kernel, schema)

    def map_whole(self, rows: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
        """Like ``map``, for a kernel whose lookup keys are not known in advance."""
        broadcast_table = self._broadcast
        return rows.mapInArrow(
            lambda batches: _run_kernel(kernel, batches, broadcast_table.value), schema
        )

    def transform(self, transform_fn: TableTransform, schema: str) -> SideTable:
        return BroadcastSideTable(self._spark, transform_fn(self._table))

    def total(self, measure_fn: MeasureFunction, shape: tuple[int, ...]) -> np.ndarray:
        return measure_fn(self._table)

    def accumulate(
        self,
        bags: Rows,
        aggregate_fn: Callable[[pa.RecordBatch, pa.Table], BatchSums],
        width: int,
        overall_rows: int = 0,
    ) -> tuple[SideTable, np.ndarray]:
        """Aggregate with a temporary broadcast, as executors cannot reread an unpersisted one."""
        temp_table = BroadcastSideTable(self._spark, self._table)
        result = SideTable.accumulate(
            temp_table, bags, aggregate_fn, width, overall_rows
        )
        temp_table._broadcast.unpersist()
        return result

    def _attach(self, sums_df: DataFrame, width: int) -> tuple[SideTable, pa.Table]:
        collected = sums_df.toArrow()
        # Terms absent from every bag get position -1, which selects the appended row of zeros.
        sums = np.vstack([to_matrix(collected["sums"], width), np.zeros(width)])
        positions = index_in(contiguous(self._table["token_id"]), collected["token_id"])
        table = self._table.append_column("sums", [from_matrix(sums[positions])])
        return BroadcastSideTable(self._spark, table), collected.filter(
            pc.is_null(collected["token_id"])
        )


class DistributedSideTable(SideTable):
    """A side table that stays distributed.

    Input rows are split into blocks of bounded size, and each block receives only the table rows
    it needs. Lookup keys are deduplicated per block, so frequent keys do not cause join skew.
    """

    def __init__(self, df: DataFrame):
        self.frame = df

    @property
    def joinable(self) -> DataFrame:
        return self.frame

    @contextmanager
    def prepared(self, bags: DataFrame) -> Iterator[Rows]:
        """Pre-partition and cache the bags and their lookup keys, so only weights are shuffled."""
        rows, keys_df, num_partitions = Blocks.of(bags, "token_id", col("token_ids"))
        with cached(rows) as rows, cached(
            keys_df.repartition(num_partitions, "token_id")
        ) as keys_df:
            # The planner only uses a cache's partitioning once the cache is materialized.
            rows.count()
            keys_df.count()
            yield Blocks(rows, keys_df, num_partitions)

    def map(
        self, rows: Rows, kernel: Kernel, schema: str, key: str, lookup_keys: Column
    ) -> DataFrame:
        def process_block(block: pa.Table, lookup_rows: pa.Table) -> pa.Table:
            batches = block.drop_columns(_BLOCK_KEY).combine_chunks().to_batches()
            table = lookup_rows.drop_columns(_BLOCK_KEY).combine_chunks()
            return pa.Table.from_batches(_run_kernel(kernel, batches, table))

        blocks = rows if isinstance(rows, Blocks) else Blocks.of(rows, key, lookup_keys)
        lookup_groups = _repartition_blocks(
            blocks.asked.join(self.frame, key), blocks.tasks
        ).groupBy(*_BLOCK_KEY)
        return (
            blocks.rows.groupBy(*_BLOCK_KEY)
            .cogroup(lookup_groups)
            .applyInArrow(process_block, schema)
        )

    def transform(self, transform_fn: TableTransform, schema: str) -> SideTable:
        def transform_batches(batches: Batches) -> Batches:
            for batch in batches:
                yield from transform_fn(pa.table(batch)).to_batches()

        return DistributedSideTable(
            materialize(self.frame.mapInArrow(transform_batches, schema))
        )

    def total(self, measure_fn: MeasureFunction, shape: tuple[int, ...]) -> np.ndarray:
        return sum_over_batches(
            self.frame, lambda batch: measure_fn(pa.table(batch)), shape
        )

    def _attach(self, sums_df: DataFrame, width: int) -> tuple[SideTable, pa.Table]:
        sums_df = materialize(sums_df)
        joined_df = self.frame.join(sums_df.drop("overall_row"), "token_id", "left")
        filled_df = joined_df.withColumn(
            "sums", coalesce("sums", array_repeat(lit(0.0), width))
        )
        return (
            DistributedSideTable(filled_df),
            sums_df.filter("token_id IS NULL").toArrow(),
        )
