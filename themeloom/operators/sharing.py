"""Size-checked collect and broadcast helpers.

Dictionaries, phrase models and topic weights grow with the corpus. They are broadcast if they fit
in ``spark.themeloom.broadcastBytes`` and are otherwise distributed to tasks through joins.
"""

import pickle
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from themeloom.functions.arrays import Batches, from_matrix, to_numpy
from themeloom.runtime import materialize

BROADCAST_SETTING = "spark.themeloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024
MAX_COLLECTED_ROWS = 200_000
# Per-row overhead in a broadcast hash table, excluding the row's values.
ROW_OVERHEAD_BYTES = 120
CELLS_PER_BLOCK = 65_536
TASKS_PER_SUM = 1_000


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def broadcast_rows(spark: SparkSession, numbers_per_row: int) -> int:
    """Return how many numeric rows of the given width fit in the broadcast limit (at least one)."""
    return max(1, broadcast_bytes(spark) // (ROW_OVERHEAD_BYTES + 8 * numbers_per_row))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size value with cloudpickle, so executors need not install its classes."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def _value_size_sql(value: str, kind: DataType) -> str:
    if isinstance(kind, StringType | BinaryType):
        return f"coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            _value_size_sql(f"{value}.`{field.name}`", field.dataType) for field in kind
        )
    if not isinstance(kind, ArrayType):
        return "8"
    item_size = _value_size_sql("item", kind.elementType)
    total_size = f"aggregate({value}, 0L, (so_far, item) -> so_far + {item_size})"
    return f"coalesce({f'{item_size}L * size({value})' if item_size.isdigit() else total_size}, 0)"


def row_bytes(df: DataFrame) -> Column:
    """Estimate the broadcast size of each row in bytes."""
    field_sizes = (
        _value_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return expr(" + ".join([f"{ROW_OVERHEAD_BYTES}L", *field_sizes]))


def measure_for_broadcast(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether its observed size fits the broadcast limit."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.sum(row_bytes(df)).alias("bytes"))
    )
    return materialized_df, (observation.get["bytes"] or 0) <= broadcast_bytes(
        df.sparkSession
    )


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a small table, such as settings, raising ValueError if it exceeds ``limit`` rows."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(f"{description} has more than {limit} rows")
    return [Row(**values) for values in table.to_pylist()]


def _build_block_row(group: int, first: int, amounts: np.ndarray) -> pa.RecordBatch:
    cells = from_matrix(amounts[None])
    return pa.record_batch({"group": [group], "first": [first], "amounts": cells})


def _sum_blocks(batches: Batches) -> Batches:
    sums = defaultdict(float)
    for batch in batches:
        for offset, amounts in zip(batch["first"].to_pylist(), batch["amounts"]):
            sums[offset] += to_numpy(amounts.values)
    return (_build_block_row(0, offset, amounts) for offset, amounts in sums.items())


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``batch_fn`` to each record batch and sum the resulting fixed-shape arrays."""

    def sum_partition(batches: Batches) -> np.ndarray:
        total = np.zeros(shape)
        for batch in batches:
            total += batch_fn(batch)
        return total

    return sum_over_tasks(df, sum_partition, shape)


def sum_over_tasks(
    df: DataFrame, partition_fn: Callable[[Batches], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition and sum the resulting fixed-shape arrays.

    Each task emits its array in blocks. A tree aggregation sums these within groups of tasks and
    then across groups, so only one array is collected regardless of the number of tasks.
    """

    def emit_partial_sums(batches: Batches) -> Batches:
        amounts = partition_fn(batches)
        group = TaskContext.get().partitionId() // TASKS_PER_SUM
        for offset in range(0, amounts.size, CELLS_PER_BLOCK):
            if (block := amounts.ravel()[offset : offset + CELLS_PER_BLOCK]).any():
                yield _build_block_row(group, offset, block)

    schema = "group bigint, first bigint, amounts array<double>"
    blocks = df.mapInArrow(emit_partial_sums, schema)
    for _ in range(2):
        blocks = blocks.repartition("group", "first").mapInArrow(_sum_blocks, schema)
    block_sums = blocks.toArrow()
    total = np.zeros(shape)
    for offset, amounts in zip(block_sums["first"].to_pylist(), block_sums["amounts"]):
        total.ravel()[offset : offset + len(amounts)] = to_numpy(amounts.values)
    return total


def select_hot_keys(df: DataFrame, frequency: str) -> DataFrame:
    """Return the rows with a high ``frequency`` relative to their size, with a broadcast hint.

    A row is selected if its fraction of the total frequency exceeds its fraction of the broadcast
    limit, which keeps the result below that limit.
    """
    (total,) = df.agg(F.sum(frequency)).first()
    threshold = row_bytes(df) * ((total or 0) / broadcast_bytes(df.sparkSession))
    return broadcast(df.filter(col(frequency) > threshold))


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, key: list[str], frequency: str
) -> DataFrame:
    """Inner-join a DataFrame with skewed join keys to a lookup table with one row per key.

    A lookup table too large to broadcast is split by its ``frequency`` column: hot keys use a
    broadcast join, and only rows with other keys are shuffled.
    """
    (size_bytes,) = lookup_df.agg(F.sum(row_bytes(lookup_df))).first()
    if (size_bytes or 0) <= broadcast_bytes(df.sparkSession):
        return df.join(broadcast(lookup_df), key)
    hot_keys = select_hot_keys(lookup_df, frequency)
    remaining_df = df.join(hot_keys, key, "left_anti")
    return df.join(hot_keys, key).unionByName(remaining_df.join(lookup_df, key))
