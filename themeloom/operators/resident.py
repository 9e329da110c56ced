"""Iterative training that keeps documents in their partitions and transfers only per-term rows.

A DataFrame loses its partitioning information after a Python step, so state carried between steps
would need a shuffle to rejoin the documents. These loops therefore run on co-partitioned RDDs of
numpy blocks. State is cached after every step and checkpointed periodically, so losing an executor
recomputes at most the steps since the last checkpoint.
"""

import math
import pickle
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from themeloom.functions.arrays import Batches, from_matrix, to_matrix, to_numpy
from themeloom.functions.sparse import SparseRows
from themeloom.operators.sharing import broadcast_bytes
from themeloom.runtime import materialize, get_shared_dir

STEPS_PER_CHECKPOINT = 10
SHARD_BYTES = 32 * 1024 * 1024
SUMS_PER_TASK = 64


class StepResult(NamedTuple):
    """A step's output for one block: per-term ``sums``, ``overall`` sums and state (``keeps``)."""

    sums: np.ndarray
    overall: np.ndarray | float = 0.0
    keeps: np.ndarray | None = None


# Takes a block's bags of words, the table rows for its terms, and its state from the previous step.
StepFunction = Callable[[SparseRows, np.ndarray, np.ndarray | None], StepResult]
# Takes table rows and their per-term sums, and returns the updated rows.
UpdateFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Ascending token ids, a row of sums for each, and the overall sums.
_PartialSums = tuple[np.ndarray, np.ndarray, np.ndarray | float]


def _merge_partial_sums(
    one: _PartialSums | None, other: _PartialSums | None
) -> _PartialSums | None:
    if one is None or other is None:
        return one or other
    ids = np.union1d(one[0], other[0])
    sums = np.zeros((len(ids), one[1].shape[1]))
    for partial_ids, partial_sums, _ in (one, other):
        sums[np.searchsorted(ids, partial_ids)] += partial_sums
    return ids, sums, one[2] + other[2]


def _group_by_shard(
    ids: np.ndarray, num_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Group ids by shard, returning each non-empty shard's id and its indices into ``ids``."""
    order = np.argsort(ids % num_shards, kind="stable")
    shard_ids, starts = np.unique(ids[order] % num_shards, return_index=True)
    return zip(shard_ids.tolist(), np.split(order, starts[1:]))


def _cleanup_shuffle_files(*rdds: RDD) -> None:
    """Delete shuffle files eagerly so they do not accumulate on disk until garbage collection."""
    for rdd in rdds:
        rdd.cleanShuffleDependencies(blocking=True)


class _RollingRDDCache:
    """Caches the latest two versions of an iteratively updated RDD."""

    def __init__(self):
        self._cached: list[RDD] = []
        self._versions = 0

    @property
    def newest(self) -> RDD | None:
        return self._cached[-1] if self._cached else None

    def add(self, version: RDD) -> RDD:
        self._versions += 1
        self._cached.append(version.persist(StorageLevel.MEMORY_AND_DISK))
        if self._versions % STEPS_PER_CHECKPOINT == 0:
            version.checkpoint()
        if len(self._cached) > 2:
            self._cached.pop(0).unpersist()
        return version

    def close(self) -> None:
        for version in self._cached:
            version.unpersist()


def _pack_blocks(batches: Batches) -> Batches:
    for batch in batches:
        ids, columns = np.unique(
            to_numpy(batch["token_ids"].flatten()), return_inverse=True
        )
        offsets = to_numpy(batch["token_ids"].offsets)
        counts = to_numpy(batch["counts"].flatten())
        block = ids, offsets - offsets[0], columns.astype(np.int32), counts
        yield pa.record_batch({"block": [pickle.dumps(block)]})


class CachedBagBlocks:
    """Bag-of-words blocks that are partitioned once and cached across training steps.

    If ``keeping`` is true, each block receives its state from the previous step.
    """

    def __init__(self, bags: DataFrame, keeping: bool = False):
        get_shared_dir(bags.sparkSession)
        packed = (
            bags.select("token_ids", "counts")
            .mapInArrow(_pack_blocks, "block binary")
            .rdd
        )
        self.parts = max(1, packed.getNumPartitions())
        keyed = packed.mapPartitionsWithIndex(
            lambda partition_id, rows: ((partition_id, r.block) for r in rows)
        )
        # Unpickling after the shuffle also gives the blocks the same serializer as the step results.
        # With the shuffle's serializer, every union with those results would reserialize all bags.
        self._blocks = keyed.partitionBy(self.parts).mapValues(pickle.loads)
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
        self.documents = (
            self._blocks.values().map(lambda block: len(block[1]) - 1).sum()
        )
        self._kept = _RollingRDDCache() if keeping else None
        self._requests: dict[int, RDD] = {}

    def requests(self, num_shards: int) -> RDD:
        """Return the ids each partition needs, keyed by shard and cached to shuffle only once."""

        def build_requests(partition_id: int, blocks: Iterable) -> Iterator:
            ids = reduce(
                np.union1d, (block[0] for _, block in blocks), np.zeros(0, np.int64)
            )
            return (
                (shard_id, (partition_id, ids[indices]))
                for shard_id, indices in _group_by_shard(ids, num_shards)
            )

        if num_shards not in self._requests:
            requests = self._blocks.mapPartitionsWithIndex(build_requests).partitionBy(
                num_shards
            )
            # As with the blocks, mapping after the shuffle avoids reserializing on every union.
            self._requests[num_shards] = requests.mapValues(tuple).persist(
                StorageLevel.MEMORY_AND_DISK
            )
        return self._requests[num_shards]

    def take_step(
        self, step: StepFunction, lookup_rows: Callable, responses: RDD | None = None
    ) -> RDD:
        """Run ``step`` on every block and return the partial sums of each partition.

        ``lookup_rows(ids, response)`` returns the table rows for a block's terms.
        """
        state_rdd = self._kept.newest if self._kept else None
        has_responses = responses is not None
        has_state = state_rdd is not None

        def process_partition(partition_id: int, items: Iterable) -> Iterator:
            values = (value for _, value in items)
            response = next(values) if has_responses else None
            previous_states = next(values)[1] if has_state else repeat(None)
            total, next_states = None, []
            for (ids, offsets, columns, counts), state in zip(values, previous_states):
                bags = SparseRows(
                    offsets, columns.astype(np.intp), counts.astype(np.float64)
                )
                result = (
                    step(bags, lookup_rows(ids, response), state) if len(ids) else None
                )
                total = _merge_partial_sums(
                    total, result and (ids, result.sums, result.overall)
                )
                next_states.append(result and result.keeps)
            yield partition_id, (total, next_states)

        # A union of co-partitioned RDDs concatenates matching partitions in order, with no shuffle.
        inputs = reduce(
            RDD.union, [rdd for rdd in (responses, state_rdd, self._blocks) if rdd]
        )
        results = inputs.mapPartitionsWithIndex(
            process_partition, preservesPartitioning=True
        )
        return (self._kept.add(results) if self._kept else results).mapValues(
            lambda result: result[0]
        )

    def close(self) -> None:
        """Unpersist all cached RDDs."""
        for rdd in (self._blocks, *self._requests.values()):
            rdd.unpersist()
        if self._kept:
            self._kept.close()


class TermTable(ABC):
    """Iteratively trained model parameters, one row per term; ``totals`` holds the column sums."""

    totals: np.ndarray

    @staticmethod
    def of(terms: DataFrame, width: int, steps: int = 1) -> "TermTable":
        """Build a table from zero-based ``token_id`` and ``numbers`` arrays of length ``width``.

        A broadcast table collects its sums after every step, so the broadcast limit is divided by
        ``steps``. A larger table is sharded across the executors, which send each partition only
        the rows it needs and the driver only the column sums.
        """
        terms = terms.select("token_id", "numbers")
        (num_terms,) = terms.selectExpr("coalesce(max(token_id) + 1, 0)").first()
        bytes_per_step = broadcast_bytes(terms.sparkSession) // max(steps, 1)
        if 8 * num_terms * width <= bytes_per_step:
            return _BroadcastTerms(terms, num_terms, width, bytes_per_step)
        return _ShardedTerms(terms, num_terms, width)

    @abstractmethod
    def learn(
        self,
        bags: CachedBagBlocks,
        step: StepFunction,
        update: UpdateFunction,
        unused: float | None = None,
    ) -> np.ndarray | float:
        """Run one step over all blocks, update the rows for their terms and return the overall sums.

        Rows for all other terms are filled with ``unused`` if given, and otherwise left unchanged.
        """

    @abstractmethod
    def to_frame(self) -> DataFrame:
        """Return the current ``numbers`` for each ``token_id`` as a DataFrame."""

    @abstractmethod
    def close(self) -> None:
        """Unpersist the table's data on the executors."""


class _BroadcastTerms(TermTable):
    def __init__(
        self, terms: DataFrame, num_terms: int, width: int, bytes_per_step: int
    ):
        table = terms.toArrow()
        self._bytes_per_step = bytes_per_step
        self._spark = terms.sparkSession
        self._ids = to_numpy(table["token_id"])
        self._rows = np.zeros((num_terms, width))
        self._rows[self._ids] = to_matrix(table["numbers"], width)
        self._shared, self.totals = [], self._rows.sum(axis=0)

    def learn(
        self,
        bags: CachedBagBlocks,
        step: StepFunction,
        update: UpdateFunction,
        unused: float | None = None,
    ) -> np.ndarray | float:
        broadcast = self._spark.sparkContext.broadcast(self._rows)
        # Recomputing a lost step needs its broadcast, which executors cannot read once released.
        self._shared.append(broadcast)
        sums = bags.take_step(step, lambda ids, _: broadcast.value[ids])
        num_partitions = bags.parts
        while num_partitions * self._rows.nbytes > self._bytes_per_step:
            num_partitions = math.ceil(num_partitions / SUMS_PER_TASK)
            grouped = sums.map(lambda item: (item[0] // SUMS_PER_TASK, item[1]))
            sums = grouped.reduceByKey(_merge_partial_sums, num_partitions)
        total = reduce(_merge_partial_sums, sums.values().collect(), None)
        _cleanup_shuffle_files(sums)
        if unused is not None:
            self._rows[self._ids] = unused
        if total:
            self._rows[total[0]] = update(self._rows[total[0]], total[1])
        self.totals = self._rows.sum(axis=0)
        return total[2] if total else 0.0

    def to_frame(self) -> DataFrame:
        table = pa.table(
            {"token_id": self._ids, "numbers": from_matrix(self._rows[self._ids])}
        )
        return self._spark.createDataFrame(table)

    def close(self) -> None:
        for broadcast in self._shared:
            broadcast.unpersist()


class _ShardedTerms(TermTable):
    """A term table with one record per shard: sorted ids, their rows and the latest overall sums."""

    def __init__(self, terms: DataFrame, num_terms: int, width: int):
        self._spark = terms.sparkSession
        self._shards = _RollingRDDCache()
        cores = self._spark.sparkContext.defaultParallelism
        min_shards = min(
            cores, int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self._count = max(min_shards, math.ceil(8 * num_terms * width / SHARD_BYTES))

        def build_shard(shard_id: int, entries: Iterable) -> Iterator:
            entries = dict(entries)
            ids = np.array(sorted(entries), np.int64)
            yield shard_id, (
                ids,
                np.array([entries[key] for key in ids]).reshape(-1, width),
                0.0,
            )

        entries = terms.rdd.map(lambda row: (row.token_id, np.array(row.numbers)))
        self._advance(
            entries.partitionBy(self._count).mapPartitionsWithIndex(build_shard, True)
        )

    def _advance(self, shards: RDD) -> np.ndarray | float:
        shard_sums = (
            self._shards.add(shards)
            .values()
            .map(lambda shard: (shard[1].sum(axis=0), shard[2]))
        )
        self.totals, overall = shard_sums.reduce(
            lambda left, right: [*map(np.add, left, right)]
        )
        return overall

    def learn(
        self,
        bags: CachedBagBlocks,
        step: StepFunction,
        update: UpdateFunction,
        unused: float | None = None,
    ) -> np.ndarray | float:
        num_shards = self._count
        shards = self._shards.newest

        def serve_requests(items: Iterator) -> Iterator:
            _, (local_ids, rows, _) = next(items)
            return (
                (partition_id, (ids, rows[np.searchsorted(local_ids, ids)]))
                for _, (partition_id, ids) in items
            )

        def merge_responses(partition_id: int, responses: Iterable) -> Iterator:
            arrays = [
                np.concatenate(chunks)
                for chunks in zip(*(value for _, value in responses))
            ]
            yield partition_id, [array[np.argsort(arrays[0])] for array in arrays]

        def split_sums_by_shard(item: tuple) -> Iterator:
            ids, sums, overall = item[1] or (np.zeros(0, np.int64), None, None)
            for i, (shard_id, indices) in enumerate(_group_by_shard(ids, num_shards)):
                yield shard_id, (ids[indices], sums[indices], 0.0 if i else overall)

        def update_shard(items: Iterator) -> Iterator:
            shard_id, (local_ids, rows, _) = next(items)
            rows = rows.copy() if unused is None else np.full_like(rows, unused)
            update_mask = np.zeros(len(local_ids), bool)
            total = None
            overall = 0.0
            for _, (ids, sums, partial_overall) in items:
                indices = np.searchsorted(local_ids, ids)
                overall = overall + partial_overall
                total = (
                    np.zeros((len(local_ids), sums.shape[1]))
                    if total is None
                    else total
                )
                total[indices] += sums
                update_mask[indices] = True
            if update_mask.any():
                rows[update_mask] = update(rows[update_mask], total[update_mask])
            yield shard_id, (local_ids, rows, overall)

        responses = (
            shards.union(bags.requests(num_shards))
            .mapPartitions(serve_requests)
            .partitionBy(bags.parts)
        )
        sums = bags.take_step(
            step,
            lambda ids, response: response[1][np.searchsorted(response[0], ids)],
            responses.mapPartitionsWithIndex(merge_responses, True),
        )
        shards_with_sums = shards.union(
            sums.flatMap(split_sums_by_shard).partitionBy(num_shards)
        )
        overall = self._advance(shards_with_sums.mapPartitions(update_shard, True))
        _cleanup_shuffle_files(responses, shards_with_sums)
        return overall

    def to_frame(self) -> DataFrame:
        shards = self._shards.newest.values()
        rows = shards.flatMap(
            lambda shard: zip(shard[0].tolist(), map(np.ndarray.tolist, shard[1]))
        )
        schema = "token_id bigint, numbers array<double>"
        return materialize(
            self._spark.createDataFrame(rows, schema, verifySchema=False)
        )

    def close(self) -> None:
        self._shards.close()
