"""Compute one period of an earliest-deadline-first schedule, partitioned into slot ranges.

A range depends on earlier ranges only through the blocks still pending at its start, at most one
per source. A block due after the end of a range can only use slots left free by the blocks due
within it. Each range can therefore be summarised by its free slot counts, and consecutive summaries
merge into a summary of the same form. Summaries are merged bottom-up in a tree, pending blocks are
propagated top-down, and each range is then scheduled independently. The result matches a sequential
run over all slots, and neither driver nor task memory grows with the number of blocks.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from heapq import heapify, heappop, heappush, merge
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from themeloom.functions.arrays import Batches
from themeloom.runtime import materialize

FAN_IN = 32

Summary = Iterable[Sequence[int]]

_NO_BLOCK = -1
_BATCH_ROWS = 10_000
# Range size scales with the number of sources so that few blocks carry over to the next range.
_RANGE_BLOCKS_PER_SOURCE = 32
_RANGES_PER_TASK = 64
_SUMMARY_SCHEMA = "node bigint, summary binary"
_TURN_COLUMNS = ("source_no", "turn", "slot", "release", "deadline")


class SlotRanges(Sequence):
    """Slot ranges up to ``end``, stored as segments of evenly spaced start slots."""

    def __init__(self, segments: Sequence[range], end: int):
        self._stretches, self._end = segments, end
        self._firsts = [*accumulate(map(len, segments), initial=0)]

    def __len__(self) -> int:
        return self._firsts[-1]

    def __getitem__(self, index: int) -> range:
        segment_index = bisect_right(self._firsts, index) - 1
        start = self._stretches[segment_index][index - self._firsts[segment_index]]
        return range(start, min(start + self._stretches[segment_index].step, self._end))


class Period:
    """A scheduling period in which source i is allocated ``quotas[i]`` slots.

    Slots in excess of the source's ``available_blocks[i]`` stay free.
    """

    def __init__(self, quotas: Sequence[int], available_blocks: Sequence[int]):
        self.quotas, self.length = quotas, sum(quotas)
        self.turns = [*map(min, quotas, available_blocks)]

    def release(self, source: int, block: int) -> int:
        return block * self.length // self.quotas[source]

    def deadline(self, source: int, block: int) -> int:
        return -(-(block + 1) * self.length // self.quotas[source])

    def ranges(self, max_blocks: int) -> SlotRanges:
        """Return consecutive ranges, each releasing at most ``max_blocks`` plus one per source."""
        last_deadlines = [
            self.deadline(source, count - 1) for source, count in enumerate(self.turns)
        ]
        segments, start, active_quota = [], 0, self.length
        for end, quota in sorted(zip(last_deadlines, self.quotas)):
            if starts := range(start, end, max_blocks * self.length // active_quota):
                segments.append(starts)
                start = starts[-1] + starts.step
            active_quota -= quota
        return SlotRanges(segments, max(last_deadlines, default=0))

    def free_slots(self, slots: range) -> Summary:
        """Yield ``(num_free, deadline, source)`` per block released in a range but due after it.

        ``num_free`` is the number of slots left free since the previous row. A final sentinel row
        counts the remaining free slots up to the end of the range.
        """
        next_slot, num_free = slots.start, 0
        for release, deadline, source, _ in self._arrivals(slots):
            num_free += max(release - next_slot, 0)
            next_slot = max(release, next_slot)
            if deadline <= slots.stop:
                next_slot += 1
            else:
                yield num_free, deadline, source
                num_free = 0
        yield num_free + slots.stop - next_slot, _NO_BLOCK, _NO_BLOCK

    def waiting(
        self, summaries: Summary, start_slot: int = 0, pending: bytes = b""
    ) -> Iterator[bytes]:
        """Yield a bitmap of the sources pending after each summarised range from ``start_slot``."""
        ready = [block[:2] for block in self._ready(start_slot, pending)]
        for num_free, deadline, source in summaries:
            for _ in range(min(num_free, len(ready))):
                heappop(ready)
            if source == _NO_BLOCK:
                is_pending = np.zeros(len(self.quotas), bool)
                is_pending[[source_no for _, source_no in ready]] = True
                yield np.packbits(is_pending).tobytes()
            else:
                heappush(ready, (deadline, source))

    def schedule(
        self, slots: range, pending: bytes = b""
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(source, block, slot)`` for each block scheduled in a range."""
        ready = self._ready(slots.start, pending)
        current_slot = slots.start
        for arrival in self._arrivals(slots):
            for slot in range(current_slot, min(arrival[0], current_slot + len(ready))):
                yield *heappop(ready)[1:], slot
            current_slot = arrival[0]
            heappush(ready, arrival[1:])
        for slot in range(current_slot, min(slots.stop, current_slot + len(ready))):
            yield *heappop(ready)[1:], slot

    def _ready(self, slot: int, pending: bytes) -> list[tuple[int, int, int]]:
        """Build a heap of ``(deadline, source, block)`` for blocks pending when ``slot`` starts."""
        ready = []
        for source in np.flatnonzero(
            np.unpackbits(np.frombuffer(pending, np.uint8))
        ).tolist():
            block = self._released_before(source, slot) - 1
            ready.append((self.deadline(source, block), source, block))
        heapify(ready)
        return ready

    def _released_before(self, source: int, slot: int) -> int:
        return min(-(-slot * self.quotas[source] // self.length), self.turns[source])

    def _arrivals(self, slots: range) -> Iterator[tuple[int, int, int, int]]:
        def iter_source_arrivals(source: int):
            first, stop = (
                self._released_before(source, slot)
                for slot in (slots.start, slots.stop)
            )
            for block in range(first, stop):
                yield self.release(source, block), self.deadline(
                    source, block
                ), source, block

        return merge(*map(iter_source_arrivals, range(len(self.quotas))))


def merge_summaries(summaries: Summary, stop: int) -> Summary:
    """Merge the free slot summaries of consecutive ranges ending at ``stop`` into one summary."""
    num_due = merged_free = 0
    for num_free, deadline, source in summaries:
        num_due, merged_free = max(num_due - num_free, 0), merged_free + max(
            num_free - num_due, 0
        )
        if deadline > stop:
            yield merged_free, deadline, source
            merged_free = 0
        elif source != _NO_BLOCK:
            num_due += 1
    yield merged_free, _NO_BLOCK, _NO_BLOCK


def _serialize_summary(node: int, summary: Summary) -> pa.RecordBatch:
    return pa.record_batch(
        {"node": [node], "summary": [np.array([*summary], np.int64).tobytes()]}
    )


def _deserialize_summaries(nodes: pa.Table) -> Summary:
    for serialized in nodes.sort_by("node")["summary"]:
        yield from np.frombuffer(serialized.as_py(), np.int64).reshape(-1, 3).tolist()


def _compute_pending_blocks(
    nodes: DataFrame,
    period: Period,
    ranges: SlotRanges,
    fan_in: int,
    ranges_per_node: int = 1,
) -> DataFrame:
    """Compute the bitmap of pending sources (``waiting``) at the start of each ``node``.

    Each input row summarises up to ``ranges_per_node`` consecutive ranges.
    """

    def merge_children(children: pa.Table) -> pa.Table:
        parent = children["parent"][0].as_py()
        stop = ranges[
            min((parent + 1) * fan_in * ranges_per_node, len(ranges)) - 1
        ].stop
        return pa.table(
            _serialize_summary(
                parent, merge_summaries(_deserialize_summaries(children), stop)
            )
        )

    def propagate_pending(children: pa.Table) -> pa.Table:
        first_child = children["parent"][0].as_py() * fan_in
        pending_before = children["waiting"][0].as_py()
        pending_after = period.waiting(
            _deserialize_summaries(children),
            ranges[first_child * ranges_per_node].start,
            pending_before,
        )
        pending = [pending_before, *pending_after][:-1]
        return pa.table(
            {"node": first_child + np.arange(len(pending)), "waiting": pending}
        )

    level = materialize(nodes).withColumn("parent", expr(f"node div {fan_in}"))
    if ranges_per_node * fan_in < len(ranges):
        parents = level.groupBy("parent").applyInArrow(merge_children, _SUMMARY_SCHEMA)
        parent_pending = _compute_pending_blocks(
            parents, period, ranges, fan_in, ranges_per_node * fan_in
        )
        level = level.join(parent_pending.withColumnRenamed("node", "parent"), "parent")
    else:
        level = level.withColumn("waiting", expr("X''"))
    return level.groupBy("parent").applyInArrow(
        propagate_pending, "node bigint, waiting binary"
    )


def schedule_period(
    spark: SparkSession, period: Period, blocks_per_range: int, fan_in: int = FAN_IN
) -> DataFrame:
    """Return the ``slot``, ``release`` and ``deadline`` for each ``source_no`` and ``turn``."""
    ranges = period.ranges(
        max(blocks_per_range, _RANGE_BLOCKS_PER_SOURCE * len(period.quotas))
    )

    def summarise_ranges(batches: Batches) -> Batches:
        for node in (node for batch in batches for node in batch["node"].to_pylist()):
            yield _serialize_summary(node, period.free_slots(ranges[node]))

    def schedule_ranges(batches: Batches) -> Batches:
        assignments = (
            (
                source,
                turn,
                slot,
                period.release(source, turn),
                period.deadline(source, turn),
            )
            for batch in batches
            for row in batch.to_pylist()
            for source, turn, slot in period.schedule(
                ranges[row["node"]], row["waiting"]
            )
        )
        while chunk := list(islice(assignments, _BATCH_ROWS)):
            yield pa.record_batch(
                [pa.array(values, pa.int64()) for values in zip(*chunk)], _TURN_COLUMNS
            )

    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = max(
        min(len(ranges), parallelism), len(ranges) // _RANGES_PER_TASK, 1
    )
    nodes = spark.range(len(ranges), numPartitions=num_partitions).selectExpr(
        "id AS node", "X'' AS waiting"
    )
    if len(ranges) > 1:
        summaries = nodes.mapInArrow(summarise_ranges, _SUMMARY_SCHEMA)
        nodes = _compute_pending_blocks(summaries, period, ranges, fan_in).repartition(
            num_partitions
        )
    return nodes.mapInArrow(
        schedule_ranges, ", ".join(f"{name} bigint" for name in _TURN_COLUMNS)
    )
