"""Compute exact counts of all frequent phrases using a partitioned suffix tree.

The tree is partitioned vertically as in ERA (Mansour, Allam, Skiadopoulos and Kalnis 2011). Word
prefixes with too many suffixes for one task are extended by one word per pass until all fit. The
prefixes are then packed into groups sized to the memory budget. Each group's subtrees are built
independently, and the count of a phrase is the sum of the leaf counts below its node.

Prefixes are partitioned by hash but counted by their words, so collisions do not affect counts.
The first pass also finds the most frequent words, which are dictionary-encoded as two bytes each
for the shuffle.
"""

import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, make_valid_utf8

from themeloom.functions.arrays import Batches, contiguous, index_in, to_numpy
from themeloom.llm.suffix_tree import (
    PACKET_SCHEMA,
    OOV_CODE,
    Suffixes,
    SuffixTree,
    phrase_rows,
)
from themeloom.llm.texts import encode, mix_bits, iter_text_slices, sanitize_text
from themeloom.operators.ordering import (
    range_partition_and_sort,
    with_exclusive_running_total,
)
from themeloom.operators.sharing import broadcast_bytes, share
from themeloom.runtime import materialize

log = logging.getLogger(__name__)

MAX_SUFFIXES_PER_GROUP = 1_000_000
UNKNOWN_LANGUAGE = "und"

_GROUPS_PER_TASK = 4
_MAX_BUFFERED_PREFIXES = 600_000
# The dictionary-encoded words, excluding the empty word, take up at most 2 MB.
_CODED_WORDS = OOV_CODE - 1
_MAX_ENCODED_WORD_BYTES = 32
_MIN_REPEATS_TO_ENCODE = 3
_COUNT_SCHEMA = pa.schema(
    {"prefix": pa.int64(), "word": pa.string(), "suffixes": pa.int64()}
)


class Partitioning(NamedTuple):
    """A plan that assigns each suffix to a group.

    ``split`` holds the hashes of the prefixes that had to be extended. All other prefixes are
    range-partitioned by hash, with ``starts`` as the group boundaries. The ``common`` words are
    dictionary-encoded for the shuffle.
    """

    split: np.ndarray
    starts: np.ndarray
    groups: int
    common: pa.Array

    def is_split(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the prefixes whose suffixes may span multiple groups."""
        return index_in(pa.array(hashes), pa.array(self.split)) >= 0

    def prefixes(self, suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and length of each suffix's shortest unsplit prefix.

        If the full path is also split, the returned length is the path length plus one.
        """
        selected_hashes = np.zeros_like(suffixes.counts)
        lengths = np.ones(len(suffixes.counts), np.int32)
        for length, hashes in enumerate(suffixes.prefix_hashes(), 1):
            unresolved = np.flatnonzero(lengths == length)
            selected_hashes[unresolved] = hashes[unresolved]
            lengths[unresolved] += self.is_split(hashes[unresolved])
        return selected_hashes, lengths

    def groups_of(self, suffixes: Suffixes) -> np.ndarray:
        """Return each suffix's group. Hot suffixes are salted to spread them across all groups."""
        hashes, lengths = self.prefixes(suffixes)
        groups = np.searchsorted(self.starts, hashes, side="right")
        is_hot = lengths == len(suffixes.symbols)
        salt = (hashes * suffixes.counts).sum()
        groups[is_hot] = mix_bits((hashes[is_hot] ^ salt).view(np.uint64)) % np.uint64(
            self.groups
        )
        return groups


def _iter_suffixes(batches: Batches, depth: int) -> Iterator[Suffixes]:
    for batch in batches:
        for rows in iter_text_slices(batch["text"]):
            suffixes = Suffixes.of_texts(
                batch["lang"][rows], batch["text"][rows], depth
            )
            if len(suffixes.counts):
                yield suffixes
    # The worker outlives the task and would otherwise retain its buffers during other stages.
    pa.default_memory_pool().release_unused()


def _count_candidate_prefixes(suffixes: Suffixes, plan: Partitioning) -> pa.Table:
    """Count the suffixes of each distinct path whose shorter prefixes are all split."""
    hashes, lengths = plan.prefixes(suffixes)
    is_candidate = lengths >= len(suffixes.symbols) - 1
    prefixes, prefix_indices = encode(hashes[is_candidate])
    totals = np.zeros(len(prefixes), np.int64)
    np.add.at(totals, prefix_indices, suffixes.counts[is_candidate])
    return pa.table(
        [prefixes, pa.nulls(len(totals), pa.string()), totals], schema=_COUNT_SCHEMA
    )


def _find_repeated_words(suffixes: Suffixes) -> pa.Table:
    """Return the short words frequent enough in a text slice to be worth dictionary-encoding."""
    totals = np.bincount(suffixes.symbols[1], minlength=len(suffixes.words))
    is_short = to_numpy(pc.binary_length(suffixes.words)) <= _MAX_ENCODED_WORD_BYTES
    words = pa.table(
        [pa.nulls(len(totals), pa.int64()), suffixes.words, totals],
        schema=_COUNT_SCHEMA,
    )
    return words.filter(is_short & (totals >= _MIN_REPEATS_TO_ENCODE))


def _sum_prefix_counts(tables: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(tables).group_by("prefix", use_threads=False)
    prefixes, totals = grouped.aggregate([("suffixes", "sum")]).columns
    return pa.table(
        [prefixes, pa.nulls(len(totals), pa.string()), totals], schema=_COUNT_SCHEMA
    )


def _count_prefixes(texts: DataFrame, plan: Partitioning, length: int) -> DataFrame:
    """Count ``suffixes`` per ``prefix`` of the given length whose shorter prefixes are all split.

    For length 1, also return a row with a null prefix for each ``word`` that is a candidate for
    dictionary encoding.
    """
    shared_plan = share(texts.sparkSession, plan)

    def count_partition(batches: Batches) -> Batches:
        buffered = []
        for suffixes in _iter_suffixes(batches, length):
            if length == 1:
                yield from _find_repeated_words(suffixes).to_batches()
            buffered.append(_count_candidate_prefixes(suffixes, shared_plan.value))
            if sum(map(len, buffered)) > _MAX_BUFFERED_PREFIXES:
                buffered = [_sum_prefix_counts(buffered)]
                if len(buffered[0]) > _MAX_BUFFERED_PREFIXES // 2:
                    yield from buffered.pop().to_batches()
        if buffered:
            yield from _sum_prefix_counts(buffered).to_batches()

    counts = texts.mapInArrow(
        count_partition, "prefix bigint, word string, suffixes bigint"
    )
    return materialize(
        counts.groupBy("prefix", "word").agg(F.sum("suffixes").alias("suffixes"))
    )


def _select_frequent_words(words: DataFrame) -> pa.Array:
    """Return the empty word followed by the most frequent words.

    Counts are binned into at most about 500 log-scale buckets (``grade``). Whole buckets are
    selected in descending order while their words fit in the dictionary, which avoids a global
    sort and collects only the selected words.
    """
    bucketed = words.filter("word IS NOT NULL").withColumn(
        "grade", expr("int(8 * log2(suffixes))")
    )
    bucket_sizes = sorted(bucketed.groupBy("grade").count().collect(), reverse=True)
    num_buckets = np.searchsorted(
        np.cumsum([size for _, size in bucket_sizes]), _CODED_WORDS, side="right"
    )
    selected = bucketed.filter(
        col("grade").isin([bucket for bucket, _ in bucket_sizes[:num_buckets]])
    )
    vocabulary = contiguous(selected.select("word").toArrow()["word"]).cast(pa.string())
    return pa.concat_arrays([pa.array([""]), vocabulary.sort()])


def _compute_group_boundaries(prefixes: DataFrame, target_size: int) -> np.ndarray:
    """Return the prefix hashes that start a new group, one every ``target_size`` suffixes.

    The start of the first group is omitted.
    """
    sorted_prefixes = range_partition_and_sort(
        prefixes.withColumn("whole", lit(0)), ["prefix"]
    )
    with_offsets = with_exclusive_running_total(
        sorted_prefixes, "whole", "prefix", "suffixes", "before"
    )
    group_starts = with_offsets.groupBy(expr(f"before div {target_size}")).agg(
        F.min("prefix").alias("prefix")
    )
    return np.sort(to_numpy(group_starts.select("prefix").toArrow()["prefix"]))[1:]


def partition_prefixes(
    texts: DataFrame, depth: int, budget: int = MAX_SUFFIXES_PER_GROUP
) -> Partitioning:
    """Partition the suffixes of ``lang`` and ``text`` rows into groups of at most ``budget``.

    The target size is half the budget: larger prefixes are split, and a group ends once it reaches
    that size. This bounds both the number of groups and the number of split prefixes per length by
    ``total_suffixes / target_size``. If that many hashes would exceed the broadcast limit, the
    budget is raised until they fit.
    """
    empty = np.zeros(0, np.int64)
    plan = Partitioning(empty, empty, 1, pa.array([""]))
    unsplit_counts = None
    for length in range(1, depth + 1):
        counts = _count_prefixes(texts, plan, length)
        if length == 1:
            frequent_words = _select_frequent_words(counts)
            counts = counts.filter("word IS NULL")
            total_suffixes = counts.agg(F.sum("suffixes")).first()[0] or 0
            min_target_size = (
                8 * (depth + 1) * total_suffixes // broadcast_bytes(texts.sparkSession)
                + 1
            )
            target_size = max(budget // 2, min_target_size)
            if target_size > budget // 2:
                log.warning(
                    "%d suffixes need a budget of %d, not %d",
                    total_suffixes,
                    2 * target_size,
                    budget,
                )
        fits = col("suffixes") <= target_size
        unsplit_counts = (
            unsplit_counts.union(counts.filter(fits))
            if unsplit_counts
            else counts.filter(fits)
        )
        oversized = to_numpy(counts.filter(~fits).select("prefix").toArrow()["prefix"])
        if not len(oversized):
            break
        plan = plan._replace(split=np.append(plan.split, oversized))
    boundaries = _compute_group_boundaries(unsplit_counts.drop("word"), target_size)
    return Partitioning(
        plan.split, boundaries, total_suffixes // target_size + 1, frequent_words
    )


def count_phrases(
    documents: DataFrame,
    max_words: int,
    min_count: int,
    budget: int = MAX_SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Return the ``frequency`` per ``lang`` of each ``phrase`` seen at least ``min_count`` times.

    Phrases have up to ``max_words`` words; the empty phrase holds the language's total word count.
    ``budget`` is the number of suffixes a task builds trees over at a time, at about 150 bytes
    each. It does not affect the result.
    """
    lang = make_valid_utf8(coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)))
    texts = documents.select(lang.alias("lang"), sanitize_text("text").alias("text"))
    plan = partition_prefixes(texts, max_words, budget)
    shared_plan = share(texts.sparkSession, plan)

    def partition_suffixes(batches: Batches) -> Batches:
        for suffixes in _iter_suffixes(batches, max_words):
            distinct = SuffixTree(suffixes).leaves()
            yield distinct.to_packets(
                shared_plan.value.groups_of(distinct), shared_plan.value.common
            )

    def count_group(packets: pa.Table) -> pa.Table:
        tree = SuffixTree(
            Suffixes.of_packets(packets, max_words, shared_plan.value.common)
        )
        _, prefix_lengths = shared_plan.value.prefixes(tree.leaves())
        return pa.Table.from_batches(
            map(phrase_rows, tree.nodes(min_count, prefix_lengths))
        )

    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    return (
        texts.mapInArrow(partition_suffixes, PACKET_SCHEMA)
        .repartition(
            max(min(plan.groups, parallelism), plan.groups // _GROUPS_PER_TASK), "group"
        )
        .groupBy("group")
        .applyInArrow(count_group, "lang string, phrase string, frequency bigint")
        .groupBy("lang", "phrase")
        .agg(F.sum("frequency").alias("frequency"))
        .filter(col("frequency") >= min_count)
    )
