"""Interleave sources at target weights using proportionate-fair (Pfair) scheduling.

The documents of each source are shuffled, concatenated and split into fixed-size blocks.
Block j of a source with weight w is released at slot floor(j / w) and due before ceil((j + 1) / w),
and each slot is assigned to the released block with the earliest deadline (Baruah et al., 1996).
After any number of slots, each source is therefore less than one block from its target share.

Weights are never rounded. With integer quotas the schedule is periodic, so tasks compute a single
period, regardless of its length, and each block's slot is derived from it arithmetically.
"""

import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode_outer,
    expr,
    greatest,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from themeloom.llm.frames import column, joinable, unique_column_name
from themeloom.llm.pfair import Period, schedule_period
from themeloom.operators.ordering import (
    range_partition_and_sort,
    with_exclusive_running_total,
)
from themeloom.operators.sharing import collect_bounded
from themeloom.operators.side_table import SideTable
from themeloom.runtime import materialize, create_small_df

Weights = Mapping[str | None, float]

_MAX_SLOT = 2**63 - 1


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and scheduling granularity for a data mixture.

    ``weights`` are relative source weights. Null is treated as a separate source, and sources
    without a positive weight are excluded. If no weights are given, the largest sources are capped
    so that ``keep_share`` of the corpus remains. ``block_size`` uses the same unit as the document
    sizes; 8192 characters is roughly one training sequence. The schedule is computed in ranges of
    about ``resolution`` blocks, or more if there are many sources; this does not affect the result.
    """

    weights: Weights | None = None
    keep_share: float = 0.8
    block_size: int = 8192
    resolution: int = 25_200
    seed: int = 0

    def __post_init__(self):
        if not all(0 <= weight < math.inf for weight in (self.weights or {}).values()):
            raise ValueError("weights must be finite and not negative")
        if not (
            0 < self.keep_share <= 1 and self.block_size > 0 and self.resolution > 0
        ):
            raise ValueError(
                "keep_share must lie in (0, 1], block_size and resolution above 0"
            )


def compute_balanced_weights(
    source_sizes: Mapping[str | None, int], keep_share: float
) -> Weights:
    """Return the most uniform weights that retain ``keep_share`` of the data without upsampling."""
    cap = bisect_left(
        range(max(source_sizes.values(), default=0)),
        keep_share * sum(source_sizes.values()),
        key=lambda cap: sum(min(size, cap) for size in source_sizes.values()),
    )
    return {source: min(size, cap) for source, size in source_sizes.items()}


def schedule_earliest_deadline_first(quotas: Sequence[int]) -> list[tuple[int, int]]:
    """Return (source, block) for each slot of a period where source i gets ``quotas[i]`` slots."""
    schedule = Period(quotas, quotas).schedule(range(sum(quotas)))
    return [(source, block) for source, block, _ in schedule]


def _as_fraction(weight: float) -> Fraction:
    """Convert a weight to its intended fraction, e.g. 0.3 to 3/10 and ``1 / 3`` to exactly 1/3."""
    literal = Fraction(str(weight))
    simplified = literal.limit_denominator()
    return simplified if float(simplified) == weight else literal


def _weights_to_slots(weights: Weights) -> dict:
    """Convert weights to slot counts in the shortest period that represents them exactly."""
    ratios = {name: _as_fraction(weight) for name, weight in weights.items()}
    unit = Fraction(
        math.gcd(*(ratio.numerator for ratio in ratios.values())),
        math.lcm(*(ratio.denominator for ratio in ratios.values())),
    )
    return {name: ratio // unit for name, ratio in ratios.items()}


def _compute_quotas(
    block_counts: Mapping[str | None, int], config: MixtureConfig
) -> tuple[dict, int]:
    """Return each source's slots per period and the number of slots the available blocks fill."""
    weights = config.weights
    if weights is None:
        weights = compute_balanced_weights(block_counts, config.keep_share)
    quotas = _weights_to_slots(
        {source: weights[source] for source in block_counts if weights.get(source)}
    )
    period = sum(quotas.values())
    return quotas, min(
        (block_counts[name] * period // quotas[name] for name in quotas), default=0
    )


def _text_length() -> Column:
    return length("text")


def schedule_sources(
    documents: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    id_column: str = "doc_id",
    source_column: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """Return each document's position in the mixed stream, with one row per block it spans.

    Each row has the id; the ``source`` and its normalised ``weight``; the ``block`` with its
    ``release``, ``deadline`` and ``slot``; the ``start`` and ``length`` of the document segment and
    its ``offset`` in the block; and ``in_mix``, which is true until any source is exhausted.
    Later slots are the surplus. Documents from excluded sources get one row with a null slot.

    ``size`` defaults to the length of ``text``. Sizes that are null or below 1 count as 1, and long
    documents span multiple blocks. Duplicate rows and null ids each get their own position.
    Weights for sources absent from the input are ignored. Deadline ties are broken by source name.
    Empty input returns no rows, and other columns are not read, so their names cannot conflict.
    Raises ``ValueError`` if a weight is so small that its source's slots overflow 64 bits.
    """
    spark = documents.sparkSession
    block_size = config.block_size
    doc_size = greatest(
        (_text_length() if size is None else size).cast("bigint"), lit(1)
    )
    sizes_df = materialize(
        documents.select(
            column(id_column).alias("id"),
            column(source_column).cast("string").alias("source"),
            doc_size.alias("size"),
            xxhash64(lit(config.seed), column(id_column), doc_size).alias("draw"),
            monotonically_increasing_id().alias("row_no"),
        )
    )
    totals = collect_bounded(
        sizes_df.groupBy("source").sum("size"), "the list of sources"
    )
    totals.sort(key=lambda row: (row.source is None, row.source))
    block_counts = {name: -(-total // block_size) for name, total in totals}
    quotas, n_mixed_slots = _compute_quotas(block_counts, config)
    period = Period([*quotas.values()], [block_counts[name] for name in quotas])
    for source_no, name in enumerate(quotas):
        if period.deadline(source_no, block_counts[name] - 1) > _MAX_SLOT:
            raise ValueError(f"the weight of {name!r} is too small to number its slots")
    sources_df = create_small_df(
        spark,
        [
            (name, i, period.turns[i], quotas[name] / period.length)
            for i, name in enumerate(quotas)
        ],
        "name string, source_no int, turns bigint, weight double",
    )
    schedule = SideTable.of(schedule_period(spark, period, config.resolution))
    # Clamping is safe because a period longer than the maximum slot never repeats.
    period_start = f"block div turns * {min(period.length, _MAX_SLOT)}"

    indexed_df = (
        sizes_df.join(
            broadcast(sources_df), col("source").eqNullSafe(col("name")), "left"
        )
        .fillna({"source_no": -1})
        .withColumn("at", struct("draw", "row_no"))
        .select("id", "source", "size", "source_no", "turns", "weight", "at")
    )
    sorted_df = range_partition_and_sort(indexed_df, ["source_no", "at"])
    blocks_expr = (
        f"sequence(before div {block_size}, (before + size - 1) div {block_size})"
    )
    return (
        with_exclusive_running_total(sorted_df, "source_no", "at", "size", "before")
        .withColumn("block", explode_outer(expr(f"IF(turns > 0, {blocks_expr}, NULL)")))
        # Excluded sources match no schedule row; salt their join key with the hash to avoid skew.
        .withColumn("turn", expr("coalesce(block % turns, at.draw)"))
        .join(schedule.joinable, ["source_no", "turn"], "left")
        .withColumn("slot", expr(f"{period_start} + slot"))
        .withColumn("start", expr(f"greatest(block * {block_size} - before, 0)"))
        .selectExpr(
            "id",
            "source",
            "coalesce(weight, 0) AS weight",
            "block",
            f"{period_start} + release AS release",
            f"{period_start} + deadline AS deadline",
            "slot",
            "start",
            f"least((block + 1) * {block_size} - before, size) - start AS length",
            f"before + start - block * {block_size} AS offset",
            f"coalesce(slot < {n_mixed_slots}, false) AS in_mix",
        )
        .withColumnRenamed("id", id_column)
    )


def _assign_positions(
    documents: DataFrame,
    config: MixtureConfig,
    id_column: str,
    source_column: str,
    size: Column | None,
) -> tuple[DataFrame, DataFrame]:
    """Return the documents with a join key, and each key's stream position (null if surplus)."""
    size = _text_length() if size is None else size
    key_column = unique_column_name(documents, "document_key")
    position_column = unique_column_name(documents, "place")
    key_fields = struct(
        column(id_column).alias("id"), column(source_column).alias("source"), size
    )
    keyed_df = documents.withColumn(key_column, unhex(md5(to_json(key_fields))))
    position = when(col("in_mix"), col("slot") * config.block_size + col("offset"))
    first_segments_df = schedule_sources(
        keyed_df, config, key_column, source_column, size
    ).filter("start = 0")
    return keyed_df, first_segments_df.groupBy(key_column).agg(
        F.min(position).alias(position_column)
    )


def mix_documents(
    documents: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    id_column: str = "doc_id",
    source_column: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """Return the full documents that start within the mix, with all columns, in stream order.

    Rows with the same id, source and size (null-safe) are grouped at their earliest position.
    See ``schedule_sources`` for details.
    """
    keyed_df, positions_df = _assign_positions(
        documents, config, id_column, source_column, size
    )
    key_column, position_column = positions_df.columns
    mixed_df = keyed_df.join(materialize(positions_df.dropna()), key_column)
    return mixed_df.orderBy(position_column).select(*map(column, documents.columns))


def drop_surplus(
    documents: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    id_column: str = "doc_id",
    source_column: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """Return the rows of ``mix_documents`` unsorted, for when a downstream step sets the order.

    The text is not shuffled as long as the surplus keys are small enough to broadcast.
    """
    keyed_df, positions_df = _assign_positions(
        documents, config, id_column, source_column, size
    )
    key_column, position_column = positions_df.columns
    surplus_df = joinable(
        positions_df.filter(col(position_column).isNull()).select(key_column)
    )
    return keyed_df.join(surplus_df, key_column, "left_anti").select(
        *map(column, documents.columns)
    )
