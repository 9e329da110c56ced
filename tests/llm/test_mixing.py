"""Test source mixing against a sequential reference scheduler and its deviation bound."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from tests.llm.samples import generate_text, with_conflicting_columns
from tests.support import as_tuples, assert_rows_equal
from themeloom.llm import jobs
from themeloom.llm.mixing import (
    MixtureConfig,
    drop_surplus,
    schedule_earliest_deadline_first,
    compute_balanced_weights,
    mix_documents,
    schedule_sources,
)
from themeloom.llm.pfair import Period, merge_summaries, schedule_period
from themeloom.runtime import create_small_df

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def reference_schedule(weights, num_slots):
    """Yield the (source, block) for each slot, scheduling one slot at a time."""
    block_counts = Counter()
    for slot in range(num_slots):
        released = [
            name
            for name in weights
            if math.floor(block_counts[name] / weights[name]) <= slot
        ]
        _, selected = min(
            (math.ceil((block_counts[name] + 1) / weights[name]), name)
            for name in released
        )
        yield selected, block_counts[selected]
        block_counts[selected] += 1


def largest_deviation(sources, weights):
    block_counts, max_deviation = Counter(), 0
    for num_slots, source in enumerate(sources, start=1):
        block_counts[source] += 1
        max_deviation = max(
            max_deviation,
            *(abs(block_counts[name] - num_slots * weights[name]) for name in weights),
        )
    return max_deviation


def make_skewed_documents(spark):
    rng = random.Random(1)
    sources = rng.choices("abc", [70, 20, 10], k=900)
    rows = [
        (doc_id, "x" * rng.randint(1, 120), source)
        for doc_id, source in enumerate(sources)
    ]
    return create_small_df(spark, rows, SOURCE_DOCUMENT_SCHEMA)


@given(st.lists(st.integers(1, 60), min_size=1, max_size=8))
def test_source_deviation_stays_below_one_block(quotas):
    weights = {
        source: Fraction(quota, sum(quotas)) for source, quota in enumerate(quotas)
    }
    schedule = schedule_earliest_deadline_first(quotas)
    assert schedule == list(reference_schedule(weights, sum(quotas)))
    assert largest_deviation([source for source, _ in schedule] * 2, weights) < 1


def test_multi_period_schedule_matches_reference(spark, many_partitions):
    mixture = MixtureConfig(
        {"a": 0.5, "b": 0.3, "c": 0.2, "absent": 0.4}, block_size=100
    )
    mixed = schedule_sources(make_skewed_documents(spark), mixture).where("in_mix")
    slots = sorted(as_tuples(mixed.select("slot", "source", "block").distinct()))
    weights = {"a": Fraction(1, 2), "b": Fraction(3, 10), "c": Fraction(1, 5)}
    assert len(slots) > 200
    assert slots == [
        (slot, *entry)
        for slot, entry in enumerate(reference_schedule(weights, len(slots)))
    ]


def test_job_schedules_every_character_once_and_respects_weights(spark, corpus):
    segments = (
        jobs.mix_sources(spark, corpus.path).toPandas().sort_values(["slot", "offset"])
    )
    lengths = {row["doc_id"]: len(row["text"]) for row in corpus.rows("documents")}
    assert segments.groupby("doc_id").length.sum().to_dict() == lengths
    assert (
        segments.groupby("slot").length.cumsum() - segments.length == segments.offset
    ).all()
    assert (
        segments.groupby("doc_id").length.cumsum() - segments.length == segments.start
    ).all()
    assert (
        (segments.release <= segments.slot) & (segments.slot < segments.deadline)
    ).all()
    blocks = segments[segments.in_mix].drop_duplicates("slot")
    assert list(blocks.slot) == list(range(len(blocks)))
    assert (
        largest_deviation(blocks.source, dict(zip(segments.source, segments.weight)))
        < 1
    )
    assert 0.78 < segments[segments.in_mix].length.sum() / sum(lengths.values()) < 0.9


def test_mixed_order_is_independent_of_partitioning(spark):
    documents = with_conflicting_columns(
        make_skewed_documents(spark), "slot size place document_key"
    )
    mixture = MixtureConfig({"a": 2, "b": 1, "c": 1}, block_size=1)
    mixed = mix_documents(documents, mixture, size=lit(1))
    rows = as_tuples(mixed)
    assert mixed.columns == documents.columns
    assert len(rows) == 4 * documents.where("source = 'c'").count()
    assert (
        largest_deviation([row[2] for row in rows], {"a": 0.5, "b": 0.25, "c": 0.25})
        < 1
    )
    assert (
        as_tuples(mix_documents(documents.repartition(5), mixture, size=lit(1))) == rows
    )
    assert_rows_equal(drop_surplus(documents, mixture, size=lit(1)), rows)


def test_balancing_downsamples_only_the_largest_sources():
    assert compute_balanced_weights({"a": 70, "b": 20, "c": 10}, 0.6) == {
        "a": 30,
        "b": 20,
        "c": 10,
    }
    assert compute_balanced_weights({"a": 70, "b": 20, "c": 10}, 1) == {
        "a": 70,
        "b": 20,
        "c": 10,
    }


def test_tiny_source_does_not_truncate_mixture(spark):
    rows = [(doc_id, "x", "large") for doc_id in range(500)] + [(500, "x", "tiny")]
    mixture = MixtureConfig(keep_share=1, block_size=1, resolution=20)
    assert (
        mix_documents(
            create_small_df(spark, rows, SOURCE_DOCUMENT_SCHEMA), mixture
        ).count()
        >= 500
    )


def test_long_tail_sources_are_fully_retained_with_exact_weights(spark):
    source_sizes = {"large": 60_000} | {f"small{n:03d}": 1 + n % 7 for n in range(300)}
    documents = create_small_df(
        spark, enumerate(source_sizes), "doc_id bigint, source string"
    )
    size = array(*map(lit, source_sizes.values()))[col("doc_id").cast("int")]
    segments = schedule_sources(
        documents, MixtureConfig(block_size=1), size=size
    ).toPandas()
    mixed = segments[segments.in_mix].sort_values("slot")
    quotas = compute_balanced_weights(source_sizes, 0.8)
    names, period = [*quotas], sum(quotas.values())
    assert period > 25_200 and Counter(mixed.source) == quotas
    assert (segments.weight == segments.source.map(quotas) / period).all()
    assert (
        segments.release == segments.block * period // segments.source.map(quotas)
    ).all()
    assert (
        (segments.release <= segments.slot) & (segments.slot < segments.deadline)
    ).all()
    expected = [
        (names[n], block)
        for n, block in schedule_earliest_deadline_first([*quotas.values()])
    ]
    assert list(zip(mixed.source, mixed.block)) == expected
    assert list(mixed.slot) == list(range(period))


@given(
    st.lists(st.tuples(*[st.integers(1, 60)] * 2), min_size=1, max_size=8),
    st.integers(1, 40),
)
def test_range_partitioned_schedule_matches_single_pass(sources, blocks_per_range):
    period = Period(*zip(*sources))
    ranges = list(period.ranges(blocks_per_range))
    backlogs = [
        b"",
        *period.waiting(row for slots in ranges for row in period.free_slots(slots)),
    ]
    schedule = [
        entry
        for range_args in zip(ranges, backlogs)
        for entry in period.schedule(*range_args)
    ]
    assert schedule == list(period.schedule(range(period.length)))
    assert len(schedule) == sum(map(min, sources))


@given(
    st.lists(st.tuples(*[st.integers(1, 60)] * 2), min_size=1, max_size=8),
    st.integers(1, 9),
)
def test_merged_summaries_match_combined_range_summary(sources, blocks_per_range):
    period = Period(*zip(*sources))
    ranges = list(period.ranges(blocks_per_range))
    for window in (ranges[start : start + 3] for start in range(len(ranges))):
        rows = [row for slots in window for row in period.free_slots(slots)]
        stop = window[-1].stop
        assert [*merge_summaries(rows, stop)] == [
            *period.free_slots(range(window[0].start, stop))
        ]


def test_multi_level_merge_tree_matches_reference_schedule(spark):
    quotas = [1, 2, 3, 7, 19, 101, 997, 1300, 1701]
    period = Period(quotas, quotas)
    schedule = schedule_period(spark, period, 1, fan_in=3).select(
        "slot", "source_no", "turn"
    )
    weights = {
        source: Fraction(quota, period.length) for source, quota in enumerate(quotas)
    }
    expected = [
        (slot, *entry)
        for slot, entry in enumerate(reference_schedule(weights, period.length))
    ]
    assert sorted(as_tuples(schedule)) == expected


def test_weights_without_a_short_period_are_met_exactly(spark, little_broadcast):
    target_weights = {"a": math.pi, "b": math.sqrt(2), "c": math.e / 10**7}
    mixture = MixtureConfig(target_weights, block_size=20, resolution=100)
    segments = schedule_sources(make_skewed_documents(spark), mixture).toPandas()
    blocks = segments.drop_duplicates(["source", "block"]).sort_values("slot")
    exact_weights = {
        name: Fraction(str(weight)) for name, weight in target_weights.items()
    }
    weights = {
        name: weight / sum(exact_weights.values())
        for name, weight in exact_weights.items()
    }
    mixed = blocks[blocks.in_mix]
    assert len(mixed) > 1000 and blocks.slot.is_unique
    assert list(zip(mixed.source, mixed.block)) == list(
        reference_schedule(weights, len(mixed))
    )
    assert ((blocks.release <= blocks.slot) & (blocks.slot < blocks.deadline)).all()
    with pytest.raises(ValueError, match="too small"):
        schedule_sources(
            make_skewed_documents(spark), MixtureConfig({"a": 1, "b": 1e-30})
        )


def test_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, "same", "a"),
        (3, "same", "a"),
        (None, "ab", None),
    ]
    rows += [(4, generate_text(1, 50_000), "b"), (5, "unwanted", "c")]
    documents = create_small_df(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    segments = schedule_sources(
        documents, MixtureConfig({"a": 1, "b": 1, None: 1, "c": 0})
    )
    scheduled_lengths = (
        segments.where("slot IS NOT NULL").groupBy("doc_id").sum("length")
    )
    assert_rows_equal(
        scheduled_lengths, [(1, 1), (2, 1), (3, 8), (None, 2), (4, len(rows[5][1]))]
    )
    assert_rows_equal(
        segments.where("doc_id = 5").select("weight", "slot", "in_mix"),
        [(0.0, None, False)],
    )
    assert_rows_equal(mix_documents(documents, MixtureConfig(keep_share=1)), rows)
    assert schedule_sources(documents, MixtureConfig({})).where("in_mix").count() == 0
    assert mix_documents(documents.limit(0)).count() == 0
    assert_rows_equal(
        drop_surplus(documents, MixtureConfig({"a": 1, None: 1})), rows[:5]
    )
    with pytest.raises(ValueError):
        MixtureConfig({"a": -1})
