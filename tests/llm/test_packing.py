"""Test sequence packing against direct tokenization, a lower bound, and an exact round trip."""

import math
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import as_tuples, assert_rows_equal
from themeloom.llm import jobs, tokens
from themeloom.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from themeloom.llm.packing_plan import solve_configuration_lp, plan_packing
from themeloom.llm.tokens import TextEncoder
from themeloom.runtime import create_small_df

TRICKY_TEXTS = st.lists(
    st.sampled_from(
        [*"aAzJéÉßİµªº×÷'sS.,!?#%&*-1 \n\t\u00a0\u030c\u2003漢", "'re", "<|endoftext|>"]
    )
).map("".join)


@pytest.fixture(scope="module")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"]) / jobs.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return TextEncoder(tokenizer.to_str())


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def reference_chunks(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = [*reference_token_ids(tokenizer, text), 0]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), as_bytes(chunk)


def count_sequences(placements, capacity):
    """Count sequences, asserting that the (sequence, offset, length) rows are contiguous and within capacity."""
    loads = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == loads[sequence]
        loads[sequence] += length
    assert (
        list(loads) == list(range(len(loads)))
        and max(loads.values(), default=0) <= capacity
    )
    return len(loads)


def count_planned_sequences(lengths, capacity, *planner_args):
    placements_by_rank = {
        step.first_rank
        + i: (
            step.first_sequence + i // step.per_sequence,
            step.first_offset + i % step.per_sequence * step.length,
            step.length,
        )
        for step in plan_packing(Counter(lengths), capacity, *planner_args)
        for i in range(step.pieces)
    }
    assert [
        placements_by_rank[rank][2] for rank in range(len(placements_by_rank))
    ] == sorted(lengths, reverse=True)
    return count_sequences(placements_by_rank.values(), capacity)


@given(st.lists(TRICKY_TEXTS | st.text(), min_size=1, max_size=20))
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    assert encoder.word_wise
    expected = [as_bytes(reference_token_ids(tokenizer, text)) for text in texts]
    assert encoder(pa.array(texts)).to_pylist() == expected


def test_word_cache_eviction_does_not_change_token_ids(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 10)
    for text in (generate_text(seed, 200) for seed in range(3)):
        assert encoder(pa.array([text]))[0].as_py() == as_bytes(
            reference_token_ids(tokenizer, text)
        )


def test_whitespace_preserving_tokenizer_encodes_full_texts(tokenizer_file):
    byte_tokenizer = Tokenizer.from_file(
        str(Path(tokenizer_file).with_name("byte_bpe_50k.json"))
    )
    actual = TextEncoder(byte_tokenizer.to_str())(
        pa.array(EDGE_CASE_TEXTS[1:])
    ).to_pylist()
    assert actual == [
        as_bytes(reference_token_ids(byte_tokenizer, text))
        for text in EDGE_CASE_TEXTS[1:]
    ]


@given(
    st.lists(st.integers(1, 50), max_size=300), st.integers(1, 12), st.floats(0.05, 0.9)
)
def test_every_plan_is_a_valid_packing(lengths, num_groups, large_share):
    assert (
        count_planned_sequences(lengths * 3, 50, num_groups, large_share)
        <= len(lengths) * 3
    )


def test_configuration_lp_solves_classic_cutting_stock_problem():
    sizes = np.array([45, 36, 31, 14])
    demands = np.array([97, 610, 395, 211])
    configurations, multiplicities = solve_configuration_lp(sizes, demands, 100)
    assert (configurations @ sizes <= 100).all() and np.allclose(
        multiplicities @ configurations, demands
    )
    assert multiplicities.sum() == pytest.approx(452.25)


def test_configuration_lp_outperforms_best_fit_on_its_worst_case():
    lengths = [51] * 60 + [27] * 60 + [26] * 60 + [23] * 120
    assert count_planned_sequences(lengths, 100, 5, 1.0) == 110
    assert count_planned_sequences(lengths, 100, 5, 0.2) == 90


def test_plan_is_compact_and_near_optimal_for_a_trillion_chunks():
    counts = {length: int(2e9 * math.exp(-length / 700)) for length in range(1, 2049)}
    plan = plan_packing(counts, 2048)
    num_sequences = max(
        step.first_sequence + step.pieces // step.per_sequence for step in plan
    )
    assert len(plan) < 20_000 and sum(step.pieces for step in plan) == sum(
        counts.values()
    )
    assert (
        num_sequences < 1.003 * sum(length * n for length, n in counts.items()) / 2048
    )


def test_job_matches_reference_chunks_and_packs_near_lower_bound(
    spark, corpus, tokenizer
):
    rows = [(row["doc_id"], row["text"]) for row in corpus.rows("documents")]
    chunks = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in reference_chunks(tokenizer, rows, 2048)
    ]
    packed = jobs.pack_documents(spark, corpus.path)
    assert packed.schema.simpleString() == (
        "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,"
        "sequence_id:bigint,offset:bigint>"
    )
    assert_rows_equal(packed.drop("sequence_id", "offset"), chunks)
    num_sequences = count_sequences(
        as_tuples(packed.select("sequence_id", "offset", "length")), 2048
    )
    assert num_sequences <= sum(chunk[3] for chunk in chunks) / 2048 + 3


def test_edge_case_documents_round_trip_through_packing(
    spark, many_partitions, tokenizer, tokenizer_file
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, "a " * 63),
        (21, "a " * 64),
    ]
    rows += [(22, generate_text(1, 20_000)), *[(23, "copied row")] * 200]
    documents = with_conflicting_columns(
        create_small_df(spark, rows, DOCUMENT_SCHEMA), "id piece length"
    )
    chunks = chunk_documents(documents, tokenizer_file, capacity=64)
    packed = pack_chunks(
        with_conflicting_columns(chunks, "rank draw offset pieces"), capacity=64
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    recovered = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed.collect()
    ]
    assert_rows_equal(recovered, reference_chunks(tokenizer, rows, 64))


def test_empty_input_and_invalid_lengths(spark, tokenizer_file):
    empty_chunks = chunk_documents(
        create_small_df(spark, [], DOCUMENT_SCHEMA), tokenizer_file
    )
    assert assemble_sequences(pack_chunks(empty_chunks)).count() == 0
    for length in (None, 0, 2049):
        with pytest.raises(ValueError):
            pack_chunks(create_small_df(spark, [(length,)], "length int"))
