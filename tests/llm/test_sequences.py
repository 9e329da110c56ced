"""Test building interleaved training sequences from edge-case rows."""

import numpy as np
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal
from themeloom.llm.jobs import tokenizer_path
from themeloom.llm.sequences import build_training_sequences
from themeloom.runtime import create_small_df


def test_chunks_round_trip_in_ordered_sequences_without_broadcast(
    spark, little_broadcast
):
    rows = [(doc_id, "odd", text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, None, "no id"),
        (20, "", generate_text(1, 5000)),
        *[(21, "hot", "copied row")] * 300,
    ]
    df = create_small_df(spark, rows, "doc_id bigint, source string, text string")
    documents = with_conflicting_columns(df, "origin length sequence_id")
    sequences = build_training_sequences(
        documents, tokenizer_path(), capacity=64
    ).collect()
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))

    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    actual = []
    for doc_id, source, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, source, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]
    for row in sequences:
        token_chunks = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        chunks = zip(row.doc_ids, row.starts, token_chunks)
        actual += [
            (doc_id, row.source, start, ids.tolist()) for doc_id, start, ids in chunks
        ]
    assert_rows_equal(actual, expected)
