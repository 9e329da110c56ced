"""Join accepted phrases into single tokens: 'state of mind' becomes 'state_of_mind'."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    get,
    substring_index,
    transform,
)

from themeloom.functions.arrays import (
    Batches,
    Tokens,
    derive_schema,
    index_in,
    split_tokens,
    to_lists,
    to_numpy,
    with_columns,
)
from themeloom.functions.text import words
from themeloom.operators.side_table import SideTable

PASSES = (1, 2)


def build_phrase_table(phrases: DataFrame) -> SideTable:
    """Build a lookup table of word pairs and their ``pass_no``, keyed by ``head``.

    Joining never changes a token's ``head``, the part before its first underscore. Candidate
    phrases for every pass can therefore be looked up from the original text.
    """
    return SideTable.of(
        phrases.selectExpr(
            "substring_index(first_word, '_', 1) AS head",
            "pass_no",
            "first_word",
            "last_word",
            "concat_ws(' ', first_word, nullif(middle, ''), last_word) AS spelling",
        )
    )


def _join_pass(tokens: Tokens, connectors: pa.Array, phrases: pa.Table) -> Tokens:
    """Join accepted pairs from left to right, using each word at most once."""
    values, line_indices = tokens.values, tokens.owner
    encoded = values.dictionary_encode()

    def is_in(value_set: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return (index_in(encoded.dictionary, value_set) >= 0)[to_numpy(encoded.indices)]

    word_positions = np.flatnonzero(~is_in(connectors))
    first = word_positions[:-1]
    last = word_positions[1:]
    is_candidate = (
        is_in(phrases["first_word"])[first] & is_in(phrases["last_word"])[last]
    )
    is_candidate &= line_indices[first] == line_indices[last]
    first = first[is_candidate]
    last = last[is_candidate]

    sizes = last - first + 1
    parts = pa.ListViewArray.from_arrays(first, sizes, values).flatten()
    candidates = Tokens(
        parts, np.repeat(np.arange(len(first)), sizes), len(first)
    ).joined()
    is_accepted = index_in(candidates, phrases["spelling"]) >= 0
    first = first[is_accepted]
    last = last[is_accepted]

    # In a chain of overlapping pairs, greedy left-to-right matching selects every other pair.
    pair_indices = np.arange(len(first))
    chain_start = np.maximum.accumulate(
        np.where(first == np.roll(last, 1), 0, pair_indices)
    )
    is_selected = (pair_indices - chain_start) % 2 == 0

    coverage_deltas = np.zeros(len(values) + 1, dtype=np.int8)
    coverage_deltas[first[is_selected] + 1] += 1
    coverage_deltas[last[is_selected] + 1] -= 1
    boundaries = np.flatnonzero(coverage_deltas.cumsum() == 0)
    joined = pc.binary_join(pa.ListArray.from_arrays(boundaries, values), "_")
    return Tokens(joined, line_indices[boundaries[:-1]], tokens.texts)


def join_phrases(
    documents: DataFrame,
    phrases: SideTable,
    connectors: Sequence[str],
    passes: Sequence[int] = PASSES,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Join the phrases of each pass in turn within every element of ``sentence_lines``.

    Tokens in ``drop`` are then removed. Line positions are preserved; empty lines remain as ''.
    """
    connector_array = pa.array(connectors, pa.string())
    drop_array = pa.array(drop, pa.string())

    def apply_phrases(batches: Batches, table: pa.Table) -> Batches:
        phrases_by_pass = [
            table.filter(pc.equal(table["pass_no"], pass_no)) for pass_no in passes
        ]
        for batch in batches:
            lines = batch["sentence_lines"]
            tokens = split_tokens(lines.flatten())
            for pass_phrases in phrases_by_pass:
                tokens = _join_pass(tokens, connector_array, pass_phrases)
            filtered_lines = tokens.keep(
                pc.invert(pc.is_in(tokens.values, drop_array))
            ).joined()
            joined = to_lists(
                filtered_lines, to_numpy(pc.list_parent_indices(lines)), batch.num_rows
            )
            yield with_columns(batch, ["sentence_lines"], sentence_lines=joined)

    lookup_keys = transform(
        array_distinct(words(array_join("sentence_lines", " "))),
        lambda token: substring_index(token, "_", 1),
    )
    schema = derive_schema(
        documents, ["sentence_lines"], "sentence_lines array<string>"
    )
    return phrases.map(documents, apply_phrases, schema, "head", lookup_keys)


def phrase_documents(
    documents: DataFrame,
    phrases: SideTable,
    connectors: Sequence[str],
    stop_words: Sequence[str],
) -> DataFrame:
    """Replace ``sentence_lines`` with ``phrased_text``, the input terms for topic models.

    Both passes run over the whole document, across sentence boundaries. Stop words are removed
    only afterwards, because phrases may contain them.
    """
    single_line_docs = documents.withColumn(
        "sentence_lines", array(array_join("sentence_lines", " "))
    )
    joined = join_phrases(single_line_docs, phrases, connectors, drop=stop_words)
    return joined.withColumn("phrased_text", get("sentence_lines", 0)).drop(
        "sentence_lines"
    )
