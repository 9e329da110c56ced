"""Document embeddings built by mean-pooling term vectors per encoder and concatenating them."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from themeloom.functions.arrays import (
    Batches,
    derive_schema,
    from_matrix,
    index_in,
    split_tokens,
    to_matrix,
    to_numpy,
    with_columns,
)
from themeloom.functions.sparse import SparseRows
from themeloom.operators.dictionary import distinct_terms
from themeloom.operators.side_table import SideTable

# Pretrained encoders and their vector dimensions, in concatenation order.
ENCODERS = {"bidir": 48, "backward": 32, "forward": 32}

_DOCUMENTS_PER_BATCH = 2_000


class _Encoder(NamedTuple):
    tokens: pa.ChunkedArray
    vectors: np.ndarray

    @classmethod
    def of(cls, word_vectors: pa.Table, name: str, dim: int) -> "_Encoder":
        encoder_rows = word_vectors.filter(pc.equal(word_vectors["encoder"], name))
        return cls(encoder_rows["token"], to_matrix(encoder_rows["vec"], dim))


def _pool_batch(batch: pa.RecordBatch, encoders: Sequence[_Encoder]) -> pa.RecordBatch:
    tokens = split_tokens(batch["phrased_text"])
    encoded = tokens.values.dictionary_encode()
    vectors = []
    in_vocab = np.zeros(len(encoded), dtype=bool)
    for encoder in encoders:
        rows = index_in(encoded.dictionary, encoder.tokens)[to_numpy(encoded.indices)]
        doc_idx = tokens.owner[rows >= 0]
        weights = SparseRows.of(
            doc_idx, rows[rows >= 0], 1 / np.bincount(doc_idx)[doc_idx], tokens.texts
        )
        vectors.append(weights.times(encoder.vectors))
        in_vocab |= rows >= 0
    return with_columns(
        batch,
        ["phrased_text"],
        known_terms=tokens.count_per_text(in_vocab),
        embedding=from_matrix(np.hstack(vectors)),
    )


def pool_vectors(
    documents: DataFrame,
    word_vectors: DataFrame,
    encoders: Mapping[str, int] = ENCODERS,
) -> DataFrame:
    """Replace ``phrased_text`` with an ``embedding`` that concatenates each encoder's mean vector.

    ``known_terms`` counts the term occurrences in at least one encoder's vocabulary. An encoder
    contributes a zero vector if all of a document's terms are out of vocabulary.
    """

    def pool_partition(batches: Batches, table: pa.Table) -> Batches:
        loaded_encoders = [
            _Encoder.of(table, name, dim) for name, dim in encoders.items()
        ]
        for batch in batches:
            for start in range(0, batch.num_rows, _DOCUMENTS_PER_BATCH):
                yield _pool_batch(
                    batch.slice(start, _DOCUMENTS_PER_BATCH), loaded_encoders
                )

    side_table = SideTable.of(word_vectors.filter(col("encoder").isin(*encoders)))
    schema = derive_schema(
        documents, ["phrased_text"], "known_terms int, embedding array<double>"
    )
    return side_table.map(documents, pool_partition, schema, "token", distinct_terms())
