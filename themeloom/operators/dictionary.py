"""Term dictionaries and bag-of-words encoding for documents with a ``phrased_text`` column."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
)

from themeloom.functions.arrays import (
    Batches,
    derive_schema,
    index_in,
    split_tokens,
    to_lists,
    to_numpy,
    with_columns,
)
from themeloom.functions.sparse import SparseRows
from themeloom.functions.text import words
from themeloom.operators.ordering import number_rows
from themeloom.operators.side_table import SideTable
from themeloom.runtime import materialize

NO_BELOW = 5


def distinct_terms() -> Column:
    """Return an array column of each document's distinct terms."""
    return array_distinct(words("phrased_text"))


def document_frequencies(documents_df: DataFrame) -> DataFrame:
    """Count the documents that contain each ``token``, as ``doc_freq``."""
    tokens_df = documents_df.select(explode(distinct_terms()).alias("token"))
    return tokens_df.groupBy("token").agg(count("*").alias("doc_freq"))


def term_statistics(documents_df: DataFrame) -> DataFrame:
    """Count the documents (``doc_freq``) and occurrences (``frequency``) of each ``token``.

    Concatenating each document's terms with its distinct terms gives both counts in one
    aggregation and avoids a shuffle by document and term.
    """
    tokens_df = documents_df.select(words("phrased_text").alias("terms")).selectExpr(
        "size(terms) AS length",
        "posexplode(concat(terms, array_distinct(terms))) AS (place, token)",
    )
    return tokens_df.groupBy("token").agg(
        expr("count_if(place >= length) AS doc_freq"),
        expr("count_if(place < length) AS frequency"),
    )


def filter_dictionary(
    frequencies_df: DataFrame,
    no_below: int = NO_BELOW,
    max_doc_freq: int | None = None,
    keep_n: int | None = None,
) -> DataFrame:
    """Filter terms by the given limits and assign ids from 0 by descending document frequency."""
    filtered_df = frequencies_df.filter(col("doc_freq") >= no_below)
    if max_doc_freq is not None:
        filtered_df = filtered_df.filter(col("doc_freq") <= max_doc_freq)
    indexed_df = number_rows(filtered_df, [desc("doc_freq"), "token"], "token_id")
    if keep_n is not None:
        indexed_df = indexed_df.filter(col("token_id") < keep_n)
    return indexed_df.select("token", "token_id", *frequencies_df.drop("token").columns)


def update_dictionary(
    existing_df: DataFrame, changes_df: DataFrame, no_below: int = NO_BELOW
) -> DataFrame:
    """Apply document inserts and deletes (``sign`` of -1) to a dictionary with a ``status`` column.

    Rare terms are kept with a null id and are assigned the next available ids once they appear in
    ``no_below`` documents. Existing ids never change.
    """
    deltas_df = materialize(
        changes_df.select(explode(distinct_terms()).alias("token"), "sign")
        .groupBy("token")
        .agg(F.sum("sign").alias("added"))
        .filter("added <> 0")
    )
    merged_df = existing_df.join(deltas_df, "token", "full").selectExpr(
        "token",
        "token_id",
        "coalesce(doc_freq, 0) + coalesce(added, 0) AS doc_freq",
        "if(status = 'unchanged' AND added <> 0, 'updated', coalesce(status, 'inserted')) status",
    )
    (next_id,) = existing_df.selectExpr("coalesce(max(token_id) + 1, 0)").first()
    needs_id = col("token_id").isNull() & (col("doc_freq") >= no_below)
    indexed_df = number_rows(
        merged_df.filter(needs_id), ["token"], "token_id", start=next_id
    )
    return merged_df.filter(~needs_id).unionByName(indexed_df)


def encode_batches(batches: Batches, dictionary: pa.Table) -> Batches:
    """Encode Arrow batches as bags of words. This is the executor side of ``to_bags``."""
    entries = dictionary.select(["token", "token_id"]).sort_by("token_id")
    token_ids = to_numpy(entries["token_id"])
    for batch in batches:
        tokens = split_tokens(batch["phrased_text"])
        entry_indices = index_in(tokens.values, entries["token"])
        doc_term_keys = (tokens.owner * len(token_ids) + entry_indices)[
            entry_indices >= 0
        ]
        doc_term_keys, counts = np.unique(doc_term_keys, return_counts=True)
        doc_indices, term_indices = np.divmod(doc_term_keys, len(token_ids))
        yield with_columns(
            batch,
            ["phrased_text"],
            token_ids=to_lists(token_ids[term_indices], doc_indices, batch.num_rows),
            counts=to_lists(counts.astype(np.int32), doc_indices, batch.num_rows),
            unknown_terms=tokens.count_per_text(entry_indices < 0),
        )


def to_bags(documents_df: DataFrame, dictionary: SideTable) -> DataFrame:
    """Replace ``phrased_text`` with a bag of words, keeping every document.

    ``token_ids`` holds the ids of in-vocabulary terms in ascending order and ``counts`` their
    frequencies. ``unknown_terms`` is the number of out-of-vocabulary tokens.
    """
    bag_fields = "token_ids array<bigint>, counts array<int>, unknown_terms int"
    schema = derive_schema(documents_df, ["phrased_text"], bag_fields)
    return dictionary.map(
        documents_df, encode_batches, schema, "token", distinct_terms()
    )


def read_bags(batch: pa.RecordBatch, table: pa.Table) -> tuple[SparseRows, np.ndarray]:
    """Return a batch's bags with batch-local term indices, and each term's row in ``table``."""
    offsets = to_numpy(batch["token_ids"].offsets)
    terms = batch["token_ids"].flatten().dictionary_encode()
    counts = to_numpy(batch["counts"].flatten()).astype(np.float64)
    bags = SparseRows(
        offsets - offsets[0], to_numpy(terms.indices).astype(np.intp), counts
    )
    return bags, index_in(terms.dictionary, table["token_id"])


def explode_bags(bags_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode bags into one row per document and term, with ``token_id`` and ``occurrences``."""
    term_counts = inline(arrays_zip("token_ids", "counts"))
    return bags_df.select(*keep_cols, term_counts.alias("token_id", "occurrences"))


def corpus_frequencies(bags_df: DataFrame) -> DataFrame:
    """Sum the occurrences of each ``token_id`` across all bags, as ``frequency``."""
    return (
        explode_bags(bags_df)
        .groupBy("token_id")
        .agg(F.sum("occurrences").alias("frequency"))
    )
