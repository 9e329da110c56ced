"""Exact top-k document search using integer BM25 scores.

A score is the inner product of a query's binary term vector and a document's sparse vector of
weighted term impacts. Query term frequencies are counted in one pass over the texts. Each task then
builds and searches ball trees over shards of its partition, so only local top-k results are
shuffled. Queries are processed in size-bounded blocks, each against all documents.
"""

import math
from collections.abc import Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    lit,
    octet_length,
    regexp_extract_all,
    translate,
)

from themeloom.functions.arrays import Batches, contiguous, index_in, to_lists, to_numpy
from themeloom.functions.sparse import SparseRows
from themeloom.llm.ball_tree import LEAF_SIZE, BallTree, TopLists, take_rows
from themeloom.llm.texts import (
    encode,
    iter_text_slices,
    split_words,
    translate_bytes,
    sanitize_text,
)
from themeloom.operators.ordering import (
    range_partition_and_sort,
    top_per_group,
    with_exclusive_running_total,
)
from themeloom.operators.sharing import collect_bounded, share, sum_over_batches
from themeloom.runtime import materialize

DEFAULT_TOP_K = 10

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Byte-level form of the same tokenization: lowercase A-Z and map non-alphanumeric ASCII to spaces.
_TERM_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
_BYTES_PER_TERM = 24
_QUERY_BATCH_SIZE = 512


class BM25Params(NamedTuple):
    """BM25 parameters: term frequency saturation k1 in tenths, length normalisation b in percent."""

    k1_tenths: int = 8
    b_percent: int = 90


class SearchLimits(NamedTuple):
    """Memory limits for a search. These do not affect the results.

    A query block holds about ``block_bytes`` of terms, a tree about ``shard_cells``
    (document, query term) pairs, and a leaf at most ``leaf_size`` documents.
    """

    block_bytes: int = 16 * 1024 * 1024
    shard_cells: int = 1_000_000
    leaf_size: int = LEAF_SIZE


DEFAULT_BM25_PARAMS = BM25Params()
DEFAULT_SEARCH_LIMITS = SearchLimits()


class _Queries(NamedTuple):
    """A block of queries: their ``ids``, and their ``terms`` as indices into ``vocabulary``."""

    ids: pa.Array
    vocabulary: pa.Array
    terms: SparseRows

    @classmethod
    def of(cls, table: pa.Table) -> "_Queries":
        term_lists = contiguous(table["terms"])
        vocabulary, term_ids = encode(term_lists.flatten().cast(pa.string()))
        offsets = np.append(0, np.cumsum(to_numpy(pc.list_value_length(term_lists))))
        terms = SparseRows(offsets, term_ids, np.ones(len(term_ids), np.int8))
        return cls(contiguous(table["item_id"]), vocabulary, terms)


class _CorpusStats(NamedTuple):
    """The count of ``documents`` with any term, their total ``length`` and the IDF ``weights``."""

    documents: int
    length: int
    weights: np.ndarray


def _iter_query_blocks(queries_df: DataFrame, block_bytes: int) -> Iterator[_Queries]:
    """Yield queries that have terms, in blocks exceeding ``block_bytes`` by at most one query."""
    lowercase_text = translate(sanitize_text("text"), ascii_uppercase, ascii_lowercase)
    term = explode(regexp_extract_all(lowercase_text, lit(_TERM_PATTERN), 0))
    terms_df = (
        queries_df.select("item_id", term.alias("term"))
        .distinct()
        .groupBy("item_id")
        .agg(
            collect_list("term").alias("terms"),
            F.sum(octet_length("term") + _BYTES_PER_TERM).alias("bytes"),
            lit(0).alias("whole"),
        )
    )
    blocks_df = with_exclusive_running_total(
        range_partition_and_sort(terms_df, ["item_id"]),
        "whole",
        "item_id",
        "bytes",
        "start",
    )
    blocks_df = materialize(
        blocks_df.selectExpr("item_id", "terms", f"start div {block_bytes} AS block")
    )
    for (block_id,) in collect_bounded(
        blocks_df.select("block").distinct(), "the blocks of queries"
    ):
        yield _Queries.of(blocks_df.filter(col("block") == block_id).toArrow())


def _count_terms(documents_df: DataFrame, queries_bc: Broadcast) -> DataFrame:
    """Compute each document's ``length`` in terms, matching query ``terms`` and their ``counts``."""

    def count_partition_terms(batches: Batches) -> Batches:
        vocabulary = queries_bc.value.vocabulary
        for chunk in (
            batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
        ):
            words = split_words(translate_bytes(chunk["text"], _TERM_TRANSLATION_TABLE))
            term_ids = index_in(words.values, vocabulary)
            flat_idx = (words.owner * len(vocabulary) + term_ids)[term_ids >= 0]
            flat_idx, counts = np.unique(flat_idx, return_counts=True)
            row_idx, term_ids = np.divmod(flat_idx, len(vocabulary))
            columns = {
                "doc_id": chunk["doc_id"],
                "length": np.bincount(words.owner, minlength=len(chunk)),
                "terms": to_lists(term_ids.astype(np.int32), row_idx, len(chunk)),
                "counts": to_lists(counts.astype(np.int32), row_idx, len(chunk)),
            }
            yield pa.record_batch(columns)

    texts_df = documents_df.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    schema = "doc_id bigint, length bigint, terms array<int>, counts array<int>"
    return materialize(texts_df.mapInArrow(count_partition_terms, schema))


def _compute_corpus_stats(counts_df: DataFrame, vocab_size: int) -> _CorpusStats:
    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        lengths = to_numpy(batch["length"])
        doc_freqs = np.bincount(
            to_numpy(batch["terms"].flatten()), minlength=vocab_size
        )
        return np.append([np.count_nonzero(lengths), lengths.sum()], doc_freqs)

    n_docs, total_length, *doc_freqs = map(
        int, sum_over_batches(counts_df, aggregate_batch, (vocab_size + 2,))
    )
    idf = [
        math.floor(1000 * math.log((2 * n_docs + 2) / (2 * freq + 1)))
        for freq in doc_freqs
    ]
    return _CorpusStats(n_docs, total_length, np.array(idf, np.int64))


def _shards(batches: Batches, shard_cells: int) -> Iterator[pa.Table]:
    """Regroup a partition's batches into tables of about ``shard_cells`` (document, term) pairs."""
    buffer, n_cells = [], 0
    for batch in batches:
        while len(batch):
            cum_cells = n_cells + np.cumsum(
                to_numpy(pc.list_value_length(batch["terms"]))
            )
            n_rows = min(np.searchsorted(cum_cells, shard_cells) + 1, len(batch))
            buffer.append(batch[:n_rows])
            batch = batch[n_rows:]
            n_cells = cum_cells[n_rows - 1]
            if n_cells >= shard_cells:
                yield pa.Table.from_batches(buffer)
                buffer, n_cells = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _compute_term_impacts(
    shard: pa.Table, stats: _CorpusStats, params: BM25Params
) -> SparseRows:
    """Compute the BM25 score contribution of each term in each document."""
    k1, b = params
    # Use Python integers because this product can overflow 64 bits.
    rel_lengths = [
        b * n * stats.documents // stats.length for n in shard["length"].to_pylist()
    ]
    terms_per_doc = to_numpy(pc.list_value_length(shard["terms"]))
    length_norms = np.repeat(
        k1 * (100 - b + np.array(rel_lengths, np.int64)), terms_per_doc
    )
    term_ids = to_numpy(pc.list_flatten(shard["terms"]))
    term_freqs = to_numpy(pc.list_flatten(shard["counts"])).astype(np.int64)
    impacts = stats.weights[term_ids] * (
        10**9 * term_freqs // (1000 * term_freqs + length_norms)
    )
    return SparseRows(np.append(0, np.cumsum(terms_per_doc)), term_ids, impacts)


def _search_block(
    documents_df: DataFrame,
    block: _Queries,
    top_k: int,
    params: BM25Params,
    limits: SearchLimits,
    schema: str,
) -> DataFrame:
    """Return the per-partition top-k matches for each query in a block."""
    spark = documents_df.sparkSession
    queries_bc = share(spark, block)
    vocab_size = len(block.vocabulary)
    counts_df = _count_terms(documents_df, queries_bc)
    stats_bc = share(
        spark, _compute_corpus_stats(counts_df.select("length", "terms"), vocab_size)
    )

    def search(batches: Batches) -> Batches:
        ids, _, terms = queries_bc.value
        top_hits = TopLists.empty(len(ids), top_k)
        query_idx = np.arange(len(ids))
        for shard in _shards(batches, limits.shard_cells):
            vectors = _compute_term_impacts(shard, stats_bc.value, params)
            tree = BallTree(
                vectors, to_numpy(shard["doc_id"]), vocab_size, limits.leaf_size
            )
            for start in range(0, len(ids), _QUERY_BATCH_SIZE):
                rows = slice(start, start + _QUERY_BATCH_SIZE)
                batch_hits = TopLists(top_hits.scores[rows], top_hits.ids[rows])
                tree.search(take_rows(terms, query_idx[rows]), batch_hits)
        hit_idx = np.nonzero(top_hits.scores)
        yield pa.record_batch(
            {
                "item_id": ids.take(hit_idx[0]),
                "doc_id": top_hits.ids[hit_idx],
                "score": top_hits.scores[hit_idx],
            }
        )

    return counts_df.filter("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(
        search, schema
    )


def search_documents(
    documents_df: DataFrame,
    queries_df: DataFrame,
    top_k: int = DEFAULT_TOP_K,
    params: BM25Params = DEFAULT_BM25_PARAMS,
    limits: SearchLimits = DEFAULT_SEARCH_LIMITS,
) -> DataFrame:
    """Return the top-k documents (``doc_id``, ``text``) for each query (``item_id``, ``text``).

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Given N
    documents with L terms in total, a document of n terms has m = 100 - b + (b * n * N div L). A
    term with term frequency tf and document frequency df contributes
    floor(1000 * ln((2 * N + 2) / (2 * df + 1))) * (10^9 * tf div (1000 * tf + k1 * m)).
    The output has ``item_id``, a 1-based ``rank``, ``doc_id`` and ``score``, for up to ``top_k``
    documents with a positive score. Ties are broken by ascending ``doc_id``.

    Texts are never truncated. Null or empty texts have no terms and never match. Queries with the
    same id, including null, are merged. Duplicate documents are counted and ranked separately.
    Documents with a null id contribute to the corpus statistics but are not returned. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    if top_k < 1 or params.k1_tenths < 0 or not 0 <= params.b_percent <= 100:
        raise ValueError(f"cannot rank {top_k} results with {params}")
    empty_df = queries_df.limit(0).selectExpr("item_id", "0L AS doc_id", "0L AS score")
    schema = ", ".join(f"{name} {dtype}" for name, dtype in empty_df.dtypes)
    block_results = (
        _search_block(documents_df, block, top_k, params, limits, schema)
        for block in _iter_query_blocks(queries_df, limits.block_bytes)
    )
    hits_df = reduce(DataFrame.union, block_results, empty_df)
    ranked_df = top_per_group(
        hits_df, ["item_id"], [desc("score"), "doc_id"], top_k, "rank"
    )
    return ranked_df.select("item_id", "rank", "doc_id", "score")
