"""Topic coherence metrics based on the co-occurrence of each topic's top terms.

``u_mass`` (Mimno et al. 2011) counts documents and ``c_v`` (Roeder, Both and Hinneburg 2015) counts
sliding windows. Any number of models can be scored in one pass over the corpus. Term pairs are
counted within each partition, so shuffle size depends on the term lists, not on the documents.
"""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from themeloom.functions.arrays import Batches, slice_batches, index_in, with_columns
from themeloom.functions.windows import count_cooccurrences
from themeloom.operators.sharing import collect_bounded
from themeloom.operators.topic_terms import TOPIC_KEY, get_top_term_lists

TOP_TERMS = 20
WINDOW_SIZE = 110
EPSILON = 1e-12
MAX_TOPICS = 5_000

_WHOLE_DOCUMENT_WINDOW = 2**40
_COUNT_COLUMNS = ["together", "with_a", "with_b", "windows"]
_COUNT_SCHEMA = (
    "model_key string, topic bigint, rank_a bigint, rank_b bigint, "
    "together bigint, with_a bigint, with_b bigint, windows bigint"
)


class TermList(NamedTuple):
    """The top terms of one topic, in descending order of weight."""

    model_key: str
    topic: int
    terms: Sequence[str]


def collect_top_terms(terms_df: DataFrame, top_n: int = TOP_TERMS) -> list[TermList]:
    """Collect the top terms of every model's topics to the driver."""
    rows = collect_bounded(
        get_top_term_lists(terms_df, top_n), "the list of topics", MAX_TOPICS
    )
    return sorted(TermList(*row) for row in rows)


def _build_term_pairs(term_lists: Sequence[TermList]) -> pa.RecordBatch:
    """Build one row per topic and ordered pair of its terms, including their ranks."""
    rows = [
        (model_key, topic, rank_a, rank_b, term_a, term_b)
        for model_key, topic, terms in term_lists
        for (rank_a, term_a), (rank_b, term_b) in product(enumerate(terms), repeat=2)
    ]
    columns = [*TOPIC_KEY, "rank_a", "rank_b", "term_a", "term_b"]
    return pa.record_batch([pa.array(values) for values in zip(*rows)], columns)


def _count_term_pairs(
    batches: Batches, pairs: pa.RecordBatch, window_size: int
) -> pa.RecordBatch:
    vocab = pairs["term_a"].unique()
    vocab_size = np.int64(len(vocab))
    a, b = (index_in(pairs[name], vocab) for name in ("term_a", "term_b"))
    # Encode single terms as self-pairs, and deduplicate so pairs shared by topics are counted once.
    keys = [
        np.minimum(x, y) * vocab_size + np.maximum(x, y)
        for x, y in ((a, b), (a, a), (b, b))
    ]
    unique_keys, pair_indices = np.unique(keys, return_inverse=True)
    id_pairs = np.column_stack(np.divmod(unique_keys, vocab_size))
    cooccurrences = np.zeros(len(id_pairs), dtype=np.int64)
    num_windows = 0
    for batch in slice_batches(batches):
        batch_counts, batch_windows = count_cooccurrences(
            batch[0], vocab, id_pairs, window_size
        )
        cooccurrences += batch_counts
        num_windows += batch_windows
    counts = [
        *cooccurrences[pair_indices.reshape(3, -1)],
        np.full(len(pairs), num_windows),
    ]
    return with_columns(
        pairs, ["term_a", "term_b"], **dict(zip(_COUNT_COLUMNS, counts))
    )


def count_together(
    df: DataFrame, term_lists: Sequence[TermList], window_size: int
) -> DataFrame:
    """Count windows per topic and term pair: with both terms, with each term, and in total."""

    def count_partition(batches: Batches) -> Batches:
        if term_lists:
            yield _count_term_pairs(batches, _build_term_pairs(term_lists), window_size)

    # Add an empty partition so that every pair is emitted even when there are no documents.
    empty_df = (
        df.sparkSession.range(0, 1, 1, 1).filter("id < 0").selectExpr("string(id)")
    )
    return (
        df.select("phrased_text")
        .union(empty_df)
        .mapInArrow(count_partition, _COUNT_SCHEMA)
        .withColumn("topic", col("topic").cast("int"))
        .groupBy(*TOPIC_KEY, "rank_a", "rank_b")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )


def u_mass(df: DataFrame, term_lists: Sequence[TermList]) -> DataFrame:
    """Compute UMass per topic: the mean log probability of a term given a higher-ranked term."""
    score = (
        f"if(with_a = 0, 0, ln((together / windows + {EPSILON}) / (with_a / windows)))"
    )
    mean = f"avg({score}) FILTER (WHERE rank_a < rank_b) AS u_mass"
    return (
        count_together(df, term_lists, _WHOLE_DOCUMENT_WINDOW)
        .groupBy(*TOPIC_KEY)
        .agg(expr(mean))
    )


def c_v(
    df: DataFrame, term_lists: Sequence[TermList], window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Compute C_v per topic: the mean cosine similarity of the terms' NPMI vectors to their sum."""
    joint_prob = f"(together / windows + {EPSILON})"
    npmi = f"ln({joint_prob} / (with_a / windows * (with_b / windows))) / -ln({joint_prob})"
    cosine = (
        "try_divide(sum(own * summed), sqrt(sum(own * own) * sum(summed * summed)))"
    )
    return (
        count_together(df, term_lists, window_size)
        .repartition(*TOPIC_KEY)
        .withColumn("own", expr(f"if(with_a = 0 OR with_b = 0, 0, {npmi})"))
        .withColumn(
            "summed", F.sum("own").over(Window.partitionBy(*TOPIC_KEY, "rank_b"))
        )
        .groupBy(*TOPIC_KEY, "rank_a")
        .agg(expr(cosine).alias("cosine"))
        .groupBy(*TOPIC_KEY)
        .agg(expr("avg(coalesce(cosine, 0)) AS c_v"))
    )


def with_model_mean(scores_df: DataFrame, metric: str) -> DataFrame:
    """Add ``model_<metric>``, the mean of a metric over each model's topics."""
    mean = avg(metric).over(Window.partitionBy("model_key"))
    return scores_df.withColumn(f"model_{metric}", mean)
