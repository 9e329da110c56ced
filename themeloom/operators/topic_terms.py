"""Topic-term operators for tables with ``model_key``, ``token`` and ``weights`` columns."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, posexplode

from themeloom.functions.arrays import to_matrix
from themeloom.functions.vectors import collect_ordered_list
from themeloom.operators.ordering import top_per_group
from themeloom.operators.sharing import collect_bounded, sum_over_batches

TOPIC_KEY = ["model_key", "topic"]


def weight_rows(terms_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``weights`` into one row per ``topic`` and ``token``, with its ``weight``."""
    exploded_df = terms_df.select(
        "token", *keep_cols, posexplode("weights").alias("topic", "weight")
    )
    return exploded_df.select("topic", "token", "weight", *keep_cols)


def compute_term_probabilities(
    terms_df: DataFrame, topic_totals: Sequence[float], *keep_cols: str
) -> DataFrame:
    """Compute one model's ``probability`` per topic and token, given each topic's total weight."""
    total = lit(np.asarray(topic_totals))[col("topic")]
    probability = (col("weight") / total).alias("probability")
    return weight_rows(terms_df, *keep_cols).select(
        "topic", "token", *keep_cols, probability
    )


def sum_topic_weights(terms_df: DataFrame) -> DataFrame:
    """Return the ``total`` weight of each topic."""
    return (
        weight_rows(terms_df, "model_key")
        .groupBy(*TOPIC_KEY)
        .agg(F.sum("weight").alias("total"))
    )


def top_terms(terms_df: DataFrame, top_n: int) -> DataFrame:
    """Return each topic's top tokens by weight with their ``term_rank``, breaking ties by token."""
    order_by = [desc("weight"), "token"]
    return top_per_group(
        weight_rows(terms_df, "model_key"), TOPIC_KEY, order_by, top_n, "term_rank"
    )


def get_top_term_lists(terms_df: DataFrame, top_n: int) -> DataFrame:
    """Return one row per topic with its ``top_terms`` in descending order of weight."""
    term_list = collect_ordered_list("token", "term_rank").alias("top_terms")
    return top_terms(terms_df, top_n).groupBy(*TOPIC_KEY).agg(term_list)


def describe_topics(terms_df: DataFrame, top_n: int) -> DataFrame:
    """Return each topic's most probable tokens with ``term_rank`` and ``probability``."""
    ranked_df = top_terms(terms_df, top_n).join(sum_topic_weights(terms_df), TOPIC_KEY)
    return ranked_df.selectExpr(
        *TOPIC_KEY, "term_rank", "token", "weight / total AS probability"
    )


def align_topics(terms_df: DataFrame, new_key: str, old_key: str) -> DataFrame:
    """Match each topic in the new model to the nearest old topic by Hellinger distance.

    Only tokens present in both models contribute to the overlap of two topics, so the full
    distance matrix needs just one join on token and one matrix product per batch.
    """
    both_models_df = terms_df.filter(col("model_key").isin(new_key, old_key))
    total_rows = sorted(
        collect_bounded(sum_topic_weights(both_models_df), "the list of topics")
    )
    new_totals, old_totals = (
        [row.total for row in total_rows if row.model_key == key]
        for key in (new_key, old_key)
    )
    if not new_totals or not old_totals:
        raise LookupError(f"no saved model {old_key if new_totals else new_key}")

    def compute_overlap(batch: pa.RecordBatch) -> np.ndarray:
        new_sqrt_probs = np.sqrt(to_matrix(batch["new"], len(new_totals)) / new_totals)
        return new_sqrt_probs.T @ np.sqrt(
            to_matrix(batch["old"], len(old_totals)) / old_totals
        )

    def select_model_weights(key: str, alias: str) -> DataFrame:
        return terms_df.filter(col("model_key") == key).select(
            "token", col("weights").alias(alias)
        )

    joined_df = (
        select_model_weights(new_key, "new")
        .join(select_model_weights(old_key, "old"), "token")
        .drop("token")
    )
    squared_distances = np.maximum(
        1
        - sum_over_batches(
            joined_df, compute_overlap, (len(new_totals), len(old_totals))
        ),
        0,
    )
    # Round so that identical topics tie despite floating-point differences from summation order.
    rounded = squared_distances.round(13)
    topics = np.arange(len(new_totals))
    nearest = rounded.argmin(axis=1)
    alignment = {
        "topic": topics.astype(np.int32),
        "old_topic": nearest.astype(np.int32),
        "distance": np.sqrt(squared_distances[topics, nearest]),
        "mutual": rounded.argmin(axis=0)[nearest] == topics,
    }
    return terms_df.sparkSession.createDataFrame(pa.table(alignment))
