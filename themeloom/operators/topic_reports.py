"""Reports on scored documents, as returned by ``topic_model.score_documents``."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    expr,
    floor,
    lead,
    lit,
    min_by,
    posexplode,
)

from themeloom.functions.arrays import to_matrix
from themeloom.operators.ordering import top_per_group
from themeloom.operators.sharing import sum_over_batches


def _explode_topic_weights() -> Column:
    return posexplode("topic_weights").alias("topic", "weight")


def _share_of_group(group_col: str, value_col: str) -> Column:
    return col(value_col) / F.sum(value_col).over(Window.partitionBy(group_col))


def filter_with_known_terms(scored_df: DataFrame) -> DataFrame:
    """Drop documents with no in-vocabulary terms, whose weights reflect only the prior."""
    return scored_df.filter("known_terms > 0")


def pivot_topic_weights(
    scored_df: DataFrame, num_topics: int, *keep_cols: str
) -> DataFrame:
    """Return ``keep_cols`` plus one ``topic_<n>`` column per topic, for spreadsheet export."""
    topic_exprs = (
        f"topic_weights[{topic}] AS topic_{topic}" for topic in range(num_topics)
    )
    return scored_df.selectExpr(*keep_cols, *topic_exprs)


def count_dominant_topics(
    scored_df: DataFrame, num_topics: int, *group_cols: str
) -> DataFrame:
    """Count ``documents`` per group and dominant topic, alongside the group's ``total``.

    Topics that are never dominant in a group get a count of 0.
    """
    counts_sql = ", ".join(
        f"count_if(dominant_topic = {topic})" for topic in range(num_topics)
    )
    counts_df = scored_df.groupBy(*group_cols).agg(
        expr(f"array({counts_sql}) AS tallies"), count("dominant_topic").alias("total")
    )
    return counts_df.selectExpr(
        *group_cols, "posexplode(tallies) AS (topic, documents)", "total"
    )


def get_main_topics(
    scored_df: DataFrame, min_weight: float, *keep_cols: str
) -> DataFrame:
    """Return one row per document and topic with a weight of at least ``min_weight``.

    ``normalized_weight`` rescales the retained weights to sum to 1 per document.
    """
    retained_weight = aggregate(
        F.filter("topic_weights", lambda weight: weight >= min_weight),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    exploded_df = scored_df.withColumn("kept_weight", retained_weight).select(
        *keep_cols, "kept_weight", _explode_topic_weights()
    )
    return exploded_df.filter(col("weight") >= min_weight).selectExpr(
        *keep_cols, "topic", "weight", "weight / kept_weight AS normalized_weight"
    )


def compute_yearly_trends(scored_df: DataFrame) -> DataFrame:
    """Compute each topic's mean weight per ``app_year`` and its year-over-year ``growth`` ratio."""
    means_df = (
        scored_df.select("app_year", _explode_topic_weights())
        .groupBy("app_year", "topic")
        .agg(count("*").alias("documents"), avg("weight").alias("mean_weight"))
    )
    prev_year_window = (
        Window.partitionBy("topic").orderBy("app_year").rangeBetween(-1, -1)
    )
    return means_df.withColumn(
        "growth", col("mean_weight") / F.max("mean_weight").over(prev_year_window)
    )


def get_top_documents(scored_df: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` documents per topic by weight.

    Weights are compared to five decimal places, and ties are broken by ``doc_id``.
    """
    exploded_df = scored_df.select("doc_id", "applicant_id", _explode_topic_weights())
    order_by = [floor(col("weight") * 1e5 + 0.5).desc(), "doc_id"]
    ranked_df = top_per_group(exploded_df, ["topic"], order_by, top_n, "doc_rank")
    return ranked_df.select("topic", "doc_rank", "doc_id", "applicant_id", "weight")


def compute_topic_cooccurrence(
    scored_df: DataFrame, num_topics: int, min_weight: float
) -> DataFrame:
    """Compute the document count and ``lift`` for each pair of co-occurring topics.

    Two topics co-occur when both reach ``min_weight`` in the same document. Counts come from one
    matrix product per batch, which avoids exploding documents into topic pairs.
    """

    def count_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
        topic_mask = to_matrix(batch["topic_weights"], num_topics) >= min_weight
        indicators = np.column_stack([topic_mask, np.ones(batch.num_rows)])
        return indicators.T @ indicators

    counts = sum_over_batches(
        scored_df.select("topic_weights"), count_cooccurrences, (num_topics + 1,) * 2
    )
    a, b = np.nonzero(np.triu(counts[:-1, :-1], k=1))
    pairs = {
        "topic_a": a.astype(np.int32),
        "topic_b": b.astype(np.int32),
        "documents": counts[a, b].astype(np.int64),
        "lift": counts[a, b] * counts[-1, -1] / (counts[a, a] * counts[b, b]),
    }
    return scored_df.sparkSession.createDataFrame(pa.table(pairs))


def count_topic_transitions(scored_df: DataFrame) -> DataFrame:
    """Count dominant-topic transitions between each applicant's successive application years."""
    yearly_df = scored_df.groupBy("applicant_id", "app_year").agg(
        min_by("dominant_topic", "doc_id").alias("from_topic")
    )
    next_topic = lead("from_topic").over(
        Window.partitionBy("applicant_id").orderBy("app_year")
    )
    return (
        yearly_df.withColumn("to_topic", next_topic)
        .filter("to_topic IS NOT NULL")
        .groupBy("from_topic", "to_topic")
        .agg(count("*").alias("moves"))
        .withColumn("share", _share_of_group("from_topic", "moves"))
    )


def crosstab_reader_themes(scored_df: DataFrame) -> DataFrame:
    """Count documents per dominant topic and ``reader_theme``, with their share of the topic."""
    return (
        scored_df.groupBy(
            col("dominant_topic").alias("topic"), col("reader_theme").alias("theme")
        )
        .agg(count("*").alias("documents"))
        .withColumn("share", _share_of_group("topic", "documents"))
    )
