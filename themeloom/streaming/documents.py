"""Document and embedding streams: phrasing, emerging terms, scores, model updates and centroids."""

from collections import Counter
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, expr, lit, trunc

from themeloom.functions.parsing import utc_date
from themeloom.operators.centroids import (
    compute_centroids,
    combine_centroids,
    get_invalid_embeddings,
    get_valid_embeddings,
)
from themeloom.operators.dictionary import NO_BELOW
from themeloom.operators.phrase_joining import phrase_documents, build_phrase_table
from themeloom.operators.side_table import SideTable
from themeloom.operators.topic_model import TopicModel, score_documents
from themeloom.operators.topic_terms import weight_rows
from themeloom.operators.topic_training import update_model
from themeloom.operators.vocabulary import get_oov_term_events
from themeloom.runtime import run_in_parallel
from themeloom.sources.changelog import BatchTable
from themeloom.sources.inbox import Batch, list_batches, read_batches
from themeloom.sources.models import (
    NUM_TOPICS,
    load_dictionary,
    load_model,
    load_phrases,
    get_model_store,
    read_model,
    save_model,
    get_topics_dataset_name,
)
from themeloom.sources.resources import Language
from themeloom.sources.store import Store
from themeloom.sources.tables import SCHEMAS, load_table, stream_table
from themeloom.streaming.runner import run_stateful_stream, run_stream
from themeloom.streaming.state import flag_emerging_terms

_PHRASED_SCHEMA = "essay_id bigint, app_year int, phrased_text string"
_SCORE_SCHEMA = "doc_id bigint, phrased_at timestamp, topic_weights array<double>, dominant_topic int"
_MONTH_SCHEMA = "month_start date, topic int, documents bigint, mean_weight double"
_CENTROID_SCHEMA = (
    "theme int, documents bigint, centroid array<double>, rms_distance double"
)


def stream_phrase_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Apply the saved phrases to a stream of lemmatised essays."""
    language = Language(spark, data_dir)
    phrases = build_phrase_table(load_phrases(spark, data_dir, models))
    store = Store.open(spark, output) / "phrasing_stream"
    table = BatchTable(store, "phrased", _PHRASED_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        phrased = phrase_documents(
            batch_df, phrases, language.connectors, language.stop_words
        )
        table.write(batch_id, phrased)

    essays = stream_table(
        spark, data_dir, "sentence_docs", files_per_batch, spread=True
    )
    run_stream(essays, store, process_batch, poll_seconds)
    return table.read()


def stream_emerging_terms(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: str | None = None,
    num_topics: int = NUM_TOPICS,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Flag out-of-vocabulary terms once they reach the minimum document frequency.

    Each term's state holds its count and earliest timestamps, which late rows can move earlier.
    Each micro-batch appends the flagged terms that it updated.
    """
    dictionary = SideTable.of(load_dictionary(spark, models or data_dir, num_topics))
    store = Store.open(spark, output) / "term_stream"
    documents = stream_table(
        spark, data_dir, "phrased_docs", files_per_batch, spread=True
    )
    term_updates = flag_emerging_terms(
        get_oov_term_events(documents, dictionary), NO_BELOW
    )
    table = BatchTable(store, "emerging_terms", term_updates.schema.toDDL())
    run_stateful_stream(term_updates, store, {table: lambda df: df}, poll_seconds)
    # A term's count only increases and its timestamps only decrease, so max/min give the latest.
    latest_values = F.max("doc_freq"), F.min("first_seen_at"), F.min("qualified_at")
    return table.read().groupBy("token").agg(*latest_values).toDF(*term_updates.columns)


def _merge_monthly_aggregates(partial_aggregates: DataFrame) -> DataFrame:
    return partial_aggregates.groupBy("month_start", "topic").agg(
        F.sum("documents").alias("documents"),
        expr("sum(documents * mean_weight) / sum(documents) AS mean_weight"),
    )


def stream_topic_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: str | None = None,
    num_topics: int = NUM_TOPICS,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Score incoming documents and maintain monthly counts per dominant topic."""
    model = load_model(spark, models or data_dir, num_topics)
    store = Store.open(spark, output) / "scoring_stream"
    scores = BatchTable(store, "topic_weights", _SCORE_SCHEMA)
    monthly = BatchTable(store, "monthly_topics", _MONTH_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored = score_documents(batch_df, model, "doc_id", "phrased_at")
        saved_scores = scores.write(batch_id, scored).read()
        increments = saved_scores.select(
            trunc(utc_date("phrased_at"), "month").alias("month_start"),
            col("dominant_topic").alias("topic"),
            lit(1).alias("documents"),
            array_max("topic_weights").alias("mean_weight"),
        )
        monthly.write(
            batch_id, _merge_monthly_aggregates(increments.unionByName(monthly.last()))
        )

    docs = stream_table(spark, data_dir, "phrased_docs", files_per_batch, spread=True)
    run_stream(
        docs.select("doc_id", "phrased_at", "phrased_text"),
        store,
        process_batch,
        poll_seconds,
    )
    return monthly.last()


def _update_model_by_year(
    versions: Store, start: TopicModel, batches: list[Batch]
) -> TopicModel:
    """Apply one model update per year, resuming from saved versions that are still valid."""
    sorted_batches = sorted(batches, key=lambda batch: batch.value)
    names = [batch.name for batch in sorted_batches]
    checkpoints = {}
    for version in versions.versions(get_topics_dataset_name(start.num_topics)):
        if (included := version.notes.get("includes")) and included == names[
            : len(included)
        ]:
            checkpoints.setdefault(len(included), version)
    year_end_offsets = [
        *accumulate(Counter(batch.value for batch in sorted_batches).values())
    ]
    offset = max((end for end in year_end_offsets if end in checkpoints), default=0)
    model = read_model(checkpoints[offset]) if offset else start
    for end in [end for end in year_end_offsets if end > offset]:
        resume_at = max(count for count in (offset, *checkpoints) if count < end)
        partial_model = (
            read_model(checkpoints[resume_at]) if resume_at > offset else None
        )
        model, offset = (
            update_model(
                read_batches(sorted_batches[resume_at:end]), model, partial_model
            ),
            end,
        )
        save_model(versions, model, includes=names[:end])
    return model


def stream_update_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: str | None = None,
    num_topics: int = NUM_TOPICS,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update the saved model with each year of incoming documents, saving a version per update.

    The result always equals one update per year in ascending order, regardless of how documents
    are split across files. New documents for a year are added to its update without rereading the
    earlier ones. Only later years that were already applied are retrained, using their stored
    bags of words.
    """
    store = Store.open(spark, output)
    model_store = get_model_store(store)
    stream_store = store / "update_stream"
    # Pin the original base model, since the latest version may have been written by this stream.
    last_bags = stream_store.latest("bags")
    base = load_model(
        spark, models or data_dir, num_topics, last_bags and last_bags.notes["start"]
    )

    def apply_yearly_updates() -> TopicModel:
        saved_batches = list_batches(reversed([*stream_store.versions("bags")]))
        return _update_model_by_year(model_store, base, saved_batches)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_store = stream_store.restartable([], batch_no=batch_id)
        batch_store.save_in_batches(
            "bags", base.encode(batch_df, "batch"), start=base.version
        )
        apply_yearly_updates()

    documents = stream_table(
        spark, data_dir, "phrased_docs", files_per_batch, spread=True
    )
    texts = documents.selectExpr("app_year AS batch", "phrased_text")
    run_stream(texts, stream_store, process_batch, poll_seconds)
    return weight_rows(apply_yearly_updates().terms.frame)


def stream_theme_centroids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update each reader theme's centroid and RMS distance from a stream of embeddings."""
    documents = load_table(spark, data_dir, "phrased_docs")
    themes = documents.selectExpr("doc_id", "reader_theme AS theme").filter(
        "theme IS NOT NULL"
    )
    store = Store.open(spark, output) / "centroid_stream"
    table = BatchTable(store, "theme_centroids", _CENTROID_SCHEMA)
    quarantine = BatchTable(
        store, "quarantine", f"{SCHEMAS['doc_vectors']}, reason string"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # IDs increase over time, so this range filter lets the scan skip other batches' files.
        in_range = col("doc_id").between(
            *batch_df.agg(F.min("doc_id"), F.max("doc_id")).first()
        )
        themed_embeddings = get_valid_embeddings(batch_df).join(
            themes.filter(in_range), "doc_id"
        )
        batch_centroids = compute_centroids(themed_embeddings, "theme").drop(
            "first_doc_id"
        )
        merged_centroids = combine_centroids(
            batch_centroids.unionByName(table.last()), "theme"
        )
        run_in_parallel(
            spark,
            lambda: table.write(batch_id, merged_centroids),
            lambda: quarantine.write(batch_id, get_invalid_embeddings(batch_df)),
        )

    vectors = stream_table(spark, data_dir, "doc_vectors", files_per_batch)
    run_stream(vectors, store, process_batch, poll_seconds)
    return table.last()
