"""Streaming jobs for incoming applications: export ingestion, cleaning and daily counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from themeloom.functions.parsing import utc_date
from themeloom.functions.text import is_placeholder, word_count
from themeloom.operators.cleaning import (
    APPLICATION_KEY,
    get_invalid_key_submissions,
    to_submissions,
)
from themeloom.plans.cleaning import MergedResponses
from themeloom.runtime import cached, materialize, run_in_parallel, session_settings
from themeloom.sources import exports
from themeloom.sources.changelog import BatchTable
from themeloom.sources.store import Store
from themeloom.sources.tables import MAIN_ANSWER_COLUMN, stream_table
from themeloom.streaming.runner import run_stateful_stream, run_stream
from themeloom.streaming.state import deduplicate_stream, compute_processed_changes

_DELIVERY_SCHEMA = (
    "data_split string, applicant_id bigint, app_year int, motive string, "
    "deliveries bigint, first_delivered_at timestamp"
)


def _merge_delivery_counts(records: DataFrame) -> DataFrame:
    return records.groupBy(*APPLICATION_KEY, "motive").agg(
        F.sum("deliveries").alias("deliveries"),
        F.min("first_delivered_at").alias("first_delivered_at"),
    )


def _count_deliveries(records: DataFrame) -> DataFrame:
    valid_deliveries = records.filter("verdict = 'good'").select(
        *APPLICATION_KEY,
        "motive",
        lit(1).alias("deliveries"),
        col("delivered_at").alias("first_delivered_at"),
    )
    return _merge_delivery_counts(valid_deliveries)


def stream_export_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    titles: Sequence[str] = exports.EXPECTED_HEADERS,
) -> DataFrame:
    """Ingest CSV exports from a landing directory into a typed table, processing each file once.

    A redelivered record increments its delivery count instead of adding a duplicate row. Each
    micro-batch appends its own counts without reading stored data; the counts are summed on read.
    """
    store = Store.open(spark, output) / "export_stream"
    table = BatchTable(store, "deliveries", _DELIVERY_SCHEMA)
    quarantine = BatchTable(store, "quarantine", exports.QUARANTINE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            records = materialize(
                exports.parse_exports(exports.read_files(batch_df, titles), titles)
            )
        run_in_parallel(
            spark,
            lambda: quarantine.write(batch_id, exports.get_rejected_records(records)),
            lambda: table.write(batch_id, _count_deliveries(records)),
        )

    export_files = exports.stream_exports(spark, data_dir, files_per_batch)
    # Exports are many small files; by default Spark would launch one listing task per file.
    num_cores = spark.sparkContext.defaultParallelism
    small_files_config = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores,
        "spark.sql.files.openCostInBytes": 64 * 1024,
    }
    with session_settings(spark, small_files_config):
        run_stream(export_files, store, process_batch, poll_seconds)
    return _merge_delivery_counts(table.read())


def stream_clean_responses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Clean incoming responses and merge them into the processed table.

    If an applicant submits a second, different application for a year, their rows are deleted.
    """
    store = Store.open(spark, output) / "cleaning_stream"
    merged = MergedResponses(store)
    submissions = to_submissions(
        stream_table(spark, data_dir, "responses", files_per_batch)
    )
    changes = compute_processed_changes(submissions)
    invalid = get_invalid_key_submissions(submissions)
    quarantine = BatchTable(store, "quarantine", invalid.schema.toDDL())
    sinks = {
        merged.changes: lambda df: df.filter("reason IS NULL").select(*changes.columns),
        quarantine: lambda df: df.filter("reason IS NOT NULL").select(*invalid.columns),
    }
    combined = changes.unionByName(invalid, allowMissingColumns=True)
    run_stateful_stream(combined, store, sinks, poll_seconds)
    return merged.read()


def stream_daily_intake(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Count responses and usable essays per UTC submission date."""
    responses = stream_table(spark, data_dir, "responses", files_per_batch)
    response_metrics = responses.filter("submitted_at IS NOT NULL").select(
        "response_id",
        utc_date("submitted_at").alias("submitted_on"),
        is_placeholder(MAIN_ANSWER_COLUMN).alias("placeholder"),
        word_count(MAIN_ANSWER_COLUMN).alias("words"),
    )
    daily_counts = (
        deduplicate_stream(response_metrics, "response_id")
        .groupBy("submitted_on")
        .agg(
            expr("count(*) AS responses"),
            expr("count_if(placeholder IS NULL) AS unanswered"),
            expr("count_if(placeholder) AS placeholders"),
            expr("count_if(NOT placeholder) AS usable"),
            expr("sum(if(NOT placeholder, words, 0)) AS words"),
        )
    )
    store = Store.open(spark, output) / "intake_stream"
    table = BatchTable(store, "daily_intake", daily_counts.schema.toDDL())
    run_stateful_stream(
        daily_counts, store, {table: lambda df: df}, poll_seconds, "complete"
    )
    return table.last()
