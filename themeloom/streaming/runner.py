"""Helpers for running streaming queries that write to a job's output directory."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from themeloom.runtime import materialize, session_settings
from themeloom.sources.changelog import BatchTable
from themeloom.sources.store import Store

# Rows can arrive arbitrarily late, so state never expires and must be kept off the JVM heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, int], None],
    poll_seconds: int | None = None,
    output_mode: str = "update",
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID, checkpointing to the store.

    The last batch may be replayed after a restart, so ``process_batch`` must be idempotent.
    """
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.root}/progress")
    )
    if poll_seconds:
        query = writer.trigger(processingTime=f"{poll_seconds} seconds").start()
    else:
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_stateful_stream(
    stream_df: DataFrame,
    store: Store,
    sinks: Mapping[BatchTable, Callable[[DataFrame], DataFrame]],
    poll_seconds: int | None = None,
    output_mode: str = "update",
) -> None:
    """Run a stateful stream, appending each micro-batch to every sink table via its transform."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only when the batch is evaluated, so replays must evaluate it too.
        materialized_df = materialize(batch_df)
        for table, transform in sinks.items():
            table.write(batch_id, transform(materialized_df))

    with session_settings(store.spark, _ROCKSDB_STATE_CONFIG):
        run_stream(stream_df, store, process_batch, poll_seconds, output_mode)
