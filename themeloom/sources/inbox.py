"""Exactly-once ingestion of an input table's rows for incremental jobs.

A delivery consists of the table's files not yet ingested; a rewritten file counts as new. Its rows
are partitioned by batch, such as the year, so that a job reads only the batches it has not merged.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract, xxhash64
from pyspark.sql.types import StructType

from themeloom.runtime import materialize, materialize_with_count
from themeloom.sources import files
from themeloom.sources.store import Store, Version
from themeloom.sources.tables import (
    SCHEMAS,
    load_table,
    repartition_small_input,
    get_table_path,
)

_DATASET = "deliveries"


class Batch(NamedTuple):
    """The partition of a delivery whose ``batch`` column equals ``value``."""

    delivery: Version
    value: int

    @property
    def name(self) -> str:
        """The identifier a job records to mark this batch as merged."""
        return f"{self.delivery.name}/{self.value}"

    def read(self) -> DataFrame:
        """Read this batch's rows, scanning only its own partition."""
        return self.delivery.read().filter(col("batch") == self.value)


def list_batches(deliveries: Iterable[Version]) -> list[Batch]:
    """List the batches written by ``Store.save_in_batches``, ascending within each version."""
    return [
        Batch(delivery, value)
        for delivery in deliveries
        for value in delivery.notes["batches"]
    ]


def read_batches(batches: Sequence[Batch]) -> DataFrame:
    """Read one or more batches in a single scan, even if they span several deliveries."""
    first_delivery = batches[0].delivery
    schema = StructType.fromJson(first_delivery.notes["schema"])
    partition_paths = [
        files.literal(f"{batch.delivery.path}/batch={batch.value}") for batch in batches
    ]
    partition_value = regexp_extract(
        "_metadata.file_path", r"/batch=(-?[0-9]+)/[^/]*$", 1
    )
    df = first_delivery.spark.read.schema(schema).parquet(*partition_paths)
    return df.withColumn("batch", partition_value.cast(schema["batch"].dataType))


def _compute_changes(
    df: DataFrame, key: str, previous_batches: Sequence[Batch]
) -> DataFrame:
    """Return new or changed rows with ``sign`` 1 and retractions of superseded rows with -1."""
    df = df.withColumns({"content": xxhash64(*df.columns), "sign": lit(1)})
    if not previous_batches:
        return df
    stored_df = read_batches(previous_batches)
    join_keys = [key, "content"]
    incoming_keys = materialize(df.select(*join_keys))
    active_keys = materialize(
        stored_df.join(incoming_keys, key, "left_semi")
        .groupBy(*join_keys)
        .agg(F.sum("sign").alias("copies"))
        .filter("copies > 0")
    )
    new_df = df.join(active_keys, join_keys, "left_anti")
    stale_keys, stale_count = materialize_with_count(
        active_keys.join(incoming_keys, join_keys, "left_anti")
    )
    if not stale_count:
        return new_df
    retracted_df = stored_df.join(stale_keys, join_keys, "left_semi").dropDuplicates(
        [key]
    )
    return new_df.unionByName(retracted_df.withColumn("sign", lit(-1)))


@dataclass(frozen=True)
class DeliveryLog:
    """A log of the deliveries in ``store``, continuing from those in the ``earlier`` stores.

    If ``key`` is set, redelivered rows are dropped and a changed row retracts its previous
    version. Rows then carry a ``sign``, so that sums can be updated incrementally.
    """

    store: Store
    key: str | None = None
    earlier: Sequence[Store] = ()

    def deliveries(self) -> list[Version]:
        """Return all deliveries, oldest first."""
        stores = (*self.earlier, self.store)
        return [
            delivery
            for store in stores
            for delivery in reversed([*store.versions(_DATASET)])
        ]

    def receive(
        self, data_dir: str, table: str, transform: Callable[[DataFrame], DataFrame]
    ) -> list[Batch]:
        """Ingest the table's new files and return all batches to date in merge order.

        ``transform`` selects the data to store, which must include an integer ``batch`` column.
        """
        spark = self.store.spark
        previous_deliveries = self.deliveries()
        seen = {
            fingerprint
            for delivery in previous_deliveries
            for fingerprint in delivery.notes["files"]
        }
        fingerprints = files.get_file_fingerprints(
            spark, load_table(spark, data_dir, table).inputFiles()
        )
        new_files = {
            path: fingerprint
            for path, fingerprint in fingerprints.items()
            if fingerprint not in seen
        }
        if not new_files:
            return list_batches(previous_deliveries)
        df = transform(
            spark.read.schema(SCHEMAS[table]).parquet(*map(files.literal, new_files))
        )
        df = (
            _compute_changes(df, self.key, list_batches(previous_deliveries))
            if self.key
            else df
        )
        df = repartition_small_input(df, get_table_path(data_dir, table))
        delivery = self.store.save_in_batches(
            _DATASET, df, files=list(new_files.values())
        )
        return list_batches([*previous_deliveries, delivery])
