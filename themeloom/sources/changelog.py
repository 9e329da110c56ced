"""Output tables for incremental and streaming jobs, stored as one Parquet directory per batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from themeloom.runtime import create_small_df
from themeloom.sources.store import Store, Version


@dataclass(frozen=True)
class BatchTable:
    """An append-only table with idempotent writes, keyed by an increasing batch number.

    Spark can replay a micro-batch after a restart. Skipping batches that are already committed
    prevents duplicate rows.
    """

    store: Store
    dataset: str
    schema: str

    @classmethod
    def open(cls, store: Store, dataset: str) -> "BatchTable":
        """Open an existing table using the schema stored in its metadata."""
        return cls(store, dataset, store.current(dataset).notes["table_schema"])

    def written(self, batch_no: int) -> Version | None:
        """Return the version committed by this batch, or ``None`` if there is none."""
        for version in self.store.versions(self.dataset):
            if version.notes["batch_no"] <= batch_no:
                return version if version.notes["batch_no"] == batch_no else None
        return None

    def write(self, batch_no: int, batch_df: DataFrame) -> Version:
        """Append a batch unless it has already been committed."""
        if version := self.written(batch_no):
            return version
        latest = self.store.latest(self.dataset)
        if latest and latest.notes["batch_no"] > batch_no:
            raise ValueError(
                f"batch {batch_no} comes after batch {latest.notes['batch_no']}"
            )
        return self.store.save(
            self.dataset, batch_df, batch_no=batch_no, table_schema=self.schema
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with a batch number less than ``before``."""
        versions = self.store.versions(self.dataset)
        return self._scan(
            [v for v in versions if before is None or v.notes["batch_no"] < before]
        )

    def last(self) -> DataFrame:
        """Read only the latest batch, for small tables where each batch is a full snapshot."""
        latest = self.store.latest(self.dataset)
        return self._scan([latest] if latest else [])

    def _scan(self, versions: list[Version]) -> DataFrame:
        if not versions:
            return create_small_df(self.store.spark, [], self.schema)
        return self.store.spark.read.schema(self.schema).parquet(
            *(v.path for v in versions)
        )
