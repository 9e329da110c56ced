"""Versioned storage for a job's output, where each dataset is a series of immutable versions.

Each write goes to a new ``<dataset>/v<number>-<UTC time>`` directory and commits by adding a marker
file. Readers see the latest committed version, so a rerun replaces a dataset without deleting
anything, older versions stay readable, and partial writes from interrupted runs are never read.
"""

import csv
import hashlib
import io
import json
import logging
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from themeloom.operators.sharing import collect_bounded
from themeloom.runtime import counted, make_scratch_path
from themeloom.sources import files

log = logging.getLogger(__name__)

COMMIT_MARKER = "_COMMITTED.json"
_VERSION_NAME_PATTERN = re.compile(r"v(\d{8})-\d{8}T\d+Z")


@dataclass(frozen=True)
class Version:
    """A committed dataset version, with its commit metadata in ``notes``."""

    spark: SparkSession
    path: str
    notes: dict

    @property
    def name(self) -> str:
        """The directory name, made up of the version number and timestamp."""
        return self.path.rsplit("/", 1)[1]

    @property
    def rows(self) -> int:
        """The number of rows written."""
        return self.notes["rows"]

    def read(self) -> DataFrame:
        """Load a version that was saved as a Parquet table."""
        if "schema" not in self.notes:
            raise ValueError(
                f"{self.path} is not a plain Parquet table and needs its own reader"
            )
        return self.spark.read.schema(
            StructType.fromJson(self.notes["schema"])
        ).parquet(self.path)


@dataclass(frozen=True)
class Store:
    """A collection of versioned datasets under ``root``.

    ``run_key`` identifies the inputs and settings of a restartable job. A step is skipped
    when its latest committed version has the same key.
    """

    spark: SparkSession
    root: str
    run_key: str | None = None

    @classmethod
    def open(cls, spark: SparkSession, output: str | None) -> "Store":
        """Open the store at ``output``, or a new one in the session's shared scratch directory."""
        return cls(
            spark,
            str(output).rstrip("/") if output else make_scratch_path(spark, "output"),
        )

    def __truediv__(self, subdir: str) -> "Store":
        return replace(self, root=f"{self.root}/{subdir}")

    def restartable(self, input_paths: Sequence[str], **settings: object) -> "Store":
        """Return a store that reuses versions committed with the same inputs and settings.

        If this store is already restartable, the new run key also incorporates the existing one.
        """
        fingerprint = files.compute_fingerprint(self.spark, input_paths)
        run_signature = repr((self.run_key, fingerprint, sorted(settings.items())))
        return replace(self, run_key=hashlib.sha256(run_signature.encode()).hexdigest())

    def _version_names(self, dataset: str) -> list[str]:
        names = files.list_names(self.spark, f"{self.root}/{dataset}")
        return [name for name in names if _VERSION_NAME_PATTERN.fullmatch(name)]

    def versions(self, dataset: str) -> Iterator[Version]:
        """Yield the committed versions of a dataset, newest first."""
        for name in reversed(self._version_names(dataset)):
            path = f"{self.root}/{dataset}/{name}"
            if files.exists(self.spark, f"{path}/{COMMIT_MARKER}"):
                metadata = json.loads(
                    files.read_text(self.spark, f"{path}/{COMMIT_MARKER}")
                )
                yield Version(self.spark, path, metadata)

    def latest(self, dataset: str) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(self.versions(dataset), None)

    def finished(self, dataset: str) -> Version | None:
        """Return the latest committed version if it has this store's run key, otherwise None."""
        version = self.latest(dataset) if self.run_key else None
        return version if version and version.notes["run_key"] == self.run_key else None

    def current(self, dataset: str) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version = self.latest(dataset)
        if version is None:
            raise FileNotFoundError(f"no finished version of {self.root}/{dataset}")
        return version

    def load(self, dataset: str) -> DataFrame:
        """Load the latest committed version of a table."""
        return self.current(dataset).read()

    def publish(self, dataset: str, write: Callable[[str], dict]) -> Version:
        """Commit a version. ``write`` writes to the given directory and returns the metadata."""
        if version := self.finished(dataset):
            return version
        names = self._version_names(dataset)
        number = (
            int(_VERSION_NAME_PATTERN.fullmatch(names[-1]).group(1)) + 1 if names else 1
        )
        path = (
            f"{self.root}/{dataset}/v{number:08d}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}Z"
        )
        metadata = {**write(path), "run_key": self.run_key}
        files.write_text(
            self.spark, f"{path}/{COMMIT_MARKER}", json.dumps(metadata, indent=1)
        )
        return Version(self.spark, path, metadata)

    def save(
        self,
        dataset: str,
        df: DataFrame,
        expected_rows: int | None = None,
        **metadata: object,
    ) -> Version:
        """Save a table as Parquet. Raise without committing on an ``expected_rows`` mismatch."""

        def write(path: str) -> dict:
            observed_df, metrics = counted(df)
            observed_df.write.parquet(path)
            if expected_rows not in (None, metrics.get["rows"]):
                raise ValueError(
                    f"{dataset} has {metrics.get['rows']} rows, not {expected_rows}"
                )
            return {**metadata, **metrics.get, "schema": df.schema.jsonValue()}

        return self.publish(dataset, write)

    def save_in_batches(
        self, dataset: str, df: DataFrame, **metadata: object
    ) -> Version:
        """Save a table partitioned by integer ``batch``, recording its values as ``batches``."""

        def write(path: str) -> dict:
            df.write.partitionBy("batch").parquet(path)
            suffixes = (
                name.partition("batch=")[2]
                for name in files.list_names(self.spark, path)
            )
            partition_values = sorted(int(value) for value in suffixes if value)
            return {
                **metadata,
                "batches": partition_values,
                "schema": df.schema.jsonValue(),
            }

        return self.publish(dataset, write)

    def stage(
        self, dataset: str, build: Callable[[], DataFrame], **metadata: object
    ) -> Version:
        """Build and save a table, unless it is already committed with the same run key."""
        return self.finished(dataset) or self.save(dataset, build(), **metadata)

    def save_csv(
        self, dataset: str, df: DataFrame, folders: Sequence[str] = ()
    ) -> Version:
        """Save a table of any size as CSV with headers, partitioned by the ``folders`` columns."""

        def write(path: str) -> dict:
            observed_df, metrics = counted(
                df.hint("rebalance", *folders) if folders else df
            )
            observed_df.write.partitionBy(*folders).csv(path, header=True, escape='"')
            return metrics.get

        return self.publish(dataset, write)

    def save_text(self, dataset: str, file_name: str, text: str) -> Version:
        """Save one small text file."""

        def write(path: str) -> dict:
            files.write_text(self.spark, f"{path}/{file_name}", text)
            return {"file": file_name}

        return self.publish(dataset, write)

    def report(self, title: str, df: DataFrame) -> Version:
        """Log a small DataFrame and save it as a single CSV file under ``reports``."""
        if version := self.finished(f"reports/{title}"):
            return version
        rows = collect_bounded(df, f"report {title}")
        return self.report_rows(title, df.columns, sorted(rows, key=_nulls_last_key))

    def report_figures(self, title: str, **figures: object) -> Version:
        """Log and save a single-row report of precomputed metrics."""
        return self.report_rows(title, list(figures), [figures.values()])

    def report_rows(self, title: str, header: Sequence[str], rows: Sequence) -> Version:
        """Log and save a report from rows that are already on the driver."""
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerows([header, *rows])
        log.info("%s\n%s", title, buffer.getvalue())
        return self.save_text(f"reports/{title}", "report.csv", buffer.getvalue())


def _nulls_last_key(row: Sequence) -> list[tuple]:
    return [(value is None, value) for value in row]
