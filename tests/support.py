"""Helpers for building inputs and comparing results."""

import csv
import math
import os
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from themeloom.runtime import materialize, session_builder, create_small_df
from themeloom.sources.store import COMMIT_MARKER
from themeloom.sources.tables import SCHEMAS


def start_session(shared_dir: Path) -> SparkSession:
    """Create a fast-starting local session, with a non-UTC time zone to expose time zone bugs."""
    return (
        session_builder("themeloom tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.checkpoint.dir", str(shared_dir))
        .config("spark.sql.warehouse.dir", str(shared_dir / "warehouse"))
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )


class DataFolder:
    """Input tables that can be read as dicts, written, and queried with DuckDB."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)

    def rows(self, name: str, **filters: object) -> list[dict]:
        """Return the rows of a table that match the given equality filters."""
        rows = pq.read_table(self.folder / f"{name}.parquet").to_pylist()
        return [
            row
            for row in rows
            if all(row[key] == value for key, value in filters.items())
        ]

    def write(self, name: str, rows: Iterable[dict]) -> None:
        """Append rows to a table as a new part file. Missing columns default to null."""
        table_dir = self.folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        part = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
        pq.write_table(pa.Table.from_pylist(list(rows), schema), part)

    def copy(self, source: "DataFolder", *names: str) -> None:
        """Copy the named tables from another data folder."""
        for name in names:
            self.write(name, source.rows(name))

    def sql(self, statement: str) -> pa.Table:
        """Run a SQL statement against the tables with DuckDB and return the result."""
        with duckdb.connect() as connection:
            connection.execute("SET enable_progress_bar = false")
            for table in self.folder.glob("*.parquet"):
                source = f"{table}/*.parquet" if table.is_dir() else table
                connection.execute(
                    f"CREATE VIEW {table.stem} AS SELECT * FROM '{source}'"
                )
            return connection.sql(statement).to_arrow_table()


def get_test_tables(scale: str) -> DataFolder:
    """Return the test tables for the given scale factor under ``TEST_DATA_DIR``."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return DataFolder(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_points_df(spark: SparkSession, points: np.ndarray) -> DataFrame:
    """Build a DataFrame with one embedding per matrix row and zero-based IDs."""
    return create_small_df(
        spark, enumerate(points.tolist()), "doc_id bigint, embedding array<double>"
    )


def make_weighted_points_df(
    spark: SparkSession, points: np.ndarray, weights: np.ndarray
) -> DataFrame:
    """Build a DataFrame with one distinct weighted point per matrix row and zero-based IDs."""
    rows = zip(range(len(points)), weights.tolist(), points.tolist())
    return materialize(
        create_small_df(spark, rows, "id long, weight long, embedding array<double>")
    )


def _to_naive_utc(value: object) -> object:
    is_tz_aware = isinstance(value, datetime) and value.tzinfo is not None
    return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value


def as_tuples(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Convert a result to a list of tuples, with timestamps in naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = (row.values() for row in result.to_pylist())
    return [tuple(map(_to_naive_utc, row)) for row in result]


def _non_float_sort_key(value: object) -> str:
    if isinstance(value, list | tuple):
        return repr([_non_float_sort_key(item) for item in value])
    return "" if isinstance(value, float) else str(value)


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_rows_equal(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
    actual_rows, expected_rows = (
        sorted(as_tuples(rows), key=_non_float_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def versions(output: str, dataset: str = "") -> list[Path]:
    """Recursively list the committed versions under a dataset's directory, oldest first."""
    return sorted(
        marker.parent for marker in (Path(output) / dataset).rglob(COMMIT_MARKER)
    )


def mark_incomplete(output: str, dataset: str) -> None:
    """Delete the commit marker of a dataset's latest version to simulate an interrupted run."""
    (versions(output, dataset)[-1] / COMMIT_MARKER).unlink()


def report(output: str, dataset: str) -> list[dict]:
    """Read the rows of the latest version of a CSV dataset."""
    parts = sorted(versions(output, dataset)[-1].glob("*.csv"))
    return [
        row for part in parts for row in csv.DictReader(part.read_text().splitlines())
    ]


def read_report_column(output: str, dataset: str, column: str) -> list[str]:
    """Read one column of the latest version of a CSV dataset."""
    return [row[column] for row in report(output, dataset)]


def read_phrased_texts(output: str, split: str) -> list[str]:
    """Read the texts from the latest phrased table saved for a split."""
    table_dir = versions(output, f"{split}/resp_motive/phrased")[-1]
    return pq.read_table(table_dir)["phrased_text"].to_pylist()


def read_part_files(folder: Path) -> str:
    """Concatenate the contents of a directory's part files in filename order."""
    return b"".join(
        part.read_bytes() for part in sorted(folder.glob("part-*"))
    ).decode()


def read_dataset_lines(output: str, dataset: str) -> list[str]:
    """Read the lines of the latest version of a text dataset."""
    return read_part_files(versions(output, dataset)[-1]).split("\n")[:-1]
