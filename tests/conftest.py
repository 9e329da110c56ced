"""Shared pytest fixtures for the Spark session and test data."""

from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from tests.odd_rows import make_edge_case_rows
from tests.support import DataFolder, get_test_tables, start_session
from themeloom.operators.sharing import BROADCAST_SETTING
from themeloom.runtime import session_settings
from themeloom.sources.tables import SCHEMAS

settings.register_profile("repeatable", derandomize=True, deadline=None, database=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return start_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> DataFolder:
    """Return the sf0.01 test tables with edge-case rows appended."""
    base_tables = get_test_tables("sf0.01")
    folder = DataFolder(tmp_path_factory.mktemp("data"))
    edge_case_rows = make_edge_case_rows()
    for name in SCHEMAS:
        folder.write(name, base_tables.rows(name) + edge_case_rows.get(name, []))
    return folder


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> DataFolder:
    """Return an empty data folder for the test to populate."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def little_broadcast(spark: SparkSession) -> Iterator[None]:
    """Lower the broadcast threshold so that jobs use their large-table code path."""
    with session_settings(spark, {BROADCAST_SETTING: 512}):
        yield


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that groups span multiple tasks."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
