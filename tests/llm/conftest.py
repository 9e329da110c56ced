"""Shared fixture for the corpus test tables."""

import pytest

from tests.support import DataFolder, get_test_tables


@pytest.fixture(scope="session")
def corpus() -> DataFolder:
    return get_test_tables("sf0.01")
