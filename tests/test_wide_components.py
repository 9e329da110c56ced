"""Tests for PCA of high-dimensional embeddings, checked against exact results."""

import time
from pathlib import Path

import numpy as np
import pytest

from tests.support import make_points_df, report, versions
from themeloom.operators import subspace
from themeloom.runtime import materialize

SPECTRA = {
    "flat": np.ones(300),
    "falling": np.arange(1, 301) ** -0.5,
    "one_spike": np.append(1.6, np.ones(299)),
    "low_rank": np.append(np.ones(7), np.zeros(293)),
}


def test_subspace_fit_cleans_up_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files():
        return {
            file for root in local_dirs for file in Path(root).glob("*/shuffle_*.data")
        }

    points = np.random.default_rng(3).normal(size=(200, 100))
    points_df = materialize(make_points_df(spark, points).repartition(2))
    existing_files = list_shuffle_files()
    assert subspace.fit_principal_subspace(points_df, 100, 10).rows == 200
    # Spark deletes shuffle files asynchronously.
    deadline = time.monotonic() + 5
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files


def test_incremental_subspace_update_is_exact_when_rank_is_preserved(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(90, 5)) @ rng.normal(size=(5, 60)) + 1000
    points[40:] += rng.normal(size=60)
    fitted = subspace.Subspace.empty(60)
    for batch in (points[:40], points[:0], points[40:]):
        fitted = subspace.update_subspace(fitted, make_points_df(spark, batch), 8)
    scatter = fitted.directions.T * fitted.squares @ fitted.directions
    assert scatter == pytest.approx(89 * np.cov(points.T), abs=1e-6)
    assert fitted.mean == pytest.approx(points.mean(axis=0)) and fitted.rows == 90
    assert fitted.total_squares == pytest.approx(scatter.trace())
