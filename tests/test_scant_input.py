"""Every job must complete on minimal input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.odd_rows import NEW_YEAR
from tests.support import DataFolder
from themeloom.jobs import JOBS
from themeloom.sources.tables import SCHEMAS

# One row per fact table, with only the non-nullable columns populated.
_MINIMAL_ROWS = {
    "responses": dict(response_id=1),
    "export_files": dict(file_id=1, file_name="a.csv", delivered_at=NEW_YEAR),
    "entity_spans": dict(response_id=1),
    "sentence_docs": dict(essay_id=1, app_year=2021),
    "phrased_docs": dict(doc_id=1, applicant_id=1, app_year=2021, phrased_at=NEW_YEAR),
    "doc_vectors": dict(doc_id=1),
}


@pytest.fixture(scope="module")
def results(spark, data, tmp_path_factory):
    """Run all jobs on minimal tables, concurrently because each spends most of its time waiting."""
    folder = DataFolder(tmp_path_factory.mktemp("bare"))
    folder.copy(data, *(name for name in SCHEMAS if name not in _MINIMAL_ROWS))
    for name, row in _MINIMAL_ROWS.items():
        folder.write(name, [{**row, "data_split": "training"}])

    def run_job(job):
        return job(spark, folder.path).toArrow().to_pylist()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, job) for name, job in JOBS.items()}


@pytest.mark.parametrize("name", JOBS)
def test_job_completes_without_nans(results, name):
    assert all(
        value == value for row in results[name].result() for value in row.values()
    )
