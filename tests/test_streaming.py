"""Streaming jobs over several micro-batches, with a simulated failure between write and commit."""

import os
import random
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest

from tests.odd_rows import NEW_YEAR
from tests.plain_models import ReferenceModel, get_phrased_texts
from tests.plain_text import ReferencePhraser, get_essay_sentences
from tests.support import assert_rows_equal, mark_incomplete, versions
from themeloom.plans import cleaning_sql
from themeloom.runtime import session_settings
from themeloom.sources.changelog import BatchTable
from themeloom.sources.models import load_model
from themeloom.sources.store import Store
from themeloom.streaming import documents, documents_sql, intake, intake_sql

_MODEL_TABLES = ["saved_models", "saved_terms"]


def uncommit_last_batch(output):
    """Delete the checkpoint's latest commit so that the stream replays that batch on restart."""
    (commits_dir,) = Path(output).glob("*/progress/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def run_in_micro_batches(
    spark,
    job,
    data,
    folder,
    output,
    source_table,
    static_tables=(),
    incomplete_table=None,
):
    """Stream a table's rows in random order as three files, replaying the second micro-batch."""
    rows = data.rows(source_table)
    random.Random(0).shuffle(rows)
    folder.copy(data, *static_tables)
    folder.write(source_table, rows[0::3])
    folder.write(source_table, rows[1::3])
    job(spark, folder.path, output, files_per_batch=1)
    uncommit_last_batch(output)
    if incomplete_table:
        mark_incomplete(output, incomplete_table)
    folder.write(source_table, rows[2::3])
    return job(spark, folder.path, output, files_per_batch=1)


@pytest.mark.parametrize(
    "job, statement, streamed, standing, unfinished",
    [
        (
            intake.stream_clean_responses,
            cleaning_sql.CLEAN_RESPONSES,
            "responses",
            [],
            "cleaning_stream/merged_responses",
        ),
        (intake.stream_daily_intake, intake_sql.DAILY_INTAKE, "responses", [], None),
        (
            documents.stream_emerging_terms,
            documents_sql.EMERGING_TERMS,
            "phrased_docs",
            _MODEL_TABLES,
            "term_stream/emerging_terms",
        ),
        (
            documents.stream_theme_centroids,
            documents_sql.CENTROIDS_WITH_SPREAD,
            "doc_vectors",
            ["phrased_docs"],
            None,
        ),
    ],
    ids=["cleaning", "intake", "terms", "centroids"],
)
def test_final_table_matches_sql(
    spark, data, folder, output, job, statement, streamed, standing, unfinished
):
    result_df = run_in_micro_batches(
        spark, job, data, folder, output, streamed, standing, unfinished
    )
    assert_rows_equal(result_df, data.sql(statement))


def test_streamed_essays_are_phrased_exactly_once(spark, data, folder, output):
    job = documents.stream_phrase_documents
    static_tables = ["saved_phrases", "word_lists"]
    result_df = run_in_micro_batches(
        spark, job, data, folder, output, "sentence_docs", static_tables
    )
    phraser = ReferencePhraser(data)
    expected = [
        (essay_id, phraser.phrase(essay, *phraser.saved))
        for essay_id, essay in get_essay_sentences(data).items()
    ]
    assert_rows_equal(result_df.drop("app_year"), expected)


def test_late_documents_update_monthly_aggregates(spark, data, folder, output):
    job = documents.stream_topic_scores
    incomplete_table = "scoring_stream/monthly_topics"
    result_df = run_in_micro_batches(
        spark,
        job,
        data,
        folder,
        output,
        "phrased_docs",
        _MODEL_TABLES,
        incomplete_table,
    )
    model = ReferenceModel(data)
    monthly_weights = defaultdict(list)
    for row in data.rows("phrased_docs"):
        _, weights, topic = model.score(row["phrased_text"])
        monthly_weights[row["phrased_at"].date().replace(day=1), topic].append(
            max(weights)
        )
    assert_rows_equal(
        result_df,
        [
            (*key, len(group), float(np.mean(group)))
            for key, group in monthly_weights.items()
        ],
    )
    stored_df = BatchTable.open(
        Store(spark, output), "scoring_stream/topic_weights"
    ).read()
    assert_rows_equal(
        stored_df.select("doc_id"),
        [(row["doc_id"],) for row in data.rows("phrased_docs")],
    )


def test_model_is_updated_exactly_once_per_year(spark, data, folder, output):
    rows = data.rows("phrased_docs")
    reference_model = ReferenceModel(data)
    years = sorted({row["app_year"] for row in rows})
    for year in years:
        reference_model.update(get_phrased_texts(data, app_year=year))
    folder.copy(data, *_MODEL_TABLES)
    folder.write("phrased_docs", [row for row in rows if row["app_year"] <= 2021])
    documents.stream_update_model(spark, folder.path, output)
    uncommit_last_batch(output)
    mark_incomplete(output, "models")
    folder.write("phrased_docs", [row for row in rows if row["app_year"] > 2021])
    assert_rows_equal(
        documents.stream_update_model(spark, folder.path, output),
        reference_model.weight_rows(),
        1e-7,
    )
    assert len(versions(output, "models")) == len(years)
    assert load_model(spark, output).docs_seen == reference_model.docs_seen


@pytest.mark.parametrize("large_from", [1_000, 30])
def test_export_files_are_ingested_exactly_once(
    spark, tmp_path, output, monkeypatch, large_from
):
    monkeypatch.setattr("themeloom.sources.exports.LARGE_FILE_BYTES", large_from)
    landing_dir = tmp_path / "landing"
    (landing_dir / "training").mkdir(parents=True)
    header = "Applicant ID,App Year,Motive\n"
    (landing_dir / "training" / "20210101T000000.000000Z_a.csv").write_text(
        header + '1,2021,"a,\nb"\nx,2021,c\n'
    )
    (landing_dir / "training" / "wrong.csv").write_text("Applicant ID,Essay\n1,d\n")
    with session_settings(
        spark, {"spark.sql.sources.binaryFile.maxLength": large_from}
    ):
        intake.stream_export_files(spark, str(landing_dir), output)
    uncommit_last_batch(output)

    old_mtime = NEW_YEAR - timedelta(days=900)
    (landing_dir / "inference").mkdir()
    for split in ("training", "inference"):
        (landing_dir / split / "old.csv").write_text(
            'Motive,App Year,Applicant ID\n"a,\nb","2,021",01\n'
        )
        os.utime(landing_dir / split / "old.csv", (old_mtime.timestamp(),) * 2)
    assert_rows_equal(
        intake.stream_export_files(spark, str(landing_dir), output),
        [
            ("training", 1, 2021, "a,\nb", 2, old_mtime),
            ("inference", 1, 2021, "a,\nb", 1, old_mtime),
        ],
    )
    quarantine_df = BatchTable.open(
        Store(spark, output), "export_stream/quarantine"
    ).read()
    assert_rows_equal(quarantine_df.select("reason"), [("bad_header",), ("bad_id",)])
