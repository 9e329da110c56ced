"""Tests for cleaning raw responses and CSV exports."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import PySparkException

from tests import plain_text
from tests.odd_rows import NEW_YEAR
from tests.support import (
    as_tuples,
    assert_rows_equal,
    mark_incomplete,
    report,
    versions,
)
from themeloom.operators.columns import ColumnSpec, apply_specification, columns_of_kind
from themeloom.plans import cleaning, cleaning_sql
from themeloom.runtime import session_settings, create_small_df
from themeloom.sources import exports
from themeloom.sources.processed import load_processed
from themeloom.sources.store import Store


def make_response(
    response_id, applicant_id, app_year="2021", essay="some essay", **overrides
):
    keys = {
        "response_id": response_id,
        "applicant_id": applicant_id,
        "app_year": app_year,
    }
    return {**keys, "resp_motive": essay, "data_split": "training", **overrides}


@pytest.mark.parametrize(
    "job, statement",
    [
        (cleaning.clean_responses, cleaning_sql.CLEAN_RESPONSES),
        (cleaning.removal_report, cleaning_sql.REMOVALS_BY_RULE),
        (cleaning.multi_applicant_report, cleaning_sql.EXCLUDED_APPLICANTS),
        (cleaning.merge_response_batches, cleaning_sql.CHANGES_BY_BATCH),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, data, job, statement):
    assert_rows_equal(job(spark, data.path), data.sql(statement))


def test_cleaning_quarantines_invalid_rows_and_reports_removals(spark, folder, output):
    folder.write(
        "responses",
        [
            make_response(0, 7, "2014", "one essay"),
            make_response(1, 7, "2014", "another essay"),
            make_response(2, 7, "2015"),
            make_response(4, 8, "2,014.0"),
            make_response(3, 8, "2,014.0"),
            make_response(5, 8, "2015", "N/A"),
            make_response(6, None),
            make_response(7, 9, "FY21"),
            make_response(8, 9, essay=None),
        ],
    )
    cleaned_df = cleaning.clean_responses(spark, folder.path, output)
    assert_rows_equal(
        cleaned_df,
        [(3, "training", 8, 2014, "some essay"), (5, "training", 8, 2015, None)],
    )
    quarantine_df = Store(spark, output).load("quarantine")
    assert_rows_equal(
        quarantine_df.select("response_id", "reason"), [(6, "bad_id"), (7, "bad_year")]
    )
    counts = {
        row["outcome"]: int(row["row_count"])
        for row in report(output, "reports/removals")
    }
    assert counts == dict(
        unanswered=1,
        bad_key=2,
        duplicate=1,
        multi_applicant=3,
        single_character=0,
        placeholder=1,
        kept=1,
    )


def test_processed_table_round_trips_in_both_formats(spark, data, output):
    expected = data.sql(cleaning_sql.TYPED_RESPONSES)
    assert_rows_equal(
        cleaning.reload_processed_responses(spark, data.path, output), expected
    )
    parquet_df = load_processed(Store(spark, output), copy="parquet")
    assert_rows_equal(parquet_df, expected)
    assert columns_of_kind(parquet_df, "date") == ["signed_on"]

    for part in versions(output, "processed")[-1].glob(
        "parquet/data_split=training/part-*"
    ):
        part.write_text("made up for the test: reading this file would fail")
    inference_rows = [row for row in as_tuples(expected) if row[1] == "inference"]
    assert_rows_equal(load_processed(Store(spark, output), "inference"), inference_rows)


def test_missing_input_or_format_raises(spark, data, tmp_path):
    with pytest.raises(FileNotFoundError):
        cleaning.process_export_files(spark, str(tmp_path / "nowhere"))
    with pytest.raises(FileNotFoundError, match="responses"):
        cleaning.clean_responses(spark, str(tmp_path))
    for job in (cleaning.process_export_files, cleaning.reload_processed_responses):
        with pytest.raises(ValueError, match="format"):
            job(spark, data.path, formats=())


def test_specification_renames_casts_and_drops_columns(spark):
    raw_df = create_small_df(
        spark,
        [("007", "2,014.0", "03/04/2015", "x"), ("1e3", "abc", "", "y")],
        "`Applicant ID` string, year string, signed string, note string",
    )
    specification = [
        ColumnSpec("applicant_id", "id", "bigint", source="Applicant ID"),
        ColumnSpec("year", "year", "int"),
        ColumnSpec("signed", "date", "date"),
        ColumnSpec("note", "freetext", "string", drop=True),
    ]
    typed_df = apply_specification(raw_df, specification)
    assert_rows_equal(typed_df, [(7, 2014, date(2015, 3, 4)), (None, None, None)])
    with pytest.raises(PySparkException, match="not a valid applicant_id: 1e3"):
        apply_specification(raw_df, specification, strict=True).collect()
    with pytest.raises(ValueError, match="missing columns: year"):
        apply_specification(raw_df.drop("year"), specification)


def test_export_read_and_audit_match_reference_parser(spark, data, output):
    parsed = {
        row["file_id"]: plain_text.reference_parse_export(row)
        for row in data.rows("export_files")
    }
    records = [
        (file_id, *record) for file_id, (_, rows) in parsed.items() for record in rows
    ]
    well_formed = [
        (file_id, *fields)
        for file_id, verdict, *fields, _ in records
        if verdict != "ragged"
    ]
    assert_rows_equal(cleaning.read_export_files(spark, data.path, output), well_formed)

    rejected = [
        (file_id, status) for file_id, (status, _) in parsed.items() if status != "ok"
    ]
    rejected += [
        (file_id, verdict) for file_id, verdict, *_ in records if verdict == "ragged"
    ]
    assert_rows_equal(
        Store(spark, output).load("quarantine").select("file_id", "reason"), rejected
    )

    verdict_counts = Counter((file_id, verdict) for file_id, verdict, *_ in records)
    verdicts = ("ragged", "bad_id", "bad_year", "unanswered", "good")
    expected_audit = [
        (
            file_id,
            status,
            len(rows),
            *(verdict_counts[file_id, verdict] for verdict in verdicts),
        )
        for file_id, (status, rows) in parsed.items()
    ]
    assert_rows_equal(cleaning.audit_export_files(spark, data.path), expected_audit)


def test_builds_processed_table_from_exports(spark, data):
    applications = {
        (export["data_split"], int(raw_id), int(year), raw_id, raw_year, essay)
        for export in data.rows("export_files")
        for verdict, raw_id, raw_year, essay, year in plain_text.reference_parse_export(
            export
        )[1]
        if verdict == "good"
    }
    application_counts = Counter(application[:3] for application in applications)
    excluded = {key[:2] for key, count in application_counts.items() if count > 1}
    expected = [
        (
            *key,
            (
                None
                if plain_text.is_placeholder(essay)
                else plain_text.reference_repair_text(essay)
            ),
        )
        for *key, _, _, essay in applications
        if tuple(key[:2]) not in excluded
    ]
    assert_rows_equal(cleaning.process_export_files(spark, data.path), expected)


def test_rerun_on_csv_directory_replaces_output(spark, tmp_path, output):
    (tmp_path / "training").mkdir()
    header = "Who,When,Why\n"
    column_names = ["Who", "When", "Why"]
    (tmp_path / "training" / "a.csv").write_text(
        header + '1,2021,"first,\nessay"\n2,2021,other\n'
    )
    first_run_df = cleaning.process_export_files(
        spark, str(tmp_path), output, ["csv"], column_names
    )
    assert_rows_equal(
        first_run_df,
        [("training", 1, 2021, "first,\nessay"), ("training", 2, 2021, "other")],
    )
    (tmp_path / "training" / "b.csv").write_text(header + "1,2021,second essay\n")
    cleaning.process_export_files(spark, str(tmp_path), output, titles=column_names)
    assert_rows_equal(
        load_processed(Store(spark, output)), [("training", 2, 2021, "other")]
    )


def test_merge_resumes_and_is_idempotent(spark, folder, output):
    next_year = NEW_YEAR.replace(year=2022)
    first_batch = [
        make_response(5, 1, submitted_at=NEW_YEAR),
        make_response(6, 2, submitted_at=NEW_YEAR),
    ]
    second_batch = [
        make_response(4, 1, submitted_at=next_year),
        make_response(7, 2, essay="new", submitted_at=next_year),
    ]
    folder.write("responses", first_batch + second_batch)
    expected = [(2021, 2, 2, 0, 2), (2022, 2, 1, 2, 1)]
    assert_rows_equal(
        cleaning.merge_response_batches(spark, folder.path, output), expected
    )
    for num_uncommitted in (1, 2):
        for _ in range(num_uncommitted):
            mark_incomplete(output, "merged_responses")
        assert_rows_equal(
            cleaning.merge_response_batches(spark, folder.path, output), expected
        )
    committed_versions = versions(output)
    assert_rows_equal(
        cleaning.merge_response_batches(spark, folder.path, output), expected
    )
    assert versions(output) == committed_versions
    merged_df = cleaning.MergedResponses(Store(spark, output)).read()
    assert_rows_equal(merged_df, [(4, "training", 1, 2021, "some essay")])


def test_splitting_large_exports_across_tasks_preserves_records(
    spark, data, tmp_path, monkeypatch
):
    (tmp_path / "training").mkdir()
    expected = []
    for export in data.rows("export_files"):
        file_name = f"[{export['file_id']}] 50% é.csv"
        (tmp_path / "training" / file_name).write_bytes(
            (export["csv_text"] or "").encode()
        )
        _, records = plain_text.reference_parse_export(export)
        expected += [fields for verdict, *fields, _ in records if verdict != "ragged"]
    monkeypatch.setattr(exports, "LARGE_FILE_BYTES", 60)
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": 9_000,
        "spark.sql.files.openCostInBytes": 0,
        "spark.sql.sources.binaryFile.maxLength": 60,
    }
    with session_settings(spark, small_partition_conf):
        assert_rows_equal(
            cleaning.read_export_files(spark, str(tmp_path)).drop("file_id"), expected
        )


def test_stray_quote_is_literal_and_malformed_quoting_is_quarantined(
    spark, folder, output
):
    # These records are deliberately malformed.
    records = [
        '1,2021,I am 6" taller now',
        '2,2021,"Be bold" is my motto',
        '3,2021,"a ""b"", c"',
    ]
    text = "\n".join(
        ["Applicant ID,App Year,Motive", *records, '4,2021,"never\nclosed']
    )
    folder.write("export_files", [dict(file_id=1, csv_text=text)])
    parsed_df = cleaning.read_export_files(spark, folder.path, output)
    assert_rows_equal(
        parsed_df.select("motive"), [('I am 6" taller now',), ('a "b", c',)]
    )
    quarantine_df = Store(spark, output).load("quarantine").select("record")
    assert_rows_equal(quarantine_df, [(records[1],), ('4,2021,"never\nclosed',)])


def test_whole_file_and_split_reads_give_same_audit_and_quarantine(
    spark, tmp_path, monkeypatch
):
    # These files are randomly generated and deliberately malformed.
    rng = random.Random(3)
    header = '﻿\r\nApplicant ID,App Year,"Motive"\r\n'
    fragments = ["\n12,2021,", "\r\n7,2021,", '"', '""', ",", "\n", "\r", "essay é"]
    texts = [header + "".join(rng.choices(fragments, k=300)) for _ in range(12)]
    texts += [
        header,
        "\n\r\n\n",
        "Applicant ID,Essay\n" + "1,a\n" * 200,
        "\n" * 900 + texts[0][1:],
    ]
    texts += [header + '1,2021,"' + "a long essay\n" * 200 + '"']
    (tmp_path / "training").mkdir()
    for index, text in enumerate(texts):
        (tmp_path / "training" / f"[{index}] 5%+ é.csv").write_bytes(text.encode())

    def collect_results():
        records_df = exports.parse_exports(exports.load_exports(spark, str(tmp_path)))
        audit_df = cleaning.audit_export_files(spark, str(tmp_path))
        return map(
            as_tuples,
            (
                audit_df,
                exports.get_rejected_records(records_df),
                records_df.dropna(subset="record"),
            ),
        )

    whole_file_results = list(collect_results())
    monkeypatch.setattr(exports, "LARGE_FILE_BYTES", 0)
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": 700,
        "spark.sql.files.openCostInBytes": 0,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 20,
    }
    with session_settings(spark, small_partition_conf):
        for actual, expected in zip(collect_results(), whole_file_results):
            assert_rows_equal(actual, expected)
    assert len(whole_file_results[0]) == len(texts)
