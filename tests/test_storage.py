"""Versioned output, batch tables, the shared directory and the CLI."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import assert_rows_equal, mark_incomplete, versions
from themeloom import cli, runtime
from themeloom.plans import answers_sql
from themeloom.sources.changelog import BatchTable
from themeloom.sources.store import Store


def test_load_returns_latest_complete_version(spark, output):
    store = Store(spark, output)
    with pytest.raises(FileNotFoundError):
        store.load("numbers")
    first = store.save("numbers", spark.range(1))
    second = store.save("numbers", spark.range(2))
    assert (first.read().count(), second.rows, store.load("numbers").count()) == (
        1,
        2,
        2,
    )
    mark_incomplete(output, "numbers")
    assert store.load("numbers").count() == 1
    assert (
        store.save("numbers", spark.range(0)).name > second.name
        and Path(second.path).exists()
    )


def test_stages_are_reused_only_for_the_same_inputs_and_settings(
    spark, tmp_path, output
):
    source = tmp_path / "input.txt"
    source.write_text("one")

    def run_stage(**settings):
        return (
            Store(spark, output)
            .restartable([str(source)], **settings)
            .stage("a", lambda: spark.range(1))
        )

    assert run_stage(size=1) == run_stage(size=1) != run_stage(size=2)
    source.write_text("one more")
    run_stage(size=2)
    assert len(versions(output)) == 3


def test_batch_writes_are_idempotent(spark, output):
    table = BatchTable(Store(spark, output), "table", "value string")
    assert table.read().isEmpty() and table.last().isEmpty()
    for batch_id, values in enumerate(["ab", "", "c"]):
        batch_df = runtime.create_small_df(spark, values, "value string")
        assert table.write(batch_id, batch_df) == table.write(batch_id, batch_df)
    mark_incomplete(output, "table")
    assert_rows_equal(table.read(), "ab")
    table.write(2, batch_df)
    assert_rows_equal(table.read(), "abc")
    assert_rows_equal(table.read(before=2), "ab")
    assert_rows_equal(table.last(), "c")
    with pytest.raises(ValueError, match="comes after"):
        table.write(-1, batch_df)


def test_cluster_requires_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf=SimpleNamespace(get=lambda name, default: default)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(session)


def test_default_output_is_under_shared_dir(spark):
    assert Store.open(spark, None).root.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_session_settings_are_restored(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.openCostInBytes": "1",
    }
    with runtime.session_settings(spark, overrides):
        assert {name: spark.conf.get(name) for name in overrides} == overrides
    assert spark.conf.getAll == original_conf


def test_cli_options_match_job_parameters():
    argv = "choose_topic_count data --output out --topic-counts 5 8".split()
    args = cli.build_parser().parse_args(argv)
    assert (args.data_dir, args.output, args.topic_counts) == ("data", "out", [5, 8])
    args = cli.build_parser().parse_args(
        ["normalize_terms", "data", "--no-ignore-case"]
    )
    assert (args.ignore_case, args.whole_words) == (False, True)


def test_cli_requires_output_dir_for_jobs_that_save(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["train_lda_variational", "data"])
    assert "required: --output" in capsys.readouterr().err


def test_cli_runs_job(spark, data, monkeypatch, output):
    monkeypatch.setattr(
        cli, "session_builder", lambda name: SimpleNamespace(getOrCreate=lambda: spark)
    )
    cli.main(["answer_column_coverage", data.path, "--result", output, "--quiet"])
    assert_rows_equal(spark.read.parquet(output), data.sql(answers_sql.COLUMN_COVERAGE))
