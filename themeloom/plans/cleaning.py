"""Jobs that clean raw responses and CSV exports into the processed table, with audit reports."""

from collections.abc import Iterable, Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    lit,
    struct,
    to_json,
    unix_micros,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from themeloom.functions.parsing import utc_date
from themeloom.functions.text import fingerprint
from themeloom.operators import cleaning, merging
from themeloom.operators.columns import ColumnSpec, apply_specification
from themeloom.operators.lengths import answer_columns
from themeloom.operators.sharing import collect_bounded
from themeloom.runtime import materialize, run_in_parallel, create_small_df
from themeloom.sources import exports
from themeloom.sources.changelog import BatchTable
from themeloom.sources.inbox import DeliveryLog
from themeloom.sources.processed import (
    FORMATS,
    check_formats,
    load_processed,
    save_processed,
)
from themeloom.sources.store import Store
from themeloom.sources.tables import load_all_answers, load_submissions

_FILE_SCHEMA = (
    StructType()
    .add("data_split", "string")
    .add("file_id", "long")
    .add("file_name", "string")
)
_FILE_COLUMNS = ColumnSpec("file_id", "id", "bigint"), ColumnSpec(
    "file_name", "category", "string"
)
_CHANGE_SCHEMA = "batch_year int, rows_read bigint, inserted bigint, deleted bigint, table_rows bigint"


def _save_ledger(
    store: Store, submissions: DataFrame, quarantined: DataFrame
) -> DataFrame:
    ledger, _ = run_in_parallel(
        store.spark,
        lambda: store.save("ledger", cleaning.build_application_ledger(submissions)),
        lambda: store.save("quarantine", quarantined),
    )
    return ledger.read()


def _publish(
    store: Store, df: DataFrame, ledger: DataFrame, formats: Sequence[str]
) -> None:
    run_in_parallel(
        store.spark,
        lambda: save_processed(store, df, cleaning.PROCESSED_COLUMNS, formats),
        lambda: store.report("removals", cleaning.count_outcomes(ledger)),
    )


def process_submissions(
    store: Store, submissions: DataFrame, formats: Sequence[str] = ("parquet",)
) -> None:
    """Clean submissions and save the processed table, quarantined rows and removal report."""
    check_formats(formats)
    ledger = _save_ledger(
        store, submissions, cleaning.get_invalid_key_submissions(submissions)
    )
    _publish(
        store, cleaning.get_valid_applications(submissions, ledger), ledger, formats
    )


def process_exports(
    store: Store,
    raw_exports: DataFrame,
    titles: Sequence[str] = exports.EXPECTED_HEADERS,
    formats: Sequence[str] = ("parquet",),
    each_alone: bool = False,
) -> DataFrame:
    """Parse exports, clean and save them like ``process_submissions``, and return parsed records.

    With ``each_alone``, duplicates and multiple applications are detected per file, and the
    processed table includes the source file's id and name.
    """
    check_formats(formats)
    records = materialize(exports.parse_exports(raw_exports, titles))
    submissions = records.filter("verdict <> 'ragged'")
    if each_alone:
        # Cleaning rules apply per split, so temporarily treat each file as its own split.
        submissions = submissions.withColumn(
            "data_split", to_json(struct(*_FILE_SCHEMA.names))
        )
    # Exports have no submission ids, so a hash of the fields serves as the deduplication key.
    digest = fingerprint("data_split", *exports.RAW_FIELDS)
    submissions = submissions.withColumns(
        {"response_id": digest, "digest": digest, "essay": col("motive")}
    )
    ledger = _save_ledger(store, submissions, exports.get_rejected_records(records))
    valid_df = cleaning.get_valid_applications(submissions, ledger).drop("response_id")
    if not each_alone:
        _publish(store, valid_df, ledger, formats)
        return records
    file_info = from_json("data_split", _FILE_SCHEMA)
    with_file_info = valid_df.withColumns(
        {name: file_info[name] for name in _FILE_SCHEMA.names}
    )
    save_processed(
        store, with_file_info, (*_FILE_COLUMNS, *cleaning.PROCESSED_COLUMNS), formats
    )
    return records


def read_records(
    store: Store,
    raw_exports: DataFrame,
    titles: Sequence[str] = exports.EXPECTED_HEADERS,
) -> DataFrame:
    """Return the raw fields of well-formed export records and save the rest to ``quarantine``."""
    records = materialize(exports.parse_exports(raw_exports, titles))
    store.save("quarantine", exports.get_rejected_records(records, ("ragged",)))
    return records.filter("verdict <> 'ragged'").select("file_id", *exports.RAW_FIELDS)


def clean_responses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    formats: Sequence[str] = ("parquet",),
) -> DataFrame:
    """Cast keys, deduplicate responses and exclude anyone who applied more than once in a year.

    A placeholder still counts as an application, but its answer is set to null.
    """
    store = Store.open(spark, output)
    process_submissions(store, load_submissions(spark, data_dir), formats)
    return load_processed(store)


def process_export_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    formats: Sequence[str] = ("parquet",),
    titles: Sequence[str] = exports.EXPECTED_HEADERS,
) -> DataFrame:
    """Build the processed training and inference tables from a directory of CSV exports.

    The ``clean_responses`` rules are applied across all files. Files with missing columns and
    unparseable records are quarantined. ``titles`` holds the header names of the applicant id,
    year and essay columns.
    """
    store = Store.open(spark, output)
    process_exports(
        store, exports.load_exports(spark, data_dir, titles), titles, formats
    )
    return load_processed(store)


def read_export_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    titles: Sequence[str] = exports.EXPECTED_HEADERS,
) -> DataFrame:
    """Read the raw id, year and essay of every well-formed export record.

    A record with an unclosed quote is quarantined without affecting subsequent records.
    """
    raw_exports = exports.load_exports(spark, data_dir, titles)
    return read_records(Store.open(spark, output), raw_exports, titles)


def audit_export_files(
    spark: SparkSession, data_dir: str, titles: Sequence[str] = exports.EXPECTED_HEADERS
) -> DataFrame:
    """Validate each export's header before ingestion and count records by first failed check."""
    records = exports.parse_exports(
        exports.load_exports(spark, data_dir, titles), titles
    )
    return records.groupBy("file_id", "status").agg(
        count("verdict").alias("records"),
        *(
            F.expr(f"count_if(verdict = '{name}') AS {name}")
            for name in exports.RECORD_STATUSES
        ),
    )


def reload_processed_responses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    formats: Sequence[str] = FORMATS,
    split: str | None = None,
) -> DataFrame:
    """Cast the answered responses and round-trip them through text and binary formats.

    The CSV copy is read back if one was written, since that format is the one at risk of data loss.
    """
    responses = load_all_answers(spark, data_dir)
    answer_cols = answer_columns(responses)
    column_specs = [
        *cleaning.KEY_COLUMNS,
        ColumnSpec("signed_on", "date", "date"),
        *(ColumnSpec(name, "freetext", "string") for name in answer_cols),
    ]
    typed_df = apply_specification(
        responses.dropna(how="all", subset=answer_cols), column_specs
    )
    store = Store.open(spark, output)
    save_processed(store, typed_df.distinct(), column_specs, formats)
    return load_processed(store, split, "csv" if "csv" in formats else None)


def removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all raw rows by the first cleaning rule they match."""
    ledger = cleaning.build_application_ledger(load_submissions(spark, data_dir))
    return cleaning.count_outcomes(ledger)


def multi_applicant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List applicants excluded for applying more than once in a year, with removal counts."""
    ledger = cleaning.build_application_ledger(load_submissions(spark, data_dir))
    return cleaning.get_excluded_applicants(ledger)


class MergedResponses:
    """A store's processed table, persisted as a changelog (``changes``) of submission batches."""

    def __init__(self, store: Store):
        self.changes = BatchTable(store, "merged_responses", merging.CHANGE_SCHEMA)
        self.ledger = BatchTable(store, "applications", merging.LEDGER_SCHEMA)

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return merging.get_active_rows(self.changes.read())

    def merge(self, batches: Iterable[tuple[int, DataFrame]]) -> None:
        """Insert each numbered batch's applications and delete existing rows it invalidates.

        A batch depends only on the ledger, so it starts while the previous one writes its changes.
        """
        spark = self.ledger.store.spark
        pending_writes = []
        for batch_no, submissions in batches:
            write_ledger = partial(
                self.ledger.write, batch_no, merging.build_ledger(submissions)
            )
            batch_ledger, *_ = run_in_parallel(spark, write_ledger, *pending_writes)
            changes = merging.compute_table_changes(
                self.ledger.read(batch_no), batch_ledger.read(), submissions
            )
            pending_writes = [partial(self.changes.write, batch_no, changes)]
        run_in_parallel(spark, *pending_writes)


def _responses_to_submissions(responses: DataFrame) -> DataFrame:
    metadata_cols = {
        "batch": (coalesce(year(utc_date("submitted_at")), lit(0)), "int"),
        "file": (xxhash64("_metadata.file_path"), "bigint"),
        "written_at": (unix_micros("_metadata.file_modification_time"), "bigint"),
    }
    return cleaning.to_submissions(
        responses.withColumns(
            {name: expr for name, (expr, _) in metadata_cols.items()}
        ),
        *(
            ColumnSpec(name, "numeric", dtype)
            for name, (_, dtype) in metadata_cols.items()
        ),
    )


def _count_rows_read(store: Store, delivery_log: DeliveryLog) -> DataFrame:
    """Count raw rows per batch, scanning each delivery once and using each file's latest version."""
    counts = BatchTable(
        store, "rows_read", "file long, written_at long, batch int, count long"
    )
    for index, delivery in enumerate(delivery_log.deliveries()):
        if not counts.written(index):
            counts.write(
                index, delivery.read().groupBy("file", "written_at", "batch").count()
            )
    return (
        counts.read()
        .withColumn("newest", F.max("written_at").over(Window.partitionBy("file")))
        .groupBy("batch")
        .agg(F.expr("sum(if(written_at = newest, count, 0)) AS rows_read"))
    )


def merge_response_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally merge responses into the processed table and count the changes per year.

    Batches are keyed by UTC submission year; rows without a timestamp go to batch 0. Only files
    not yet ingested into the output directory are merged. They may contain late-arriving rows for
    any year; the table and counts still match those of a single full load.
    """
    store = Store.open(spark, output)
    target = MergedResponses(store)
    delivery_log = DeliveryLog(store / "inbox/responses")
    batches = enumerate(
        delivery_log.receive(data_dir, "responses", _responses_to_submissions)
    )
    target.merge(
        [(i, batch.read()) for i, batch in batches if not target.changes.written(i)]
    )
    rows_read = _count_rows_read(store, delivery_log)
    changes = merging.count_changes_by_batch(target.ledger.read())
    stats = sorted(
        collect_bounded(rows_read.join(changes, "batch", "left").fillna(0), "years")
    )
    totals = accumulate(row.inserted - row.deleted for row in stats)
    return create_small_df(
        spark, [(*row, total) for row, total in zip(stats, totals)], _CHANGE_SCHEMA
    )
