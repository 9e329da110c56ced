"""Read CSV exports of applications, whose essays contain commas, quotes and line breaks.

Column order varies between exports, but Spark's CSV reader maps columns by position. Each file is
therefore loaded as one row and parsed into records and fields according to its own header. Files
too large for one row are first split into blocks of records, which gives an identical result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    explode_outer,
    expr,
    get,
    lit,
    min_by,
    regexp_extract,
    size,
    split_part,
    substr,
    substring_index,
    try_to_timestamp,
    when,
    xxhash64,
)

from themeloom.functions import csv_syntax
from themeloom.functions.parsing import parse_id, parse_year
from themeloom.functions.text import BYTE_ORDER_MARK
from themeloom.operators.side_table import SideTable
from themeloom.sources import files
from themeloom.sources.large_csv import read_record_blocks
from themeloom.sources.tables import (
    UNLIMITED_FILE_AGE,
    INFERENCE,
    TRAINING,
    load_table,
    get_table_path,
)

# Export schema: the required string columns and their names after parsing.
EXPECTED_HEADERS = ("Applicant ID", "App Year", "Motive")
RAW_FIELDS = ("raw_applicant_id", "raw_app_year", "motive")
RECORD_STATUSES = ("ragged", "bad_id", "bad_year", "unanswered", "good")
QUARANTINE_SCHEMA = (
    "file_id bigint, file_name string, data_split string, reason string, record string"
)
FILE_ERRORS = ("empty", "bad_header")
LARGE_FILE_BYTES = 16 * 1024 * 1024

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_DELIVERY_TIMESTAMP_PATTERN = r"\A([0-9]{8}T[0-9]{6}\.[0-9]{6}Z)_"


def _read_headers(exports: DataFrame, titles: Sequence[str]) -> DataFrame:
    """Split ``csv_text`` into ``lines`` and add the header layout and file status."""
    text = coalesce("csv_text", lit(""))
    text = when(text.endswith("\n"), text).otherwise(concat(text, lit("\n")))
    body = when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
    status = (
        when(col("csv_text").rlike(csv_syntax.BLANK), "empty")
        .when(array_contains("places", 0), "bad_header")
        .otherwise("ok")
    )
    header = csv_syntax.extract_header("csv_text")
    with_header_df = exports.withColumn("csv_text", body).withColumn("header", header)
    return (
        csv_syntax.with_header_layout(with_header_df, titles)
        .withColumns(
            {
                "status": status,
                "lines": csv_syntax.extract_records("csv_text", "record_start"),
            }
        )
        .drop("csv_text", "header", "record_start")
    )


def parse_exports(
    exports: DataFrame, titles: Sequence[str] = EXPECTED_HEADERS
) -> DataFrame:
    """Parse each file's ``csv_text`` into one row per record, or one row if it has no records.

    Preserves the file's other columns and adds its ``status`` ('ok' or one of ``FILE_ERRORS``),
    the raw ``record``, the fields named by ``titles`` as ``RAW_FIELDS``, the typed
    ``applicant_id`` and ``app_year``, and ``verdict``, the first of ``RECORD_STATUSES`` to match.
    A record with malformed quoting is 'ragged'; see ``csv_syntax`` for how parsing resumes.
    Rows marked ``continued`` are later blocks of a file and do not repeat file-level errors.
    """
    after_header = when(col("status") == "ok", F.slice("lines", 2, size("lines")))
    records = _read_headers(exports, titles).withColumn(
        "record", explode_outer(after_header)
    )
    if "continued" in exports.columns:
        records = records.filter("record IS NOT NULL OR NOT continued")
    # Exploding a one-element array blocks predicate pushdown, which would re-evaluate the split.
    fields_df = records.withColumn(
        "fields", explode(array(csv_syntax.extract_fields("record")))
    )
    raw_columns = [
        csv_syntax.unquote(get("fields", get("places", index) - 1)).alias(name)
        for index, name in enumerate(RAW_FIELDS)
    ]
    is_fully_parsed = "aggregate(fields, -1, (n, f) -> n + octet_length(f) + 1) = octet_length(record)"
    is_ragged = expr(f"size(fields) != width OR NOT {is_fully_parsed} AS ragged")
    passthrough_columns = exports.drop("csv_text", "continued").columns
    return _validate_records(
        fields_df.select(
            *passthrough_columns, "status", "record", is_ragged, *raw_columns
        )
    )


def _validate_records(records: DataFrame) -> DataFrame:
    typed_df = records.withColumns(
        {
            "applicant_id": parse_id("raw_applicant_id"),
            "app_year": parse_year("raw_app_year"),
        }
    )
    record_status = (
        when(col("record").isNull(), None)
        .when(col("ragged"), "ragged")
        .when(col("applicant_id").isNull(), "bad_id")
        .when(col("app_year").isNull(), "bad_year")
        .when(col("motive").isNull(), "unanswered")
        .otherwise("good")
    )
    return typed_df.withColumn("verdict", record_status).drop("ragged")


def get_rejected_records(
    records: DataFrame, statuses: tuple[str, ...] = RECORD_STATUSES[:3]
) -> DataFrame:
    """Return invalid files and records with the given statuses, each with its quarantine reason."""
    reason = coalesce("verdict", "status")
    rejected_df = records.filter(reason.isin(*FILE_ERRORS, *statuses))
    return rejected_df.select(
        "file_id", "file_name", "data_split", reason.alias("reason"), "record"
    )


def _to_exports(raw_files: DataFrame) -> DataFrame:
    file_name = substring_index("path", "/", -1)
    timestamp_prefix = regexp_extract(file_name, _DELIVERY_TIMESTAMP_PATTERN, 1)
    parsed_timestamp = try_to_timestamp(
        timestamp_prefix, lit("yyyyMMdd'T'HHmmss.SSSSSSX")
    )
    return raw_files.select(
        xxhash64("path").alias("file_id"),
        file_name.alias("file_name"),
        split_part("path", lit("/"), lit(-2)).alias("data_split"),
        coalesce(parsed_timestamp, "modificationTime").alias("delivered_at"),
        col("content").cast("string").alias("csv_text"),
        "continued",
    )


def _split_large_files(
    files_df: DataFrame, paths: list[str], titles: Sequence[str]
) -> DataFrame:
    """Split files into independently parseable blocks, copying the header to all but the first."""
    blocks = read_record_blocks(files_df.sparkSession, paths, titles)
    blocks = blocks.filter(~col("text").rlike(csv_syntax.BLANK))
    headers = blocks.groupBy("path").agg(
        F.min("place").alias("header_place"),
        min_by(csv_syntax.extract_header("text"), "place").alias("header"),
    )
    file_metadata = SideTable.of(files_df.join(headers, "path", "left"))
    is_continuation = col("place") > col("header_place")
    content = concat_ws("\r\n", when(is_continuation, col("header")), "text")
    parseable_blocks = blocks.join(file_metadata.joinable, "path").filter(
        ~is_continuation | (col("header") != "")
    )
    empty_files = file_metadata.frame.filter("header IS NULL").selectExpr(
        *files_df.columns, "''", "false"
    )
    parts = parseable_blocks.select(*files_df.columns, content, is_continuation).union(
        empty_files
    )
    return parts.toDF(*files_df.columns, "content", "continued")


def read_files(
    files_df: DataFrame, titles: Sequence[str] = EXPECTED_HEADERS
) -> DataFrame:
    """Convert rows from Spark's ``binaryFile`` source to exports; large files are read by path."""
    is_large = col("length") > LARGE_FILE_BYTES
    exports = _to_exports(
        files_df.filter(~is_large).withColumn("continued", lit(False))
    )
    large_files = files_df.filter(is_large).select("path", "modificationTime")
    # Safe to collect: these paths are a subset of the file listing the session already holds.
    if paths := large_files.toArrow()["path"].to_pylist():
        return exports.union(
            _to_exports(_split_large_files(large_files, paths, titles))
        )
    return exports


def _list_files(spark: SparkSession, paths: Sequence[str], **options: str) -> DataFrame:
    return spark.read.load(
        [*map(files.literal, paths)], "binaryFile", _FILE_SCHEMA, **options
    )


def load_deliveries(
    spark: SparkSession,
    folder: str,
    csv_files: Sequence[str] = (),
    titles: Sequence[str] = EXPECTED_HEADERS,
) -> DataFrame:
    """Load new exports from ``csv_files`` at any location, or the folder's inference split."""
    if not csv_files:
        return load_exports(spark, folder, titles).filter(
            col("data_split") == INFERENCE
        )
    paths = (
        [csv_files] if isinstance(csv_files, str) else list(dict.fromkeys(csv_files))
    )
    if missing := [path for path in paths if not path or not files.exists(spark, path)]:
        raise FileNotFoundError(f"export files are missing: {missing}")
    return read_files(_list_files(spark, paths), titles).withColumn(
        "data_split", lit(INFERENCE)
    )


def _require_export_folder(spark: SparkSession, folder: str) -> None:
    if not folder or not files.exists(spark, folder):
        raise FileNotFoundError(f"export folder is missing: {folder}")


def load_exports(
    spark: SparkSession, folder: str, titles: Sequence[str] = EXPECTED_HEADERS
) -> DataFrame:
    """Load exports from a folder's ``export_files`` table, falling back to its CSV files.

    Files are read from the ``training`` and ``inference`` subfolders. Delivery time is the file's
    modification time, unless its name has a UTC timestamp prefix like ``20240131T093000.000000Z_``.
    """
    _require_export_folder(spark, folder)
    if files.exists(spark, get_table_path(folder, "export_files")):
        return load_table(spark, folder, "export_files", spread=True)
    splits = sorted({TRAINING, INFERENCE} & set(files.list_names(spark, folder)))
    if not splits:
        raise FileNotFoundError(
            f"{folder} has no {TRAINING} or {INFERENCE} folder of exports"
        )
    paths = [f"{folder}/{split}" for split in splits]
    return read_files(_list_files(spark, paths, pathGlobFilter="*.csv"), titles)


def stream_exports(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream incoming files for ``read_files``, using the folder layout of ``load_exports``."""
    _require_export_folder(spark, folder)
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    reader = reader.options(pathGlobFilter="*.csv", maxFileAge=UNLIMITED_FILE_AGE)
    stream_df = reader.load(f"{folder}/{{{TRAINING},{INFERENCE}}}")
    is_large = col("length") > LARGE_FILE_BYTES
    large_files = stream_df.filter(is_large).drop("content")
    return stream_df.filter(~is_large).unionByName(
        large_files, allowMissingColumns=True
    )
