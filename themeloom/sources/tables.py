"""Readers for input tables, stored as ``<table>.parquet`` files or directories in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from themeloom.operators.cleaning import to_submissions
from themeloom.runtime import require_arguments
from themeloom.sources import files

TRAINING = "training"
INFERENCE = "inference"
MAIN_ANSWER_COLUMN = "resp_motive"

SCHEMAS = {
    "responses": (
        "response_id bigint, applicant_id bigint, app_year string, data_split string, "
        "resp_motive string, resp_obstacle string, resp_remarks string, signed_on string, "
        "submitted_at timestamp"
    ),
    "export_files": (
        "file_id bigint, file_name string, data_split string, delivered_at timestamp, "
        "csv_text string"
    ),
    "entity_spans": (
        "response_id bigint, spans array<struct<start_char: int, end_char: int, kind: string>>"
    ),
    "sentence_docs": "essay_id bigint, app_year int, sentence_lines array<string>",
    "phrased_docs": (
        "doc_id bigint, applicant_id bigint, app_year int, data_split string, "
        "phrased_text string, reader_theme int, phrased_at timestamp"
    ),
    "doc_vectors": "doc_id bigint, embedding array<float>",
    "word_vectors": "token string, encoder string, vec array<float>",
    "term_rules": "rule_no bigint, find_text string, put_text string",
    "word_lists": "list_name string, entry string, lemma string",
    "saved_phrases": (
        "first_word string, middle string, last_word string, pass_no int, score double"
    ),
    "saved_models": (
        "model_key string, num_topics int, saved_at timestamp, alpha array<double>, "
        "docs_seen bigint, updates_done int"
    ),
    "saved_terms": (
        "model_key string, token_id bigint, token string, doc_freq bigint, eta double, "
        "weights array<double>"
    ),
}

# File streams skip files older than this, even newly copied ones with an old modification time.
UNLIMITED_FILE_AGE = "36500d"
# At or above this size, Spark's file splitting creates enough partitions to use every core.
SPLITTABLE_BYTES_PER_CORE = 4 * 1024 * 1024

_MIN_TASK_BYTES = 128 * 1024


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    require_arguments(data_dir=data_dir or None)
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def _require_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = get_table_path(data_dir, name)
    if not files.exists(spark, path):
        raise FileNotFoundError(f"table {name} is missing: {path}")
    return path


def repartition_small_input(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` across cores if the input at ``path`` is too small for Spark to split.

    Intended for expensive per-row processing. Large inputs are returned without a shuffle.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = files.get_size_in_bytes(spark, path)
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    if num_partitions < 2 or size_bytes >= num_cores * SPLITTABLE_BYTES_PER_CORE:
        return df
    return df.repartition(num_partitions)


def load_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema. ``spread`` applies ``repartition_small_input``."""
    path = _require_table_path(spark, data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return repartition_small_input(df, path) if spread else df


def load_all_answers(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read the responses table with an inferred schema, including undeclared answer columns."""
    path = _require_table_path(spark, data_dir, "responses")
    df = spark.read.parquet(path)
    return repartition_small_input(df, path) if spread else df


def load_submissions(
    spark: SparkSession,
    data_dir: str,
    split: str | None = None,
    column: str = MAIN_ANSWER_COLUMN,
) -> DataFrame:
    """Read one answer column as submissions for cleaning, optionally filtered by split."""
    if column == MAIN_ANSWER_COLUMN:
        responses = load_table(spark, data_dir, "responses")
    else:
        responses = load_all_answers(spark, data_dir).withColumn(
            MAIN_ANSWER_COLUMN, col(column)
        )
    submissions = to_submissions(responses)
    return (
        submissions if split is None else submissions.filter(col("data_split") == split)
    )


def load_documents(
    spark: SparkSession,
    data_dir: str,
    split: str | None = None,
    name: str = "phrased_docs",
) -> DataFrame:
    """Read phrased documents, repartitioning small inputs and optionally filtering by split."""
    path = _require_table_path(spark, data_dir, name)
    documents = repartition_small_input(
        spark.read.schema(SCHEMAS["phrased_docs"]).parquet(path), path
    )
    return documents if split is None else documents.filter(col("data_split") == split)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    spread: bool = False,
) -> DataFrame:
    """Read a table as a file stream that processes each file once."""
    path = _require_table_path(spark, data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream accepts a single-file table only when its path is a glob pattern.
    df = reader.parquet(get_table_path(data_dir, "{" + name + "}"))
    return repartition_small_input(df, path) if spread else df
