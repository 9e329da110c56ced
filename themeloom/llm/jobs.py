"""Jobs that run the corpus operators with production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding) and ``benchmark``
(item_id, text), each stored as ``<table>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, lower, lpad, size

from themeloom.llm.collocations import mine_collocations
from themeloom.llm.embedding_dedup import find_embedding_groups
from themeloom.llm.exact_dedup import (
    NUM_BUCKETS,
    DigestIndex,
    find_exact_duplicate_groups,
)
from themeloom.llm.html_extraction import extract_main_text, fit_block_labeller
from themeloom.llm.lexical_search import DEFAULT_TOP_K, search_documents
from themeloom.llm.line_rules import apply_line_rules
from themeloom.llm.mixing import MixtureConfig, Weights, schedule_sources
from themeloom.llm.packing import chunk_documents, pack_chunks
from themeloom.llm.quality_classifier import (
    QualityModel,
    classify_quality,
    fit_quality_model,
)
from themeloom.llm.secret_examples import create_example_findings_df
from themeloom.llm.secret_scan import fit_forest, scan_secrets
from themeloom.llm.sharding import assign_shards, write_shards
from themeloom.llm.simhash import find_near_duplicate_groups
from themeloom.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table
from themeloom.runtime import make_scratch_path
from themeloom.sources import files
from themeloom.sources.tables import repartition_small_input, get_table_path

SHARDS = 64
TEXT_BYTES_PER_BUCKET = 4 * 1024**3
TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)


def read_table(
    spark: SparkSession, folder: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table with its stored schema, applying ``repartition_small_input`` if ``spread``."""
    path = get_table_path(folder, name)
    df = spark.read.parquet(path)
    return repartition_small_input(df, path) if spread else df


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def trained_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier, holding out 20% of the labels for evaluation."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), train_labels_df)


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path; the directory defaults to the ``TOKENIZER_DIR`` env var."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR, to find {TOKENIZER_FILE}"
        )
    return os.path.join(folder, TOKENIZER_FILE)


def mix_sources(
    spark: SparkSession, data_dir: str, weights: Weights | None = None
) -> DataFrame:
    """Interleave all documents into one stream according to each source's target weight."""
    return schedule_sources(
        read_table(spark, data_dir, "documents"), MixtureConfig(weights)
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page's URL as allowed or blocked using the longest matching rule."""
    urls_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(urls_df, create_rule_table(spark, URL_RULES)).drop("url")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    labeller = fit_block_labeller(read_table(spark, data_dir, "pages"))
    extracted_df = extract_main_text(
        read_table(spark, data_dir, "pages", spread=True), labeller
    )
    return extracted_df.select("page_id", "url", "text", "n_chars")


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens.

    Returns each chunk's position and a checksum of its token ids.
    """
    documents_df = read_table(spark, data_dir, "documents", spread=True)
    chunks_df = chunk_documents(documents_df, tokenizer_path(tokenizer_dir))
    return pack_chunks(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings with cosine similarity >= 0.9 and keep the first per connected component."""
    return find_embedding_groups(read_table(spark, data_dir, "embeddings"))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and redact secrets in every document."""
    documents_df = read_table(spark, data_dir, "documents", spread=True)
    scanned_df = scan_secrets(
        documents_df, fit_forest(create_example_findings_df(spark))
    )
    return scanned_df.select(
        "doc_id", size("scan.secrets").alias("n_secrets"), "scan.*"
    )


def clean_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that fail the quality rules and flag whether to keep each cleaned document."""
    documents_df = read_table(spark, data_dir, "documents", spread=True).select(
        "doc_id", "text"
    )
    cleaned_df = apply_line_rules(documents_df).drop("text")
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    leading_cols = ["doc_id", *base_cols, "kept"]
    return cleaned_df.select(*leading_cols, *cleaned_df.drop(*leading_cols).columns)


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents", spread=True)
    )
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def shard_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign documents to 64 shards and write them to ``output`` or a new scratch directory."""
    sharded_df = assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    return write_shards(sharded_df, output or make_scratch_path(spark, "shards"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality; ``held_out`` marks labels excluded from training."""
    documents_df = read_table(spark, data_dir, "documents", spread=True)
    scored_df = classify_quality(documents_df, trained_quality_model(spark, data_dir))
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def flag_exact_duplicates(
    spark: SparkSession,
    data_dir: str,
    index: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Flag whether each document is the first occurrence of its whitespace-normalised text.

    ``index`` is the directory of the digest index, which persists digests across runs; by default
    a new one is created. ``buckets`` sets the bucket count of a new index and defaults to a value
    based on the input size.
    """
    input_bytes = files.get_size_in_bytes(spark, get_table_path(data_dir, "documents"))
    buckets = buckets or max(NUM_BUCKETS, input_bytes // TEXT_BYTES_PER_BUCKET)
    digest_index = DigestIndex.open(
        spark, index or make_scratch_path(spark, "digests"), buckets
    )
    groups_df = find_exact_duplicate_groups(
        read_table(spark, data_dir, "documents", spread=True), digest_index
    )
    return groups_df.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def search_benchmark(
    spark: SparkSession, data_dir: str, results: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top matching documents for each benchmark item to check for contamination."""
    documents_df = read_table(spark, data_dir, "documents", spread=True)
    return search_documents(
        documents_df, read_table(spark, data_dir, "benchmark"), results
    )


def list_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2000 highest-scoring bigram and trigram collocations per language."""
    return mine_collocations(read_table(spark, data_dir, "documents", spread=True))
