"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the data directory. All
stages except the last preserve the input columns, including extra columns of any name. Texts are
never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from themeloom.llm.jobs import read_table, tokenizer_path, trained_quality_model
from themeloom.llm.mixing import drop_surplus
from themeloom.llm.quality_classifier import drop_low_quality
from themeloom.llm.secret_examples import create_example_findings_df
from themeloom.llm.secret_scan import fit_forest, redact_secrets
from themeloom.llm.sequences import build_training_sequences
from themeloom.llm.simhash import drop_near_duplicates
from themeloom.llm.texts import limit_arrow_batch_size
from themeloom.runtime import make_scratch_path, materialize_as_parquet
from themeloom.sources.tables import get_table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored below 0.3 by the quality classifier trained on ``sf_dir``'s labels.

    A score of exactly 0.3 is kept. Null text is scored as an empty string, and duplicate rows are
    kept or dropped together. The result is materialized so that scoring runs while the Arrow batch
    size limit is in effect.
    """
    with limit_arrow_batch_size(spark):
        return materialize_as_parquet(
            drop_low_quality(docs, trained_quality_model(spark, sf_dir))
        )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose SimHash fingerprints are within a Hamming distance of 3.

    Each group keeps the document with the smallest id, with ties broken by a hash of the text.
    Identical rows also count as duplicates, and all null and empty texts form a single group.
    """
    with limit_arrow_batch_size(spark):
        return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets from each document and update its ``n_chars``.

    No rows are dropped. Rows without secrets, including null and empty texts, are unchanged. The
    forest has an odd number of trees, so its vote never ties.
    """
    return redact_secrets(docs, fit_forest(create_example_findings_df(spark)))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample sources to as even a mix as possible while keeping 80% of the text.

    A null source is treated as its own source, null or empty text counts as one character, and
    duplicate rows are kept or dropped together. Ties between scheduling deadlines are broken by
    source name. The output matches the target weights and is interleaved by the final stage.
    """
    return drop_surplus(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2048 token ids, in training order.

    In any prefix of the output, each source is less than one sequence away from its target share.
    Null or empty text is encoded as just the end token, duplicate rows are each packed, and length
    ties are broken by a hash.
    """
    with limit_arrow_batch_size(spark):
        return build_training_sequences(docs, tokenizer_path())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the session's shared scratch path."""
    scratch_dir = make_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents", spread=True)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(get_table_path(scratch_dir, name))
        docs = read_table(spark, scratch_dir, name)
    return docs
