"""Jobs that profile, repair and export the answer columns of the raw responses."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
)

from themeloom.functions.text import is_placeholder, repair_text, word_count
from themeloom.operators import lengths
from themeloom.operators.cleaning import get_distinct_answers
from themeloom.runtime import run_in_parallel
from themeloom.sources.lines import read_lines, save_lines
from themeloom.sources.store import Store
from themeloom.sources.tables import (
    MAIN_ANSWER_COLUMN,
    TRAINING,
    load_all_answers,
    load_table,
)

BASIS_POINTS = (25, 500, 2500, 5000, 7500, 9500, 9975)

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def answer_length_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and distinct words in every answer of each response."""
    features_df = lengths.with_length_features(
        load_all_answers(spark, data_dir, spread=True)
    )
    return features_df.select(
        "response_id", *lengths.length_columns(features_df)
    ).distinct()


def answer_column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the answer columns by fill rate to show which are worth analyzing."""
    return lengths.column_coverage(load_all_answers(spark, data_dir))


def null_shortest_answers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = lengths.MIN_LENGTH_QUANTILE,
) -> DataFrame:
    """Null out the shortest training answers in each column, which are too short to train on.

    A ``threshold`` below 1 is a length quantile; a value of 1 or more is a minimum word count.
    """
    training_df = load_all_answers(spark, data_dir).filter(
        col("data_split") == TRAINING
    )
    answer_cols = lengths.answer_columns(training_df)

    def compute_column_cutoff(col_name: str) -> lengths.LengthCutoff:
        valid_df = training_df.filter(~is_placeholder(col_name))
        word_counts_df = valid_df.select(
            "response_id", word_count(col_name).alias("words")
        ).distinct()
        return lengths.compute_length_cutoff(word_counts_df, col("words"), threshold)

    cutoffs = run_in_parallel(
        spark, *(partial(compute_column_cutoff, col_name) for col_name in answer_cols)
    )
    rows = [(col_name, *cutoff) for col_name, cutoff in zip(answer_cols, cutoffs)]
    Store.open(spark, output).report_rows(
        "length_cut", ["answer_column", *cutoffs[0]._fields], rows
    )
    min_words_by_col = map_from_arrays(
        lit(answer_cols), lit([cutoff.min_words for cutoff in cutoffs])
    )
    answer_lengths_df = lengths.get_non_placeholder_answers(training_df).withColumns(
        {
            "words": word_count("answer"),
            "min_words": min_words_by_col[col("answer_column")],
        }
    )
    return answer_lengths_df.selectExpr(
        "response_id",
        "answer_column",
        "words",
        "min_words",
        "if(words < min_words, null, answer) AS answer",
    )


def approx_length_quantiles(
    spark: SparkSession, data_dir: str, basis_points: Sequence[int] = BASIS_POINTS
) -> DataFrame:
    """Estimate essay length quantiles per split from a sketch, excluding placeholders."""
    valid_df = load_table(spark, data_dir, "responses", spread=True).filter(
        ~is_placeholder(MAIN_ANSWER_COLUMN)
    )
    num_words = word_count(MAIN_ANSWER_COLUMN).alias("words")
    word_counts_df = valid_df.select("response_id", "data_split", num_words).distinct()
    probabilities = [points / 10_000 for points in basis_points]
    split_stats_df = word_counts_df.groupBy("data_split").agg(
        count("*").alias("answers"),
        percentile_approx("words", probabilities, _QUANTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    quantiles = explode(map_from_arrays(lit(list(basis_points)), "estimates"))
    exploded_df = split_stats_df.select(
        "data_split", "answers", quantiles.alias("basis_points", "words")
    )
    return exploded_df.select("data_split", "basis_points", "answers", "words")


def repair_answer_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair typographic and control characters introduced into essays by copy-pasting."""
    essays_df = get_distinct_answers(
        load_table(spark, data_dir, "responses"), MAIN_ANSWER_COLUMN
    )
    repaired_df = essays_df.withColumn("repaired", repair_text("text"))
    return repaired_df.selectExpr(
        "response_id", "repaired", "repaired <> text AS changed"
    )


def export_document_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    unescape: bool = False,
) -> DataFrame:
    """Write each response's answers as one line of text, and read the lines back as tokens."""
    responses_df = load_all_answers(spark, data_dir)
    answer_cols = lengths.answer_columns(responses_df)
    answered_df = responses_df.dropna(how="all", subset=answer_cols)
    documents_df = answered_df.select(
        "response_id", concat_ws(" ", *answer_cols).alias("text")
    ).distinct()
    store = Store.open(spark, output)
    write_result = save_lines(store, "document_lines", documents_df, "text")
    store.report_figures("document_lines", documents=write_result.rows)
    return read_lines(spark, write_result.path, unescape)
