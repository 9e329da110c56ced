"""Word counts, coverage and minimum-length cutoffs for answer columns."""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    count_if,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from themeloom.functions.text import is_placeholder, words
from themeloom.operators.sharing import collect_bounded

ANSWER_PREFIX = "resp_"
LENGTH_SUFFIX = "_len"
UNIQUE_SUFFIX = "_unique_words"
MIN_LENGTH_QUANTILE = 0.0025


class LengthCutoff(NamedTuple):
    """A minimum word count and the number of answers it keeps and drops."""

    min_words: int
    kept: int
    cut: int


def length_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns added by ``with_length_features``."""
    return [
        name
        for name in df.columns
        if name.startswith(ANSWER_PREFIX)
        and name.endswith((LENGTH_SUFFIX, UNIQUE_SUFFIX))
    ]


def answer_columns(df: DataFrame) -> list[str]:
    """Return the column names with the answer prefix, excluding derived length columns."""
    length_cols = length_columns(df)
    answer_cols = [
        name
        for name in df.columns
        if name.startswith(ANSWER_PREFIX) and name not in length_cols
    ]
    if not answer_cols:
        raise ValueError(f"no column starts with {ANSWER_PREFIX}")
    return answer_cols


def with_length_features(df: DataFrame) -> DataFrame:
    """Add total and distinct word counts for each answer column, replacing existing counts."""
    answer_cols = answer_columns(df)
    word_cols = {f"_{name}_words": words(name) for name in answer_cols}
    features = {}
    for name, word_col in zip(answer_cols, word_cols):
        features[name + LENGTH_SUFFIX] = size(word_col)
        features[name + UNIQUE_SUFFIX] = size(array_distinct(word_col))
    return (
        df.drop(*length_columns(df))
        .withColumns(word_cols)
        .withColumns(features)
        .drop(*word_cols)
    )


def get_non_placeholder_answers(df: DataFrame) -> DataFrame:
    """Unpivot to one ``answer`` per response and ``answer_column``, excluding placeholders."""
    answer_cols = answer_columns(df)
    return (
        df.select("response_id", *answer_cols)
        .distinct()
        .unpivot("response_id", answer_cols, "answer_column", "answer")
        .filter(~is_placeholder("answer"))
    )


def column_coverage(df: DataFrame) -> DataFrame:
    """Rank the answer columns by the number of responses that populate them."""
    answer_cols = answer_columns(df)
    flags_df = df.select(
        "response_id", *((~is_placeholder(c)).alias(c) for c in answer_cols)
    )
    column_stats = [
        struct(
            (-F.count(name)).alias("order"),
            lit(name).alias("answer_column"),
            count_if(name).alias("usable"),
        )
        for name in answer_cols
    ]
    stats_df = flags_df.distinct().agg(
        sort_array(array(*column_stats)).alias("tallies"),
        F.count("*").alias("responses"),
    )
    return stats_df.select(
        "responses", posexplode("tallies").alias("place", "tally")
    ).selectExpr(
        "tally.answer_column",
        "place + 1 AS column_rank",
        "-tally.order AS answered",
        "tally.usable",
        "responses",
    )


def length_histogram(answers_df: DataFrame, length: Column) -> list[tuple[int, int]]:
    """Collect ``(length, answer count)`` pairs in ascending order of length.

    The result stays small: n distinct lengths require an answer of at least n - 1 words.
    """
    counts_df = answers_df.groupBy(length.alias("length")).count()
    return sorted(
        map(tuple, collect_bounded(counts_df, "length histogram", limit=5_000_000))
    )


def minimum_length(histogram: Sequence[tuple[int, int]], threshold: float) -> int:
    """Return the minimum word count required of an answer.

    A threshold of 1 or more is an absolute word count. A smaller one selects an exact, linearly
    interpolated quantile of the lengths. In both cases the result is rounded up.
    """
    if threshold < 0:
        raise ValueError("the length threshold must not be negative")
    if threshold >= 1:
        return math.ceil(threshold)
    if not histogram:
        return 0

    def get_length_at(index: int) -> int:
        for length, count in histogram:
            index -= count
            if index < 0:
                break
        return length

    position = Fraction(str(threshold)) * (sum(count for _, count in histogram) - 1)
    low = get_length_at(math.floor(position))
    high = get_length_at(math.ceil(position))
    return math.ceil(low + (high - low) * (position % 1))


def compute_length_cutoff(
    answers_df: DataFrame, length: Column, threshold: float
) -> LengthCutoff:
    """Compute the ``minimum_length`` and the number of answers it keeps and drops."""
    histogram = length_histogram(answers_df, length)
    min_words = minimum_length(histogram, threshold)
    num_dropped = sum(count for num_words, count in histogram if num_words < min_words)
    return LengthCutoff(
        min_words, sum(count for _, count in histogram) - num_dropped, num_dropped
    )
