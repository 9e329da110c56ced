"""Collocation mining: find the phrases in each language whose parts rarely occur separately."""

import math
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, desc, expr, lit, pmod, xxhash64

from themeloom.llm.phrase_counts import MAX_SUFFIXES_PER_GROUP, count_phrases
from themeloom.operators.ordering import top_per_group
from themeloom.operators.sharing import join_skewed
from themeloom.runtime import materialize, materialize_as_parquet

_LISTS_PER_TASK = 16


class MiningConfig(NamedTuple):
    """Thresholds for collocation mining.

    A candidate has 2 to ``max_words`` words and occurs at least ``min_count`` times. It is dropped
    if a longer candidate containing it has at least ``absorbed_percent`` percent of its count. The
    top ``per_language`` remaining candidates are returned for each language.
    """

    max_words: int = 3
    min_count: int = 10
    absorbed_percent: int = 50
    per_language: int = 2000


DEFAULT_MINING_CONFIG = MiningConfig()


def _drop_subsumed_candidates(counts: DataFrame, absorbed_percent: int) -> DataFrame:
    """Return the candidates not subsumed by a longer phrase, with their count as ``a``.

    Each candidate emits its count for its two subphrases that are one word shorter. This suffices
    because no phrase containing a candidate is more frequent than its top one-word extension.
    """
    subphrases = "array(slice(words, 1, size(words) - 1), slice(words, 2, size(words)))"
    emitted_phrases = (
        f"array_prepend(if(size(words) > 2, {subphrases}, array()), words)"
    )
    not_subsumed = f"100 * cast(longer AS decimal(19)) < {absorbed_percent:d} * cast(a AS decimal(19))"
    return (
        counts.filter(col("phrase").contains(" "))
        .selectExpr("lang", "frequency", "split(phrase, ' ') AS words")
        .selectExpr(
            "lang", "frequency", f"posexplode({emitted_phrases}) AS (is_inner, told)"
        )
        .groupBy("lang", array_join("told", " ").alias("phrase"))
        .agg(
            expr("max(if(is_inner = 0, frequency, NULL)) AS a"),
            expr("max(if(is_inner > 0, frequency, NULL)) AS longer"),
        )
        .filter(f"longer IS NULL OR {not_subsumed}")
        .drop("longer")
    )


def _split_score_expr(k: int) -> str:
    # Counts can use all 64 bits, so multiply them as decimals to avoid overflow.
    score = (
        f"(1000000 * cast(a AS decimal(19)) * a) div (cast(l{k} AS decimal(19)) * r{k})"
    )
    return f"if(l{k} IS NULL, NULL, struct({score} AS score, {k} AS k, l{k} AS l, r{k} AS r))"


def _score_weakest_split(
    candidates: DataFrame, counts: DataFrame, max_words: int
) -> DataFrame:
    """Score each candidate by its weakest split; common words can skew the join on its parts."""
    split_points = range(1, max_words)
    word_count = "size(split(phrase, ' '))"
    sides_expr = f"stack(2, 'l', k, 'r', k - {word_count}) AS (side, taken)"
    # Materialize, or the join would compute the splits twice when counts is too large to broadcast.
    parts = materialize_as_parquet(
        candidates.selectExpr("*", f"explode(sequence(1, {word_count} - 1)) AS k")
        .selectExpr("*", sides_expr)
        .selectExpr(
            *candidates.columns,
            "k",
            "side",
            "substring_index(phrase, ' ', taken) AS part",
        )
    )
    agg_exprs = (
        expr(f"max(if(side = '{side}' AND k = {k}, frequency, NULL)) AS {side}{k}")
        for side, k in product("lr", split_points)
    )
    part_counts = counts.withColumnRenamed("phrase", "part")
    return (
        join_skewed(parts, part_counts, ["lang", "part"], "frequency")
        .groupBy(*candidates.columns)
        .agg(*agg_exprs)
        .withColumn(
            "cut",
            expr(
                f"array_min(array({', '.join(map(_split_score_expr, split_points))}))"
            ),
        )
        .select(*candidates.columns, "cut.l", "cut.r", "cut.score")
    )


def _top_k_per_language(scored: DataFrame, k: int) -> DataFrame:
    """Select the top ``k`` per language in salted rounds, so no task sorts a whole language."""
    order = [desc("score"), desc("a"), "phrase"]
    num_salts = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while num_salts > 1:
        salted = scored.withColumn("heat", pmod(xxhash64("phrase"), lit(num_salts)))
        scored = top_per_group(salted, ["lang", "heat"], order, k, "rank")
        num_salts = math.ceil(num_salts / _LISTS_PER_TASK)
    return top_per_group(scored, ["lang"], order, k, "rank")


def mine_collocations(
    documents: DataFrame,
    config: MiningConfig = DEFAULT_MINING_CONFIG,
    max_suffixes: int = MAX_SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Return the top collocations per language from documents with ``lang`` and ``text`` columns.

    Text is ASCII-lowercased, split into segments on ``.,;:!?`` and line breaks, and tokenised on
    spaces and tabs. A phrase with count ``a`` is split in two at every word boundary. A split whose
    parts have counts ``l`` and ``r`` scores floor(10^6 * a^2 / (l * r)). The phrase's ``score`` is
    the minimum, with ties going to the earliest split. ``rank`` starts at 1 and orders by score
    descending, ``a`` descending, then ``phrase`` bytewise. ``n`` is the language's word count.

    Null text is treated as empty and a null language as 'und'. Texts are not truncated, and
    duplicate rows are each counted. Other columns are ignored. The result is empty if there are no
    candidates.
    """
    if config.max_words < 2 or config.min_count < 1:
        raise ValueError(
            f"a collocation has two words or more and must occur, unlike in {config}"
        )
    counts = materialize(
        count_phrases(documents, config.max_words, config.min_count, max_suffixes)
    )
    candidates = materialize(_drop_subsumed_candidates(counts, config.absorbed_percent))
    scored = _score_weakest_split(candidates, counts, config.max_words)
    top_phrases = _top_k_per_language(scored, config.per_language)
    totals = counts.filter("phrase = ''").selectExpr("lang", "frequency AS n")
    return join_skewed(top_phrases, totals, ["lang"], "n").select(
        "lang", col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score"
    )
