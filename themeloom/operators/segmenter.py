"""Sentence boundary detection for unpunctuated text, trained on punctuated text.

The model is naive Bayes over the two words around each candidate boundary: how often the first
ends a sentence, and how often the second starts one given its capitalisation. As in Kiss and
Strunk (2006), capitalisation is most informative for words that are usually lower-case.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_join, col, explode, expr, lower

from themeloom.functions.arrays import (
    Batches,
    derive_schema,
    lower_case,
    index_in,
    split_tokens,
    to_numpy,
    with_columns,
)
from themeloom.functions.text import CAPITALISED, split_normalized_sentences, words
from themeloom.operators.side_table import SideTable
from themeloom.runtime import materialize

# Pseudo-count used to smooth a word's counts towards the prior for its word class.
_SMOOTHING = 5


class Segmenter(NamedTuple):
    """Model of the log odds of a sentence boundary between two words.

    The log odds are the previous word's ``closing`` plus the next word's ``opening_small`` or
    ``opening_capital``. ``table`` holds these for each lower-cased ``word``, and ``unseen`` holds
    the defaults for out-of-vocabulary words.
    """

    table: DataFrame
    unseen: dict[str, float]


def _count_word_positions(texts: DataFrame) -> DataFrame:
    sentences = texts.select(explode(split_normalized_sentences("text")).alias("line"))
    token_positions = sentences.select(words("line").alias("tokens")).selectExpr(
        "size(tokens) - 1 AS last_place", "posexplode_outer(tokens) AS (place, token)"
    )
    return (
        token_positions.filter("token IS NOT NULL")
        .withColumn("is_capital", col("token").rlike(CAPITALISED))
        .groupBy(lower("token").alias("word"))
        .agg(
            expr("count_if(NOT is_capital) AS small"),
            expr("count_if(is_capital) AS capital"),
            expr("count_if(NOT is_capital AND place = 0) AS small_opens"),
            expr("count_if(is_capital AND place = 0) AS capital_opens"),
            expr("count_if(place = last_place) AS closes"),
        )
    )


def learn_segmenter(texts: DataFrame) -> Segmenter:
    """Train a segmenter on word positions in the sentences of punctuated ``text``."""

    def prior_sql(successes: str, trials: str, condition: str = "true") -> str:
        successes, trials = (
            f"coalesce(sum({n}) FILTER (WHERE {condition}), 0)"
            for n in (successes, trials)
        )
        return f"({successes} + 1) / ({trials} + 2)"

    def log_odds_sql(successes: str, trials: str, prior: str) -> str:
        smoothed = f"({successes} + {_SMOOTHING} * {prior})"
        return f"ln({smoothed} / ({trials} + {_SMOOTHING} - {smoothed}))"

    counts = materialize(_count_word_positions(texts))
    lowercase_prior, common_word_prior, name_prior, closing_prior = counts.selectExpr(
        prior_sql("small_opens", "small"),
        prior_sql("capital_opens", "capital", "small >= capital"),
        prior_sql("capital_opens", "capital", "small < capital"),
        prior_sql("closes", "small + capital"),
    ).first()
    capital_prior = f"if(small < capital, {name_prior}D, {common_word_prior}D)"
    table = counts.selectExpr(
        "word",
        f"{log_odds_sql('small_opens', 'small', f'{lowercase_prior}D')} AS opening_small",
        f"{log_odds_sql('capital_opens', 'capital', capital_prior)} AS opening_capital",
        f"{log_odds_sql('closes', 'small + capital', f'{closing_prior}D')} - {_logit(closing_prior)}D AS closing",
    )
    unseen = {
        "opening_small": _logit(lowercase_prior),
        "opening_capital": _logit(name_prior),
        "closing": 0.0,
    }
    return Segmenter(table, unseen)


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def restore_sentence_ends(df: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Strip punctuation from ``text`` and insert a full stop at each predicted sentence boundary."""
    unseen = segmenter.unseen

    def segment_partition(batches: Batches, table: pa.Table) -> Batches:
        log_odds = {
            name: np.append(to_numpy(table[name]), value)
            for name, value in unseen.items()
        }
        for batch in batches:
            tokens = split_tokens(batch["text"])
            encoded = tokens.values.dictionary_encode()
            codes = to_numpy(encoded.indices)
            rows = index_in(lower_case(encoded.dictionary), table["word"])[codes]
            is_capital = to_numpy(
                pc.match_substring_regex(encoded.dictionary, CAPITALISED)
            )[codes]
            opening = np.where(
                is_capital,
                log_odds["opening_capital"][rows],
                log_odds["opening_small"][rows],
            )
            is_boundary = pa.array(log_odds["closing"][rows] + np.roll(opening, -1) > 0)
            punctuated = pc.binary_join_element_wise(
                tokens.values, pc.if_else(is_boundary, ".", ""), ""
            )
            text = pc.ascii_rtrim(tokens._replace(values=punctuated).joined(), ".")
            yield with_columns(batch, ["text"], text=text)

    unpunctuated = df.withColumn(
        "text", array_join(split_normalized_sentences("text"), " ")
    )
    schema = derive_schema(unpunctuated, ["text"], "text string")
    lookup_keys = array_distinct(words(lower("text")))
    return SideTable.of(segmenter.table).map(
        unpunctuated, segment_partition, schema, "word", lookup_keys
    )
