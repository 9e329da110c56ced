"""Lemmatisation of essays that contain out-of-vocabulary names and word forms.

Lookup tables are never complete. A tagger detects missing names so they are merged like known
ones, and learned suffix rules predict lemmas for missing word forms. Given a fixed tagger and
usage table, each essay's output is independent of the other essays.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lower

from themeloom.functions.text import fuse_spans
from themeloom.operators.inflection import Inflections, get_inflection_examples
from themeloom.operators.lemmas import count_forms, lemmatize
from themeloom.operators.name_tagger import with_tagged_spans
from themeloom.operators.names import merge_name_tokens, respell_with_name_spans
from themeloom.operators.side_table import SideTable
from themeloom.operators.spelling import SpellingRules
from themeloom.operators.unicode_forms import normalize_unicode
from themeloom.runtime import materialize, run_in_parallel, materialize_as_parquet

# Only alphabetic words inflect, not merged names, compounds, contractions or codes with digits.
_PLAIN_WORD_PATTERN = r"\A\p{L}+\z"


def prepare_essays(
    answers_df: DataFrame, rules: SpellingRules, names: SideTable
) -> DataFrame:
    """Normalise ``text`` to NFKC, apply spelling rules, and add the ``spans`` of known names."""
    empty_spans = dict.fromkeys(
        ["start_chars", "end_chars"], array().cast("array<int>")
    )
    normalized_df = normalize_unicode(answers_df.withColumns(empty_spans)).drop(
        *empty_spans
    )
    return materialize_as_parquet(respell_with_name_spans(normalized_df, rules, names))


def extend_lemmas(
    lemmas: SideTable, texts_df: DataFrame, names: SideTable
) -> SideTable:
    """Add predicted lemmas for alphabetic words that are in neither the lemma nor the name table.

    Predictions that leave a word unchanged or reduce it to a single letter are dropped.
    """
    lemmas_df = lemmas.frame.filter("lemma IS NOT NULL")
    known_df = lemmas_df.select("entry").union(names.frame.select(lower("name")))
    unknown_df, inflections = run_in_parallel(
        texts_df.sparkSession,
        lambda: materialize(
            count_forms(texts_df).join(known_df, "entry", "anti").select("entry")
        ),
        lambda: Inflections.learn(get_inflection_examples(lemmas_df)),
    )
    predicted_df = inflections.guess(
        unknown_df.filter(col("entry").rlike(_PLAIN_WORD_PATTERN))
    )
    return SideTable.of(
        lemmas_df.unionByName(
            predicted_df.filter("lemma <> entry AND length(lemma) > 1")
        )
    )


def merge_names_and_lemmatize(
    features_df: DataFrame, tagger: np.ndarray, lemmas: SideTable, names: SideTable
) -> DataFrame:
    """Merge known and tagged names in essays with tagger features, and lemmatise the other words.

    ``text`` is replaced with ``rewritten`` (the text with names merged) and ``sentence_lines``.
    """
    tagged_df = with_tagged_spans(features_df, tagger)
    spans_merged_df = tagged_df.withColumn("text", fuse_spans("text", "tagged")).drop(
        "tagged"
    )
    names_merged_df = materialize_as_parquet(merge_name_tokens(spans_merged_df))
    extended_lemmas = extend_lemmas(lemmas, names_merged_df, names)
    return lemmatize(
        names_merged_df.withColumn("rewritten", col("text")), extended_lemmas
    )
