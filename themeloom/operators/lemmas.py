"""Conversion of essays into lemmatised sentences, the input to phrase mining."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    lower,
    make_valid_utf8,
    posexplode,
    regexp_replace,
    transform,
    when,
)

from themeloom.functions.arrays import (
    Batches,
    Tokens,
    derive_schema,
    contiguous,
    slice_batches,
    lower_case,
    split_tokens,
    to_lists,
    to_numpy,
    with_columns,
)
from themeloom.functions.text import (
    CAPITALISED,
    split_normalized_sentences,
    join_hyphenated,
    strip_punctuation,
    words,
)
from themeloom.operators.side_table import SideTable

PRONOUN = "-PRON-"

_POSSESSIVE_PATTERN = r"'s\z"
_NON_WORD_PATTERN = r"\A(?:.?|\p{Nd}+|['_]+)\z"


def _lookup_lemmas(tokens: Tokens, table: pa.Table, keep_names: bool) -> pa.Array:
    """Return each token's lemma, or null if it is dropped. Each distinct form is looked up once."""
    forms = tokens.values.dictionary_encode()
    keys = pc.replace_substring_regex(
        lower_case(forms.dictionary), _POSSESSIVE_PATTERN, ""
    )
    matches = contiguous(table["lemma"]).take(
        pc.index_in(keys, contiguous(table["entry"]))
    )
    lemmas = pc.coalesce(matches.cast(keys.type), keys)
    dropped = pc.or_(
        pc.match_substring_regex(keys, _NON_WORD_PATTERN), pc.equal(lemmas, PRONOUN)
    )
    token_lemmas = pc.if_else(dropped, None, lemmas).take(forms.indices)
    if not keep_names:
        return token_lemmas
    is_capitalised = pc.and_not(
        pc.match_substring_regex(forms.dictionary, CAPITALISED), dropped
    )
    is_mid_sentence = pa.array(np.diff(tokens.owner, prepend=-1) == 0)
    is_name = pc.and_(is_capitalised.take(forms.indices), is_mid_sentence)
    return pc.if_else(is_name, keys.take(forms.indices), token_lemmas)


def lemmatize(df: DataFrame, lemmas: SideTable, keep_names: bool = False) -> DataFrame:
    """Replace ``text`` with ``sentence_lines``, its sentences as space-separated lowercase lemmas.

    Drops punctuation, possessive endings, numbers, single characters, pronouns and any sentences
    left empty. ``lemmas`` maps each ``entry`` to its ``lemma``. Unmatched words are not lemmatised,
    and with ``keep_names`` neither are capitalised words after the first word of a sentence.
    """

    def lemmatize_batches(batches: Batches, table: pa.Table) -> Batches:
        for batch in batches:
            tokens = split_tokens(batch["sentences"].flatten())
            token_lemmas = _lookup_lemmas(tokens, table, keep_names)
            lines = (
                tokens._replace(values=token_lemmas)
                .keep(token_lemmas.is_valid())
                .joined()
            )
            is_nonempty = pc.not_equal(lines, "")
            doc_indices = to_numpy(
                pc.list_parent_indices(batch["sentences"]).filter(is_nonempty)
            )
            sentence_lines = to_lists(
                lines.filter(is_nonempty), doc_indices, batch.num_rows
            )
            yield with_columns(batch, ["sentences"], sentence_lines=sentence_lines)

    sentences_df = df.withColumn("sentences", split_normalized_sentences("text")).drop(
        "text"
    )
    lookup_keys = transform(
        array_distinct(words(array_join("sentences", " "))),
        lambda form: regexp_replace(lower(form), _POSSESSIVE_PATTERN, ""),
    )
    schema = derive_schema(sentences_df, ["sentences"], "sentence_lines array<string>")
    return lemmas.map(sentences_df, lemmatize_batches, schema, "entry", lookup_keys)


def _count_spellings(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        counts = split_tokens(batch["text"]).values.value_counts()
        yield pa.record_batch(counts.flatten(), ["spelling", "count"])


def count_forms(df: DataFrame) -> DataFrame:
    """Count the ``occurrences`` in ``text`` of each ``entry`` that ``lemmatize`` would look up.

    Normalisation never crosses whitespace, so raw tokens are counted first and then normalised.
    """
    texts_df = df.select(make_valid_utf8("text").alias("text"))
    partial_counts_df = texts_df.mapInArrow(
        _count_spellings, "spelling string, count bigint"
    )
    spellings_df = partial_counts_df.groupBy("spelling").agg(
        F.sum("count").alias("count")
    )
    stripped = strip_punctuation(join_hyphenated("spelling"))
    entry = regexp_replace(lower(stripped), _POSSESSIVE_PATTERN, "").alias("entry")
    forms_df = spellings_df.groupBy(entry).agg(F.sum("count").alias("occurrences"))
    # Reference the aggregate to block predicate pushdown, which would filter every occurrence.
    return forms_df.filter(
        when(col("occurrences") > 0, ~col("entry").rlike(_NON_WORD_PATTERN))
    )


def explode_sentences(documents_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``sentence_lines`` into one row per ``line``, with a zero-based ``sent_no``."""
    return documents_df.select(
        *keep_cols, posexplode("sentence_lines").alias("sent_no", "line")
    )
