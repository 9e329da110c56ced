"""Locate names in essays, via an external recogniser or a name list, and merge each into one token.

Spans are zero-based, end-exclusive code point offsets into the ``text`` column.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
)

from themeloom.functions.arrays import Batches, derive_schema, with_columns
from themeloom.functions.matching import PhraseFinder, leftmost_longest
from themeloom.functions.text import WORD_CHARACTER, fuse_spans, split_leading_article
from themeloom.operators.cleaning import deduplicate_responses
from themeloom.operators.ordering import top_per_group
from themeloom.operators.side_table import SideTable, BroadcastSideTable
from themeloom.operators.spelling import SpellingRules, apply_in_order

SPAN_COLUMNS = ["start_char", "end_char"]

_SPANS_DDL = "spans array<struct<start_char: int, end_char: int, name: string>>"
_SPANS_TYPE = pa.list_(
    pa.struct({"start_char": pa.int32(), "end_char": pa.int32(), "name": pa.string()})
)


def build_name_table(names: DataFrame) -> SideTable:
    """Build a lookup table from the ``name`` column, keyed by each name's first word.

    A name can only occur in a text that contains its first word, so that word serves as the join
    key when the list is too large to broadcast.
    """
    first_word = regexp_extract("name", f"{WORD_CHARACTER}+", 0)
    return SideTable.of(names.select("name", first_word.alias("first_word")))


def _find_name_spans(batches: Batches, table: pa.Table) -> Batches:
    names = table["name"].unique().to_pylist()
    finder = PhraseFinder(names)
    for batch in batches:
        matches_per_text = (
            leftmost_longest(finder.find_all(text))
            for text in batch["text"].to_pylist()
        )
        spans = [
            [(start, end, names[index]) for start, end, index in matches]
            for matches in matches_per_text
        ]
        yield with_columns(batch, [], spans=pa.array(spans, _SPANS_TYPE))


def with_name_spans(df: DataFrame, names: SideTable) -> DataFrame:
    """Add ``spans``: the non-overlapping, leftmost-longest name matches in each text."""
    lookup_keys = array_distinct(
        regexp_extract_all("text", lit(f"{WORD_CHARACTER}*"), 0)
    )
    return names.map(
        df,
        _find_name_spans,
        derive_schema(df, [], _SPANS_DDL),
        "first_word",
        lookup_keys,
    )


def respell_with_name_spans(
    df: DataFrame, rules: SpellingRules, names: SideTable
) -> DataFrame:
    """Apply the spelling rules and then find the names, in one pass if the names are broadcast.

    Otherwise two passes are needed, because the lookup keys depend on the rewritten text.
    """
    if not isinstance(names, BroadcastSideTable):
        return with_name_spans(apply_in_order(df, rules), names)

    def respell_and_search(batches: Batches, table: pa.Table) -> Batches:
        return _find_name_spans(rules.rewrite_batches(batches), table)

    schema = derive_schema(df, ["text"], f"text string, {_SPANS_DDL}")
    return names.map_whole(df, respell_and_search, schema)


def merge_name_tokens(df: DataFrame) -> DataFrame:
    """Merge each of a text's ``spans`` into one token, keeping a leading 'the' separate."""
    merged_text = split_leading_article(fuse_spans("text", "spans"))
    return df.withColumn("text", merged_text).drop("spans")


def span_text() -> Column:
    """Return the substring of ``text`` covered by the row's span."""
    return expr("substring(text, start_char + 1, end_char - start_char)")


def _join_in_bounds_spans(
    text_lengths: DataFrame, entity_spans: DataFrame
) -> DataFrame:
    distinct_spans = (
        entity_spans.select("response_id", inline("spans"))
        .filter("0 <= start_char AND start_char < end_char")
        .groupBy("response_id", *SPAN_COLUMNS)
        .agg(F.min("kind").alias("kind"))
    )
    return (
        text_lengths.join(distinct_spans, "response_id")
        .filter("end_char <= _length")
        .drop("_length")
    )


def _get_text_lengths(texts: DataFrame) -> DataFrame:
    return texts.groupBy("response_id").agg(F.max(length("text")).alias("_length"))


def get_valid_spans(texts: DataFrame, entity_spans: DataFrame) -> DataFrame:
    """Return one row per distinct entity span that lies within its response's text.

    Each row has the columns of ``texts``, the span, and the span's alphabetically first ``kind``.
    """
    return _join_in_bounds_spans(
        texts.withColumn("_length", length("text")), entity_spans
    )


def with_marked_spans(texts: DataFrame, entity_spans: DataFrame) -> DataFrame:
    """Add ``spans`` covering all valid entity spans of a text, and their count, ``spans_used``.

    Only the longest span per start offset is kept, so no array is longer than its text. Responses
    are deduplicated. Spans are validated against text lengths, so texts are shuffled only once.
    """
    spans_per_text = (
        _join_in_bounds_spans(_get_text_lengths(texts), entity_spans)
        .groupBy("response_id", "start_char")
        .agg(F.max("end_char").alias("end_char"), count("*").alias("spans_used"))
        .groupBy("response_id")
        .agg(
            collect_list(struct(*SPAN_COLUMNS)).alias("spans"),
            F.sum("spans_used").cast("int").alias("spans_used"),
        )
    )
    return (
        deduplicate_responses(texts)
        .join(spans_per_text, "response_id", "left")
        .fillna({"spans_used": 0})
    )


def with_span_offsets(texts: DataFrame, entity_spans: DataFrame) -> DataFrame:
    """Add ``start_chars`` and ``end_chars`` of a text's distinct valid spans, sorted by position.

    Responses are deduplicated, and texts are shuffled only once.
    """
    spans = sort_array(collect_list(struct(*SPAN_COLUMNS))).alias("spans")
    spans_per_text = (
        _join_in_bounds_spans(_get_text_lengths(texts), entity_spans)
        .groupBy("response_id")
        .agg(spans)
    )
    offsets = (f"coalesce(spans.{name}, array()) AS {name}s" for name in SPAN_COLUMNS)
    joined = deduplicate_responses(texts).join(spans_per_text, "response_id", "left")
    return joined.selectExpr(*texts.columns, *offsets)


def get_top_mentions(
    texts: DataFrame, entity_spans: DataFrame, top_n: int
) -> DataFrame:
    """Return the names mentioned by the most applicants in each ``app_year``, ignoring case."""
    mention_counts = (
        get_valid_spans(texts, entity_spans)
        .groupBy("app_year", lower(span_text()).alias("name"))
        .agg(
            count_distinct("applicant_id").alias("applicants"),
            count("*").alias("mentions"),
        )
    )
    order_by = [desc("applicants"), desc("mentions"), "name"]
    ranked = top_per_group(mention_counts, ["app_year"], order_by, top_n, "name_rank")
    return ranked.select("app_year", "name_rank", "name", "applicants", "mentions")
