"""Unicode normalization of essays, with annotated span offsets remapped to the new text.

NFKC expands ligatures and other compatibility characters and composes letters with their accents,
which shifts offsets. Spark has no built-in for it, so only non-ASCII text is sent to a Python UDF.
"""

import sys
import unicodedata
from collections.abc import Iterable
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    length,
    make_valid_utf8,
    octet_length,
    when,
)

NORMALIZATION_FORM = "NFKC"

_RESULT_DDL = "text string, start_chars array<int>, end_chars array<int>"
_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "start_chars": pa.list_(pa.int32()),
        "end_chars": pa.list_(pa.int32()),
    }
)
# Hangul vowels and final consonants, which are composed algorithmically, not by table lookup.
_HANGUL_JOINERS = range(0x1161, 0x11C3)


@cache
def joining_characters() -> frozenset[str]:
    """Return the characters that can compose with a preceding character."""
    decompositions = (
        unicodedata.decomposition(chr(code_point)).split()
        for code_point in range(sys.maxunicode + 1)
    )
    trailing_code_points = (
        int(parts[1], 16)
        for parts in decompositions
        if len(parts) == 2 and parts[0][0] != "<"
    )
    return frozenset(map(chr, (*trailing_code_points, *_HANGUL_JOINERS)))


def _normalize_text(text: str) -> str:
    return unicodedata.normalize(NORMALIZATION_FORM, text)


def remap_offsets(
    text: str, offsets: Iterable[int], joining_chars: frozenset[str]
) -> dict[int, tuple[int, int]]:
    """Map each offset to its position in the normalized text, as a span start and as a span end.

    An offset is safe if normalizing each side separately gives the same result as normalizing the
    whole text. Unsafe offsets move outward to the nearest safe one. Only the surrounding segment in
    which characters can interact is checked, so the cost scales with text length rather than with
    text length times the number of spans.
    """

    def is_segment_boundary(offset: int) -> bool:
        if not 0 < offset < len(text):
            return True
        first_char = unicodedata.normalize("NFKD", text[offset])[0]
        return not unicodedata.combining(first_char) and first_char not in joining_chars

    offset_map, start, prefix_len = {}, 0, 0
    for offset in sorted(set(offsets)):
        prev_start = start
        start = next(filter(is_segment_boundary, range(offset, -1, -1)))
        prefix_len += len(_normalize_text(text[prev_start:start]))
        segment = text[
            start : next(filter(is_segment_boundary, range(offset, len(text) + 1)))
        ]
        backward = range(offset - start, -1, -1)
        forward = range(offset - start, len(segment) + 1)
        offset_map[offset] = prefix_len + _find_first_safe_offset(
            segment, backward
        ), prefix_len + _find_first_safe_offset(segment, forward)
    return offset_map


def _find_first_safe_offset(segment: str, candidates: range) -> int:
    """Return the position of the first safe candidate offset in the normalized segment."""
    normalized = _normalize_text(segment)
    prefixes = ((offset, _normalize_text(segment[:offset])) for offset in candidates)
    return next(
        len(prefix)
        for offset, prefix in prefixes
        if prefix + _normalize_text(segment[offset:]) == normalized
    )


def normalize_unicode(df: DataFrame) -> DataFrame:
    """Normalize ``text`` to NFKC and remap the offsets in ``start_chars`` and ``end_chars``.

    A span that starts or ends inside a composed character expands to cover it. Null text stays null.
    """
    joining_chars = joining_characters()

    def normalize_row(text: str, starts: list[int], ends: list[int]) -> tuple:
        if unicodedata.is_normalized(NORMALIZATION_FORM, text):
            return None, None, None
        offset_map = remap_offsets(text, starts + ends, joining_chars)
        return (
            _normalize_text(text),
            [offset_map[start][0] for start in starts],
            [offset_map[end][1] for end in ends],
        )

    @arrow_udf(_RESULT_DDL)
    def normalize_udf(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        columns = (column.to_pylist() for column in (texts.fill_null(""), starts, ends))
        return pa.array(map(normalize_row, *columns), _RESULT_TYPE)

    non_ascii_text = when(
        octet_length("text") > length("text"), make_valid_utf8("text")
    )
    changes_df = df.withColumn(
        "_changes", normalize_udf(non_ascii_text, "start_chars", "end_chars")
    )
    columns = {name: coalesce(f"_changes.{name}", name) for name in _RESULT_TYPE.names}
    return changes_df.withColumns(columns).drop("_changes")
