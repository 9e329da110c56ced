"""Column expressions over free text. All of them run in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    octet_length,
    overlay,
    regexp_like,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    substr,
    substring,
    transform,
    when,
)

SPACE = r"\p{IsWhite_Space}"
WORD_CHARACTER = r"[\p{L}\p{N}_]"
CAPITALISED = r"\A\p{Lu}"
BYTE_ORDER_MARK = "\ufeff"

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Typographic characters in text pasted from word processors, mapped to their ASCII equivalents.
TYPOGRAPHY = {
    "\u2018": "'",
    "\u2019": "'",
    "\u201c": '"',
    "\u201d": '"',
    "\u2013": "-",
    "\u2014": "-",
    "\u00a0": " ",
}

# Placeholder answers, compared on ASCII letters and digits only.
PLACEHOLDERS = ("", "none", "na")


def words(text: Column | str) -> Column:
    """Split text into non-empty tokens on Unicode whitespace; null gives an empty array."""
    return array_remove(split(coalesce(text, lit("")), SPACE), "")


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return size(words(text))


def has_words(text: Column | str, min_words: int) -> Column:
    """Check whether text has at least ``min_words`` words, without scanning beyond them."""
    word_pattern = rf"{SPACE}*+[^{SPACE}]++"
    return regexp_like(text, lit(rf"\A(?:{word_pattern}){{{min_words}}}+"))


def is_single_character(text: Column | str) -> Column:
    """Check whether the text is one code point long."""
    return length(text) == 1


def matches_placeholder(text: Column | str) -> Column:
    """Check whether the text's ASCII letters and digits match one of ``PLACEHOLDERS``.

    The pattern is anchored, so it fails within the first few characters of a real essay.
    """
    separator = "[^a-zA-Z0-9]*+"
    alternatives = "|".join(
        "".join(letter + separator for letter in word) for word in PLACEHOLDERS
    )
    return regexp_like(text, lit(rf"\A{separator}(?i:{alternatives})\z"))


def is_placeholder(text: Column | str) -> Column:
    """Check whether an answer is a placeholder such as 'x' or 'N/A'; null input gives null."""
    return matches_placeholder(text) | is_single_character(text)


def repair_text(text: Column | str) -> Column:
    """Normalise typography, remove control characters except tab, LF and CR, and trim whitespace."""
    for char, replacement in TYPOGRAPHY.items():
        text = replace(text, lit(char), lit(replacement))
    printable = regexp_replace(text, r"[\p{Cc}&&[^\t\n\r]]", "")
    return btrim(printable, lit(WHITE_SPACE))


def clean_answer(text: Column | str) -> Column:
    """Clean an answer with ``repair_text``, or return null if it is a placeholder."""
    return when(~is_placeholder(text), repair_text(text))


def fuse_spans(text: Column | str, spans: Column | str) -> Column:
    """Replace spaces with underscores inside each ``(start_char, end_char)`` span."""

    def replace_spaces(acc: Column, span: Column) -> Column:
        position = span["start_char"] + 1
        span_text = substring(acc, position, span["end_char"] - span["start_char"])
        return overlay(acc, replace(span_text, lit(" "), lit("_")), position)

    return coalesce(aggregate(spans, text, replace_spaces), text)


def split_leading_article(text: Column | str) -> Column:
    """Collapse whitespace to single spaces and replace each word's 'the_' prefix with 'the '."""
    padded = concat(lit(" "), array_join(words(text), " "))
    return substr(replace(padded, lit(" the_"), lit(" the ")), lit(2))


def join_hyphenated(text: Column | str) -> Column:
    """Replace each hyphen between two word characters with an underscore."""
    # Java's lookbehind counts UTF-16 code units; {1,2} lets it match a surrogate pair.
    return regexp_replace(
        text, f"-(?<={WORD_CHARACTER}{{1,2}}-)(?={WORD_CHARACTER})", "_"
    )


def strip_punctuation(text: Column | str) -> Column:
    """Remove everything except word characters, whitespace and ASCII apostrophes."""
    return regexp_replace(text, rf"[^\p{{L}}{SPACE}\p{{N}}_']", "")


def split_sentences(text: Column | str) -> Column:
    """Split text into sentences on '.', '!' or '?' followed by whitespace, dropping the delimiter."""
    return split(text, f"[.!?]{SPACE}")


def split_normalized_sentences(text: Column | str) -> Column:
    """Split text into sentences, with hyphenated words joined and punctuation stripped."""
    return transform(split_sentences(join_hyphenated(text)), strip_punctuation)


def escape_line_breaks(text: Column | str) -> Column:
    """Escape each LF as backslash-n so that the text fits on one line."""
    return replace(text, lit("\n"), lit("\\n"))


def unescape_line_breaks(text: Column | str) -> Column:
    """Replace each backslash-n escape sequence with an LF."""
    return replace(text, lit("\\n"), lit("\n"))


def fingerprint(*fields: Column | str) -> Column:
    """Compute a SHA-256 digest to shuffle in place of long text fields."""
    length_prefixed = [
        part for field in fields for part in (octet_length(field), field)
    ]
    return sha2(concat_ws(":", *length_prefixed), 256)
