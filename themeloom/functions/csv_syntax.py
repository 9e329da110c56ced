"""Regular expressions for parsing CSV exports, with error recovery for malformed quoting.

A record ends at an LF or CRLF, and a field at a comma, unless the delimiter is inside quotes. A
quote that is not at the start of a field is literal text. A record is *malformed* if a quoted field
is never closed or continues after its closing quote. Its quotes then cannot be used to find its
end, so it extends to the next line that looks like a record start: one with the same number of
fields as the header and numeric id and year values.

An unclosed field may also appear to be closed by the opening quote of a field in a later record.
This is assumed when the quote's line looks like a record start and the next quote is *stray*, i.e.
in the middle of a field. Well-formed files have no stray quotes, so the heuristic never affects
them.

All patterns expect text that ends with a line break.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    repeat,
    replace,
    size,
    substring,
    transform,
    when,
)

_LINE_BREAK = r"\r?\n"
_UNQUOTED_FIELD = r'(?!")(?:[^,\r\n]++|\r(?!\n))*+'
_VALUE = rf'(?:(?:"[^"]*+")++|{_UNQUOTED_FIELD})'
_VALID_RECORD = rf"(?!{_LINE_BREAK}){_VALUE}(?:,{_VALUE})*+(?={_LINE_BREAK})"
_LINE = r"(?:[^\r\n]++|\r(?!\n))*+"
_FIELD = r'\G((?:"[^"]*+")++|(?!")[^,]*+),'

_NUMBER = r'(?:[ 0-9]++(?:\.[^,\r\n]*+)?|"[ ,0-9]++(?:\.[^"\n]*+)?")'
_SINGLE_LINE_QUOTED_FIELD = r'(?:"[^"\n]*+")++'
# Matching stops at a field that is not properly closed on its line, as later fields can't be parsed.
_TEXT_OR_REST = rf'(?=")(?!{_SINGLE_LINE_QUOTED_FIELD}(?:,|{_LINE_BREAK}))|(?:{_SINGLE_LINE_QUOTED_FIELD}|{_UNQUOTED_FIELD})'
_OPENING_LINE = rf'(?:(?:{_SINGLE_LINE_QUOTED_FIELD}|{_UNQUOTED_FIELD}),)*+(?:"[^"\n]*+")*+"[^"\n]*+\n'
_OPEN_LINES = rf'{_OPENING_LINE}(?:(?:[^"\n]++|"")*+(?:\n|",{_OPENING_LINE}))*+'
_TO_OPENING_QUOTE = r'[^"\n]*+(?<![^,\n])"'
_TO_STRAY_QUOTE = r'[^"]++(?<![,\n])"'

BLANK = rf"\A(?:{_LINE_BREAK})*+\z"
WHOLE_RECORD = rf"\A(?:{_VALID_RECORD})?{_LINE_BREAK}\z"
LEAVES_FIELD_OPEN = rf'\A(?:{_VALUE},)*+(?:"[^"]*+")*+"[^"]*+\z'
STRAY_QUOTE = rf"\A{_TO_STRAY_QUOTE}"
OPENING_THEN_STRAY_QUOTE = rf"\A{_TO_OPENING_QUOTE}{_TO_STRAY_QUOTE}"
ONLY_OPENING_QUOTE = rf'\A{_TO_OPENING_QUOTE}[^"]*+\z'


def extract_fields(record: Column | str) -> Column:
    """Extract the raw fields of a record, stopping at the first with malformed quoting."""
    return regexp_extract_all(concat(record, lit(",")), lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Return the unquoted, unescaped value of a field, or null if it is empty."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def extract_header(text: Column | str) -> Column:
    """Extract the raw header of a file, or an empty string if it is missing or malformed."""
    return regexp_extract(text, rf"\A(?:{_LINE_BREAK})*+({_VALID_RECORD})", 1)


def with_header_layout(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Add layout columns derived from ``header``, given the id, year and essay column names.

    Adds ``width`` (the field count), ``places`` (the 1-based position of each named column, or 0
    if it is missing) and ``record_start`` (a regex for lines that look like a record start).
    """
    if len(column_names) != 3:
        raise ValueError("name the columns of the applicant id, the year and the essay")
    positions = array(*(array_position("names", name) for name in column_names)).cast(
        "array<int>"
    )

    def build_field_pattern(name: Column) -> Column:
        return when(name.isin(*column_names[:2]), f"(?:{_NUMBER}").otherwise(
            f"(?:{_TEXT_OR_REST}"
        )

    suffix = concat(lit(_LINE_BREAK), repeat(lit(")"), size("names")))
    pattern = concat(array_join(transform("names", build_field_pattern), ","), suffix)
    return (
        df.withColumn("names", transform(extract_fields("header"), unquote))
        .withColumns({"width": size("names"), "places": positions})
        .withColumn(
            "record_start", when(array_contains("places", 0), "").otherwise(pattern)
        )
        .drop("names")
    )


def extract_records(text: Column | str, record_start: Column | str) -> Column:
    """Extract all records, valid or malformed, skipping empty lines between them."""
    pattern = concat(
        lit(rf"\G(?:{_LINE_BREAK})*+((?!{_OPEN_LINES}(?="),
        record_start,
        lit(
            rf"){_TO_OPENING_QUOTE}{_TO_STRAY_QUOTE}){_VALID_RECORD}|(?!\z){_LINE}(?:{_LINE_BREAK}(?!\z|"
        ),
        record_start,
        lit(f"){_LINE})*+)"),
    )
    return regexp_extract_all(text, pattern)
