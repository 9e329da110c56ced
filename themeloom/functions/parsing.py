"""Column expressions that parse hand-entered ids, years and dates, returning null if invalid."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    unix_seconds,
)

_SECONDS_PER_DAY = 24 * 60 * 60


def parse_id(text: Column | str) -> Column:
    """Parse an id of 1 to 18 ASCII digits."""
    return regexp_extract(text, r"\A[0-9]{1,18}\z", 0).try_cast("bigint")


def parse_year(text: Column | str) -> Column:
    """Parse a year of four ASCII digits, allowing spreadsheet formats like '2,021.0' or ' 2021 '."""
    without_commas = replace(text, lit(","), lit(""))
    return regexp_extract(without_commas, r"\A *([0-9]{4}) *(?:\.|\z)", 1).try_cast(
        "int"
    )


def parse_date(text: Column | str) -> Column:
    """Parse a valid calendar date formatted exactly as yyyy-MM-dd or MM/dd/yyyy."""
    iso = regexp_replace(text, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2")
    return regexp_extract(iso, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", 0).try_cast(
        "date"
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
