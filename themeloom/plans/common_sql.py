"""Fragments shared by the ``*_sql`` modules.

Those modules state in DuckDB SQL what the jobs beside them return, over views named after the
input tables. No job runs them: they document the results, and the tests hold the jobs to them.
"""

SPACE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
WORD_CHARACTER = r"\p{L}\p{N}_"


def words(text: str) -> str:
    """The non-empty pieces between white space."""
    return f"regexp_extract_all(coalesce({text}, ''), '[^{SPACE}]+')"


def extract_year(text: str) -> str:
    """The four-digit year in a hand-entered value, or null."""
    plain = f"trim(split_part(replace({text}, ',', ''), '.', 1), ' ')"
    return (
        f"CASE WHEN regexp_full_match({plain}, '[0-9]{{4}}') THEN {plain}::INTEGER END"
    )


def is_null_like(text: str) -> str:
    """Whether the ASCII letters and digits spell nothing, 'none' or 'na'."""
    return (
        f"lower(regexp_replace({text}, '[^a-zA-Z0-9]+', '', 'g')) IN ('', 'none', 'na')"
    )


def is_placeholder_sql(text: str) -> str:
    """Whether an answer only fills the form field."""
    return f"(length({text}) = 1 OR {is_null_like(text)})"


def repair_text_sql(text: str) -> str:
    """The text with plain typography, without control characters and trimmed."""
    plain = f"translate({text}, '\u2018\u2019\u201c\u201d\u2013\u2014\u00a0', '''''\"\"-- ')"
    printable = rf"regexp_replace({plain}, '[\x00-\x08\x0b\x0c\x0e-\x1f\x7f-\x{{9f}}]', '', 'g')"
    return f"regexp_replace(regexp_replace({printable}, '^[{SPACE}]+', ''), '[{SPACE}]+$', '')"


ESSAYS_CTE = """
essays AS (SELECT DISTINCT * FROM responses WHERE resp_motive IS NOT NULL)"""

TERMS_CTE = f"""
terms AS (
    SELECT * EXCLUDE (phrased_text), unnest({words("phrased_text")}) AS token FROM phrased_docs),
training_terms AS (
    SELECT token, count(DISTINCT doc_id) AS doc_freq, count(*) AS frequency
    FROM terms WHERE data_split = 'training' GROUP BY token),
training_size AS (SELECT count(*) AS n FROM phrased_docs WHERE data_split = 'training')"""
