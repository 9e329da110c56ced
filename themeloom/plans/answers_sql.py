"""DuckDB SQL reference queries for the answer column jobs."""

from themeloom.plans.common_sql import (
    ESSAYS_CTE,
    is_placeholder_sql,
    repair_text_sql,
    words,
)

_COLUMNS = ("resp_motive", "resp_obstacle", "resp_remarks")

_ANSWERS_CTE = f"""
answers AS (
    SELECT response_id, data_split, unnest({list(_COLUMNS)}) AS answer_column,
           unnest([{", ".join(_COLUMNS)}]) AS answer
    FROM (SELECT DISTINCT * FROM responses))"""

_LENGTH_EXPRESSIONS = ", ".join(
    f"len({words(col_name)})::INTEGER AS {col_name}_len, "
    f"len(list_distinct({words(col_name)}))::INTEGER AS {col_name}_unique_words"
    for col_name in _COLUMNS
)

LENGTH_FEATURES = f"SELECT DISTINCT response_id, {_LENGTH_EXPRESSIONS} FROM responses"

COLUMN_COVERAGE = f"""
WITH {_ANSWERS_CTE}
SELECT answer_column,
       (row_number() OVER (ORDER BY count(answer) DESC, answer_column))::INTEGER AS column_rank,
       count(answer) AS answered, count(*) FILTER (NOT {is_placeholder_sql("answer")}) AS usable,
       count(*) AS responses
FROM answers GROUP BY answer_column
"""

ANSWERS_WITHOUT_SHORTEST = f"""
WITH {_ANSWERS_CTE},
sized AS (
    SELECT *, len({words("answer")})::INTEGER AS words
    FROM answers WHERE data_split = 'training' AND NOT {is_placeholder_sql("answer")}),
cuts AS (
    SELECT answer_column, ceil(round(quantile_cont(words, 0.0025), 9))::INTEGER AS min_words
    FROM sized GROUP BY answer_column)
SELECT response_id, answer_column, words, min_words, if(words < min_words, NULL, answer) AS answer
FROM sized JOIN cuts USING (answer_column)
"""

REPAIRED_ESSAYS = f"""
WITH {ESSAYS_CTE}
SELECT response_id, {repair_text_sql("resp_motive")} AS repaired, repaired <> resp_motive AS changed
FROM essays
"""

DOCUMENT_LINES = rf"""
SELECT replace(concat_ws(' ', {", ".join(_COLUMNS)}), chr(10), '\n') AS line,
       {words("line")} AS tokens
FROM (SELECT DISTINCT * FROM responses) WHERE coalesce({", ".join(_COLUMNS)}) IS NOT NULL
"""
