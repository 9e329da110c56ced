"""DuckDB reference queries for the bigram phrase mining jobs."""

from themeloom.plans.common_sql import words

_OCCURRENCES_CTE = f"""
sentences AS (
    SELECT essay_id, app_year, sentence, {words("line")} AS tokens
    FROM (SELECT *, generate_subscripts(sentence_lines, 1) AS sentence,
                 unnest(sentence_lines) AS line FROM sentence_docs)),
placed AS (
    SELECT *, lead(place) OVER (PARTITION BY essay_id, sentence ORDER BY place) AS next_place
    FROM (SELECT *, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS word FROM sentences)
    WHERE word NOT IN (SELECT entry FROM word_lists WHERE list_name = 'connector')),
occurring AS (
    SELECT essay_id, app_year, word AS first_word, tokens[next_place] AS last_word,
           coalesce(array_to_string(tokens[place + 1:next_place - 1], ' '), '') AS middle
    FROM placed WHERE next_place IS NOT NULL)"""


def _build_scored_cte(years_expr: str) -> str:
    return f"""{_OCCURRENCES_CTE},
years AS (SELECT {years_expr} AS as_of_year FROM sentence_docs),
singles AS (
    SELECT as_of_year, word, count(*) AS n
    FROM placed JOIN years ON app_year <= as_of_year GROUP BY ALL),
pairs AS (
    SELECT as_of_year, first_word, middle, last_word, count(*) AS pair_count
    FROM occurring JOIN years ON app_year <= as_of_year GROUP BY ALL),
sizes AS (
    SELECT as_of_year, count(*) AS entries
    FROM (SELECT as_of_year FROM singles UNION ALL SELECT as_of_year FROM pairs) GROUP BY ALL),
scored AS (
    SELECT pairs.*, a.n AS first_count, b.n AS last_count, entries,
           (pair_count - 5) * entries / (a.n * b.n) AS score
    FROM pairs JOIN sizes USING (as_of_year)
    JOIN singles a ON a.as_of_year = pairs.as_of_year AND a.word = first_word
    JOIN singles b ON b.as_of_year = pairs.as_of_year AND b.word = last_word)"""


_SCORED_CTE = _build_scored_cte("max(app_year)")

PAIR_COUNTS = f"""
WITH {_SCORED_CTE}
SELECT first_word, middle, last_word, pair_count, first_count, last_count FROM scored
"""

BIGRAM_PHRASES = f"""
WITH {_SCORED_CTE}
SELECT first_word, middle, last_word, pair_count, score FROM scored WHERE score > 60
"""

PHRASES_BY_YEAR = f"""
WITH {_build_scored_cte("DISTINCT app_year")}
SELECT as_of_year, first_word, middle, last_word, pair_count, score FROM scored WHERE score > 60
"""

PHRASES_BY_SETTING = f"""
WITH {_SCORED_CTE},
settings(min_count, threshold) AS (VALUES (2, 60), (2, 500), (5, 60), (5, 500))
SELECT min_count, threshold,
       count(DISTINCT (first_word, middle, last_word)) FILTER (essay_id IS NOT NULL) AS phrases,
       count(essay_id) AS occurrences, count(DISTINCT essay_id) AS essays
FROM settings
LEFT JOIN scored ON (pair_count - min_count) * entries / (first_count * last_count) > threshold
LEFT JOIN occurring USING (first_word, middle, last_word)
GROUP BY ALL
"""

PHRASE_DRIFT = f"""
WITH {_SCORED_CTE},
saved AS (SELECT * FROM saved_phrases WHERE pass_no = 1)
SELECT first_word, middle, last_word,
       CASE WHEN saved.score IS NULL THEN 'new' WHEN scored.score > 60 THEN 'kept' ELSE 'lost' END
           AS status,
       coalesce(pair_count, 0) AS pair_count, scored.score, saved.score AS saved_score
FROM scored FULL JOIN saved USING (first_word, middle, last_word)
WHERE scored.score > 60 OR saved.score IS NOT NULL
"""
