"""DuckDB reference queries for the named entity and lemmatization jobs."""

from themeloom.plans.common_sql import (
    ESSAYS_CTE,
    SPACE,
    WORD_CHARACTER,
    words,
    extract_year,
)

_SPANS_CTE = """
marked AS (
    SELECT DISTINCT response_id, span.start_char, span.end_char
    FROM (SELECT response_id, unnest(spans) AS span FROM entity_spans)),
valid AS (
    SELECT * FROM marked JOIN essays USING (response_id)
    WHERE 0 <= start_char AND start_char < end_char AND end_char <= length(resp_motive))"""

FUSED_ESSAYS = f"""
WITH {ESSAYS_CTE}, {_SPANS_CTE},
covered AS (
    SELECT response_id, count(*) AS spans_used,
           flatten(list(range(start_char + 1, end_char + 1))) AS places
    FROM valid GROUP BY response_id),
fused AS (
    SELECT response_id, spans_used, array_to_string(list_transform(
        regexp_extract_all(resp_motive, '(?s).'),
        lambda letter, place: if(letter = ' ' AND place IN places, '_', letter)), '') AS text
    FROM essays LEFT JOIN covered USING (response_id))
SELECT response_id, coalesce(spans_used, 0)::INTEGER AS spans_used,
       coalesce(array_to_string(list_transform(
           {words("text")}, lambda piece: regexp_replace(piece, '^the_', 'the ')), ' '), '')
           AS joined_text
FROM fused
"""

TOP_MENTIONS = f"""
WITH {ESSAYS_CTE}, {_SPANS_CTE},
tallies AS (
    SELECT {extract_year("app_year")} AS year_no, lower(resp_motive[start_char + 1:end_char]) AS name,
           count(DISTINCT applicant_id) AS applicants, count(*) AS mentions
    FROM valid GROUP BY ALL)
SELECT year_no AS app_year,
       (row_number() OVER (PARTITION BY year_no ORDER BY applicants DESC, mentions DESC, name))
           ::INTEGER AS name_rank,
       name, applicants, mentions
FROM tallies WHERE year_no IS NOT NULL QUALIFY name_rank <= 20
"""

_HYPHEN_REPLACE_ARGS = rf"'([{WORD_CHARACTER}])-([{WORD_CHARACTER}])', '\1_\2', 'g'"

LEMMA_SENTENCES = rf"""
WITH {ESSAYS_CTE},
split AS (
    SELECT response_id, regexp_split_to_array(
        regexp_replace(regexp_replace(resp_motive, {_HYPHEN_REPLACE_ARGS}), {_HYPHEN_REPLACE_ARGS}),
        '[.!?][{SPACE}]') AS parts
    FROM essays),
sentences AS (
    SELECT response_id, generate_subscripts(parts, 1) AS sentence,
           lower(regexp_replace(unnest(parts), '[^{WORD_CHARACTER}{SPACE}'']', '', 'g')) AS text
    FROM split),
forms AS (
    SELECT response_id, sentence, generate_subscripts({words("text")}, 1) AS place,
           regexp_replace(unnest({words("text")}), '''s$', '') AS entry
    FROM sentences),
kept AS (
    SELECT response_id, sentence, list(coalesce(lemma, entry) ORDER BY place) AS lemmas
    FROM forms
    LEFT JOIN (SELECT DISTINCT entry, lemma FROM word_lists WHERE list_name = 'lemma') USING (entry)
    WHERE length(entry) > 1 AND NOT regexp_full_match(entry, '\p{{Nd}}+|[''_]+')
      AND lemma IS DISTINCT FROM '-PRON-'
    GROUP BY ALL)
SELECT response_id,
       (row_number() OVER (PARTITION BY response_id ORDER BY sentence) - 1)::INTEGER AS sent_no,
       lemmas
FROM kept
"""
