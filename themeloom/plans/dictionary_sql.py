"""DuckDB reference queries for the dictionary jobs."""

from themeloom.plans.common_sql import TERMS_CTE

_DICTIONARY_CTE = """
dictionary AS (
    SELECT *, row_number() OVER (ORDER BY doc_freq DESC, token) - 1 AS token_id
    FROM training_terms WHERE doc_freq >= 5)"""

_STORED_TERMS_CTE = "stored AS (SELECT * FROM saved_terms WHERE model_key = 'lda20')"

DICTIONARY = f"WITH {TERMS_CTE}, {_DICTIONARY_CTE} SELECT token, token_id, doc_freq FROM dictionary"

TERMS_BY_FREQUENCY = f"""
WITH {TERMS_CTE}, {_DICTIONARY_CTE}
SELECT token, row_number() OVER (ORDER BY frequency DESC, token) AS term_rank, frequency,
       (SELECT n FROM training_size) AS documents
FROM dictionary
"""

MERGED_DICTIONARY = f"""
WITH {TERMS_CTE}, {_STORED_TERMS_CTE},
batch AS (
    SELECT token, count(DISTINCT doc_id) AS added
    FROM terms WHERE data_split = 'inference' GROUP BY token)
SELECT token, token_id, doc_freq + coalesce(added, 0) AS doc_freq,
       if(added IS NULL, 'unchanged', 'updated') AS status
FROM stored LEFT JOIN batch USING (token)
UNION ALL
SELECT token, (SELECT max(token_id) FROM stored) + row_number() OVER (ORDER BY token), added,
       'inserted'
FROM batch ANTI JOIN stored USING (token) WHERE added >= 5
"""

DICTIONARY_CUTS = f"""
WITH {TERMS_CTE},
cuts AS (
    SELECT *, unnest([0, 1000, 100000]) AS keep_n
    FROM (SELECT *, unnest([10, 50, 100]) AS no_above_percent
          FROM (SELECT unnest([1, 5]) AS no_below))),
kept AS (
    SELECT * FROM cuts JOIN training_terms
      ON doc_freq >= no_below AND doc_freq * 100 <= no_above_percent * (SELECT n FROM training_size)
    QUALIFY keep_n = 0 OR keep_n >= row_number() OVER (
        PARTITION BY no_below, no_above_percent, keep_n ORDER BY doc_freq DESC, token))
SELECT no_below, no_above_percent, keep_n, count(DISTINCT token) AS terms_kept,
       count(doc_id) AS occurrences_kept,
       (SELECT n FROM training_size) - count(DISTINCT doc_id) AS empty_documents
FROM cuts LEFT JOIN kept USING (no_below, no_above_percent, keep_n)
LEFT JOIN (SELECT doc_id, token FROM terms WHERE data_split = 'training') USING (token)
GROUP BY no_below, no_above_percent, keep_n
"""

CORPUS_CELLS = f"""
WITH {TERMS_CTE}, {_DICTIONARY_CTE},
numbered AS (
    SELECT doc_id, row_number() OVER (ORDER BY doc_id) AS matrix_row
    FROM phrased_docs WHERE data_split = 'training')
SELECT doc_id, token, matrix_row, token_id + 1 AS matrix_column, count(*)::INTEGER AS occurrences
FROM terms JOIN numbered USING (doc_id) JOIN dictionary USING (token) GROUP BY ALL
"""

NEW_BAGS_OF_WORDS = f"""
WITH {TERMS_CTE}, {_STORED_TERMS_CTE},
counted AS (
    SELECT doc_id, token_id, count(*)::INTEGER AS n
    FROM terms LEFT JOIN stored USING (token) GROUP BY ALL)
SELECT doc_id,
       coalesce(list(token_id ORDER BY token_id) FILTER (token_id IS NOT NULL), []) AS token_ids,
       coalesce(list(n ORDER BY token_id) FILTER (token_id IS NOT NULL), []) AS counts,
       coalesce(sum(n) FILTER (token_id IS NULL), 0)::INTEGER AS unknown_terms
FROM phrased_docs LEFT JOIN counted USING (doc_id) WHERE data_split = 'inference' GROUP BY doc_id
"""

UNKNOWN_TERM_RATES = f"""
WITH {TERMS_CTE},
wanted AS (
    SELECT doc_id, app_year, unnest((SELECT list(DISTINCT model_key) FROM saved_terms)) AS model_key
    FROM phrased_docs)
SELECT model_key, wanted.app_year, count(token) AS occurrences,
       count(token) - count(token_id) AS unknown_occurrences,
       count(DISTINCT token) FILTER (token_id IS NULL) AS unknown_terms,
       unknown_occurrences / nullif(occurrences, 0) AS unknown_share,
       count(DISTINCT doc_id) - count(DISTINCT doc_id) FILTER (token_id IS NOT NULL)
           AS blind_documents
FROM wanted LEFT JOIN terms USING (doc_id) LEFT JOIN saved_terms USING (model_key, token)
GROUP BY model_key, wanted.app_year
"""
