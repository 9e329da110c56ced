"""DuckDB reference queries for the reader theme jobs."""

from themeloom.plans.common_sql import WORD_CHARACTER

THEMED_EMBEDDINGS_CTE = """
usable AS (
    SELECT doc_id, applicant_id, app_year, reader_theme AS theme, embedding::DOUBLE[] AS embedding
    FROM doc_vectors JOIN phrased_docs USING (doc_id)
    WHERE len(embedding) = 112 AND len(list_filter(embedding, lambda x: isfinite(x))) = 112),
means AS (
    SELECT theme, place, avg(value) AS mean, count(*) AS documents
    FROM (SELECT theme, generate_subscripts(embedding, 1) AS place, unnest(embedding) AS value
          FROM usable WHERE theme IS NOT NULL)
    GROUP BY ALL),
centroids AS (
    SELECT theme, documents, list(mean ORDER BY place) AS centroid FROM means GROUP BY ALL),
distances AS (
    SELECT doc_id, applicant_id, app_year, theme,
           list_distance(embedding, centroid) AS topic_distance
    FROM usable JOIN centroids USING (theme))"""

CENTROIDS = f"WITH {THEMED_EMBEDDINGS_CTE} SELECT * FROM centroids"

DISTANCES_TO_CENTROID = f"WITH {THEMED_EMBEDDINGS_CTE} SELECT * FROM distances"

COMPACTNESS = f"""
WITH {THEMED_EMBEDDINGS_CTE}
SELECT theme, count(*) AS documents, avg(topic_distance) AS mean_distance,
       quantile_cont(topic_distance, 0.5) AS median_distance,
       quantile_cont(topic_distance, 0.9) AS p90_distance, max(topic_distance) AS max_distance,
       first(doc_id ORDER BY topic_distance, doc_id) AS nearest_doc_id
FROM distances GROUP BY theme
"""

DISTANCE_HISTOGRAM = f"""
WITH {THEMED_EMBEDDINGS_CTE}
SELECT theme, bin, bin * 0.1::DOUBLE AS from_distance, count(*) AS documents
FROM (SELECT theme, floor(topic_distance / 0.1)::BIGINT AS bin FROM distances) GROUP BY theme, bin
"""

DISTANCES_BETWEEN_CENTROIDS = f"""
WITH {THEMED_EMBEDDINGS_CTE}
SELECT theme AS theme_a, other.theme AS theme_b, list_distance(centroid, other.centroid) AS distance
FROM (SELECT *, unnest((SELECT list(centroids) FROM centroids)) AS other FROM centroids)
"""

NEAREST_THEMES = f"""
WITH {THEMED_EMBEDDINGS_CTE},
ranked AS (
    SELECT doc_id, list_sort(list(
        {{'distance': list_distance(embedding, other.centroid), 'theme': other.theme}})) AS near
    FROM (SELECT *, unnest((SELECT list(centroids) FROM centroids)) AS other
          FROM usable WHERE theme IS NULL)
    GROUP BY doc_id)
SELECT doc_id, near[1].theme AS theme, near[1].distance AS distance,
       near[2].theme AS second_theme, near[2].distance AS second_distance
FROM ranked
"""

ESSAY_OFFSETS = """
SELECT doc_id, theme, end_char - size AS start_char, end_char
FROM (
    SELECT doc_id, reader_theme AS theme, length(phrased_text) AS size,
           (sum(size + 1) OVER (PARTITION BY reader_theme ORDER BY doc_id) - 1)::BIGINT AS end_char
    FROM phrased_docs WHERE reader_theme IS NOT NULL AND phrased_text IS NOT NULL)
"""

TOP_WORDS = f"""
WITH whole AS (
    SELECT reader_theme AS theme, regexp_extract_all(
        lower(string_agg(phrased_text, ' ' ORDER BY doc_id)), '[{WORD_CHARACTER}]{{2,}}') AS tokens
    FROM phrased_docs WHERE reader_theme IS NOT NULL GROUP BY theme),
placed AS (
    SELECT theme, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token FROM whole),
counted AS (
    SELECT theme, word, count(*) AS tf, count(*) OVER (PARTITION BY word) AS df,
           (SELECT count(*) FROM whole) AS n
    FROM (SELECT theme, token AS word FROM placed
          UNION ALL
          SELECT theme, token || ' ' || lead(token) OVER (PARTITION BY theme ORDER BY place)
          FROM placed)
    WHERE word IS NOT NULL GROUP BY theme, word),
weighted AS (SELECT *, tf * (ln((1 + n) / (1 + df)) + 1) AS weight FROM counted WHERE df <= n / 2)
SELECT theme,
       (row_number() OVER (PARTITION BY theme ORDER BY weight DESC, word))::INTEGER AS word_rank,
       word, weight / sqrt(sum(weight * weight) OVER (PARTITION BY theme)) AS score
FROM weighted QUALIFY word_rank <= 10
"""
