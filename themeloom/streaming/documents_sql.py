"""DuckDB SQL for the expected output of the document streams after all input is processed."""

from themeloom.plans.common_sql import TERMS_CTE
from themeloom.plans.themes_sql import THEMED_EMBEDDINGS_CTE

EMERGING_TERMS = f"""
WITH {TERMS_CTE}
SELECT token, count(*) AS doc_freq, min(phrased_at) AS first_seen_at,
       list_sort(list(phrased_at))[5] AS qualified_at
FROM (SELECT DISTINCT doc_id, token, make_timestamp(epoch_us(phrased_at)) AS phrased_at FROM terms)
WHERE token NOT IN (SELECT token FROM saved_terms WHERE model_key = 'lda20')
GROUP BY token HAVING doc_freq >= 5
"""

CENTROIDS_WITH_SPREAD = f"""
WITH {THEMED_EMBEDDINGS_CTE}
SELECT theme, documents, centroid, sqrt(avg(topic_distance ** 2)) AS rms_distance
FROM centroids JOIN distances USING (theme) GROUP BY ALL
"""
