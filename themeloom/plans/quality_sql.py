"""DuckDB reference queries for the jobs that describe and evaluate saved topic models."""

from themeloom.plans.common_sql import TERMS_CTE, words

_RANKED_TERMS_CTE = """
weighted AS (
    SELECT model_key, (generate_subscripts(weights, 1) - 1)::INTEGER AS topic, token,
           unnest(weights) AS weight
    FROM saved_terms),
ranked AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY model_key, topic) AS probability,
           (row_number() OVER (PARTITION BY model_key, topic ORDER BY weight DESC, token))::INTEGER
               AS term_rank
    FROM weighted),
listed AS (
    SELECT model_key, topic, a.token AS a, b.token AS b, a.term_rank < b.term_rank AS ordered
    FROM ranked a JOIN ranked b USING (model_key, topic)
    WHERE a.term_rank <= 20 AND b.term_rank <= 20)"""

LIKELIEST_TERMS = f"""
WITH {_RANKED_TERMS_CTE}
SELECT model_key, num_topics, topic, term_rank, token, probability
FROM ranked JOIN saved_models USING (model_key) WHERE term_rank <= 10
"""

U_MASS_COHERENCE = f"""
WITH {TERMS_CTE}, {_RANKED_TERMS_CTE},
holders AS (
    SELECT token, list(DISTINCT doc_id) AS ids
    FROM terms WHERE data_split = 'training' GROUP BY token),
counted AS (
    SELECT model_key, topic, len(x.ids) AS with_a, (SELECT n FROM training_size) AS n,
           coalesce(len(list_intersect(x.ids, y.ids)), 0) AS together
    FROM listed LEFT JOIN holders x ON x.token = a LEFT JOIN holders y ON y.token = b WHERE ordered)
SELECT model_key, topic, avg(coalesce(ln((together / n + 1e-12) / (with_a / n)), 0)) AS u_mass,
       avg(u_mass) OVER (PARTITION BY model_key) AS model_u_mass
FROM counted GROUP BY model_key, topic
"""

C_V_COHERENCE = f"""
WITH {_RANKED_TERMS_CTE},
texts AS (
    SELECT {words("phrased_text")} AS tokens FROM phrased_docs WHERE data_split = 'training'),
windows AS MATERIALIZED (
    SELECT row_number() OVER () AS id, list_distinct(tokens[first:first + 109]) AS held
    FROM (SELECT tokens, unnest(generate_series(1, greatest(len(tokens) - 109, 1))) AS first
          FROM texts)),
holding AS (
    SELECT id, model_key, topic, token
    FROM (SELECT id, unnest(held) AS token FROM windows) JOIN ranked USING (token)
    WHERE term_rank <= 20),
shares AS (
    SELECT model_key, topic, x.token AS a, y.token AS b,
           count(*) / (SELECT count(*) FROM windows) AS share
    FROM holding x JOIN holding y USING (id, model_key, topic) GROUP BY model_key, topic, a, b),
npmi AS (
    SELECT model_key, topic, a, b, coalesce(share, 0) + 1e-12 AS joint,
           max(if(a = b, share, NULL)) OVER (PARTITION BY model_key, topic, a)
           * max(if(a = b, share, NULL)) OVER (PARTITION BY model_key, topic, b) AS by_chance
    FROM listed LEFT JOIN shares USING (model_key, topic, a, b)),
vectors AS (
    SELECT *, coalesce(ln(joint / by_chance) / -ln(joint), 0) AS own,
           sum(own) OVER (PARTITION BY model_key, topic, b) AS summed
    FROM npmi),
cosines AS (
    SELECT model_key, topic,
           sum(own * summed) / nullif(sqrt(sum(own * own) * sum(summed * summed)), 0) AS cosine
    FROM vectors GROUP BY model_key, topic, a)
SELECT model_key, topic, avg(coalesce(cosine, 0)) AS c_v,
       avg(c_v) OVER (PARTITION BY model_key) AS model_c_v
FROM cosines GROUP BY model_key, topic
"""

NEAREST_OLD_TOPICS = f"""
WITH {_RANKED_TERMS_CTE},
distances AS (
    SELECT n.topic, o.topic AS old_topic,
           sqrt(greatest(1 - sum(sqrt(n.probability * o.probability)), 0)) AS distance
    FROM ranked n JOIN ranked o USING (token)
    WHERE n.model_key = 'lda20' AND o.model_key = 'lda20_old' GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY old_topic ORDER BY distance, topic) = 1 AS mutual
FROM distances QUALIFY row_number() OVER (PARTITION BY topic ORDER BY distance, old_topic) = 1
"""
