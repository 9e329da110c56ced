"""DuckDB SQL for the expected output of the intake streams after all input is processed."""

from themeloom.plans.common_sql import is_placeholder_sql, words

DAILY_INTAKE = f"""
SELECT make_timestamp(epoch_us(submitted_at))::DATE AS submitted_on, count(*) AS responses,
       count(*) FILTER (resp_motive IS NULL) AS unanswered, count(*) FILTER (blank) AS placeholders,
       count(*) FILTER (NOT blank) AS usable,
       sum(if(NOT blank, len({words("resp_motive")}), 0))::BIGINT AS words
FROM (SELECT DISTINCT *, {is_placeholder_sql("resp_motive")} AS blank FROM responses)
WHERE submitted_at IS NOT NULL GROUP BY submitted_on
"""
