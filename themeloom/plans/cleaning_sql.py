"""DuckDB reference queries for the cleaning jobs."""

from themeloom.plans.common_sql import (
    is_placeholder_sql,
    repair_text_sql,
    is_null_like,
    extract_year,
)

_APPLICATIONS_CTE = f"""
dated AS (SELECT *, {extract_year("app_year")} AS year_no FROM responses),
applications AS (
    SELECT data_split, applicant_id, app_year, year_no, resp_motive,
           min(response_id) AS response_id, count(*) AS copies
    FROM dated WHERE resp_motive IS NOT NULL AND applicant_id IS NOT NULL AND year_no IS NOT NULL
    GROUP BY ALL),
crowded AS (
    SELECT data_split, applicant_id, year_no, count(*) AS n
    FROM applications GROUP BY ALL HAVING n > 1)"""

CLEAN_RESPONSES = f"""
WITH {_APPLICATIONS_CTE}
SELECT response_id, data_split, applicant_id, year_no AS app_year,
       CASE WHEN NOT {is_placeholder_sql("resp_motive")} THEN {repair_text_sql("resp_motive")} END AS answer
FROM applications ANTI JOIN crowded USING (data_split, applicant_id)
"""

REMOVALS_BY_RULE = f"""
WITH {_APPLICATIONS_CTE},
judged AS (
    SELECT data_split, applicant_id, if(resp_motive IS NULL, 'unanswered', 'bad_key') AS outcome,
           1 AS n
    FROM dated WHERE resp_motive IS NULL OR applicant_id IS NULL OR year_no IS NULL
    UNION ALL
    SELECT data_split, applicant_id, 'duplicate', copies - 1 FROM applications WHERE copies > 1
    UNION ALL
    SELECT data_split, applicant_id,
           CASE WHEN excluded THEN 'multi_applicant'
                WHEN length(resp_motive) = 1 THEN 'single_character'
                WHEN {is_null_like("resp_motive")} THEN 'placeholder'
                ELSE 'kept' END, 1
    FROM applications
    LEFT JOIN (SELECT DISTINCT data_split, applicant_id, true AS excluded FROM crowded)
        USING (data_split, applicant_id)),
outcomes AS (
    SELECT data_split, unnest(['unanswered', 'bad_key', 'duplicate', 'multi_applicant',
                               'single_character', 'placeholder', 'kept']) AS outcome
    FROM (SELECT DISTINCT data_split FROM responses))
SELECT data_split, outcome, coalesce(sum(n), 0)::BIGINT AS row_count,
       count(DISTINCT applicant_id) AS applicants
FROM outcomes LEFT JOIN judged USING (data_split, outcome) GROUP BY ALL
"""

EXCLUDED_APPLICANTS = f"""
WITH {_APPLICATIONS_CTE},
totals AS (SELECT data_split, applicant_id, count(*) AS total FROM applications GROUP BY ALL)
SELECT data_split, applicant_id, list(year_no ORDER BY year_no) AS crowded_years,
       sum(n)::BIGINT AS crowded_applications, max(total) AS removed_applications
FROM crowded JOIN totals USING (data_split, applicant_id) GROUP BY ALL
"""

TYPED_RESPONSES = rf"""
SELECT DISTINCT response_id, data_split, applicant_id, {extract_year("app_year")} AS app_year,
       CASE WHEN regexp_full_match(signed_on, '\d{{4}}-\d\d-\d\d|\d\d/\d\d/\d{{4}}')
                 AND NOT contains(signed_on, '0000')
            THEN try_strptime(signed_on, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS signed_on,
       resp_motive, resp_obstacle, resp_remarks
FROM responses WHERE coalesce(resp_motive, resp_obstacle, resp_remarks) IS NOT NULL
"""

CHANGES_BY_BATCH = f"""
WITH batched AS (
    SELECT *, {extract_year("app_year")} AS year_no,
           coalesce(year(make_timestamp(epoch_us(submitted_at))), 0)::INTEGER AS batch_year
    FROM responses),
batches AS (
    SELECT batch_year, count(*) AS rows_read, row_number() OVER (ORDER BY batch_year) AS step
    FROM batched GROUP BY batch_year),
applications AS (
    SELECT step, data_split, applicant_id, app_year, year_no, resp_motive, min(response_id) AS id
    FROM batches JOIN batched ON batched.batch_year <= batches.batch_year
    WHERE resp_motive IS NOT NULL AND applicant_id IS NOT NULL AND year_no IS NOT NULL
    GROUP BY ALL),
crowded AS (
    SELECT step, data_split, applicant_id, year_no, count(*) AS n
    FROM applications GROUP BY ALL HAVING n > 1),
held AS (
    SELECT step, id FROM applications ANTI JOIN crowded USING (step, data_split, applicant_id)),
earlier AS (SELECT step + 1 AS step, id FROM held),
changes AS (
    SELECT step, count(*) - count(earlier.id) AS inserted, count(*) - count(held.id) AS deleted,
           count(held.id) AS table_rows
    FROM held FULL JOIN earlier USING (step, id) GROUP BY step)
SELECT batch_year, rows_read, coalesce(inserted, 0) AS inserted, coalesce(deleted, 0) AS deleted,
       coalesce(table_rows, 0) AS table_rows
FROM batches LEFT JOIN changes USING (step)
"""
