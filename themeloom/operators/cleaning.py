"""Identify which submissions are valid applications and record why the others are rejected.

The operators take *submissions*: rows with ``response_id``, ``data_split``, ``applicant_id``,
``app_year``, ``essay`` and a content ``digest`` that identifies duplicates. Rules are evaluated
on the digests in a narrow ledger table, so text is shuffled at most once. This also limits skew:
a shared account with a large fraction of all rows is pre-aggregated to one row per year before
grouping by applicant.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    inline,
    sort_array,
    when,
)

from themeloom.functions.text import (
    fingerprint,
    is_single_character,
    matches_placeholder,
    clean_answer,
)
from themeloom.operators.columns import ColumnSpec, apply_specification

APPLICANT_KEY = ["data_split", "applicant_id"]
APPLICATION_KEY = [*APPLICANT_KEY, "app_year"]

HAS_KEYS = "(applicant_id IS NOT NULL AND app_year IS NOT NULL)"
# Submissions with a placeholder answer still count as applications.
IS_APPLICATION = f"{HAS_KEYS} AND essay IS NOT NULL"

# Listed in rule evaluation order.
OUTCOMES = (
    "unanswered",
    "bad_key",
    "duplicate",
    "multi_applicant",
    "single_character",
    "placeholder",
    "kept",
)

KEY_COLUMNS = (
    ColumnSpec("response_id", "id", "bigint"),
    ColumnSpec("data_split", "category", "string"),
    ColumnSpec("applicant_id", "id", "bigint"),
    ColumnSpec("app_year", "year", "int"),
)
SUBMISSION_COLUMNS = (
    *KEY_COLUMNS,
    ColumnSpec("raw_app_year", "category", "string", source="app_year"),
    ColumnSpec("essay", "freetext", "string", source="resp_motive"),
)
PROCESSED_COLUMNS = (*KEY_COLUMNS, ColumnSpec("answer", "freetext", "string"))


def to_submissions(responses: DataFrame, *extra_specs: ColumnSpec) -> DataFrame:
    """Select, rename and cast the raw response columns, and add a content ``digest``."""
    typed_df = apply_specification(responses, [*SUBMISSION_COLUMNS, *extra_specs])
    return typed_df.withColumn("digest", fingerprint("raw_app_year", "essay"))


def select_answers(
    responses: DataFrame, column: str, *extra_columns: Column | str
) -> DataFrame:
    """Select rows with a non-null ``column``, aliased as ``text``, without deduplicating."""
    answered_df = responses.filter(col(column).isNotNull())
    return answered_df.select("response_id", *extra_columns, col(column).alias("text"))


def deduplicate_responses(df: DataFrame) -> DataFrame:
    """Deduplicate and partition by ``response_id``, so joins on it do not reshuffle the text."""
    return df.dropDuplicates(["response_id"])


def get_distinct_answers(
    responses: DataFrame, column: str, *extra_columns: Column | str
) -> DataFrame:
    """Return one row per response with a non-null ``column``, aliased as ``text``."""
    return deduplicate_responses(select_answers(responses, column, *extra_columns))


def get_invalid_key_submissions(submissions: DataFrame) -> DataFrame:
    """Return answered submissions with an invalid applicant ID or year, adding a ``reason``."""
    invalid_df = submissions.filter(f"essay IS NOT NULL AND NOT {HAS_KEYS}").drop(
        "digest"
    )
    return invalid_df.selectExpr(
        "*", "if(applicant_id IS NULL, 'bad_id', 'bad_year') AS reason"
    )


def build_application_ledger(submissions: DataFrame) -> DataFrame:
    """Aggregate submissions by applicant and year, and assign each group an outcome.

    ``rows`` is the submission count and ``applications`` is the count after deduplication.
    ``response_id`` is the lowest ID in the group and ``outcome`` is one of ``OUTCOMES``.
    """
    yearly_df = submissions.groupBy(
        *APPLICATION_KEY, col("essay").isNotNull().alias("answered")
    ).agg(
        count("*").alias("rows"),
        count_distinct("digest").alias("applications"),
        F.min("response_id").alias("response_id"),
        F.max(is_single_character("essay")).alias("single_character"),
        F.max(matches_placeholder("essay")).alias("placeholder"),
    )
    outcome_expr = f"""
        CASE WHEN NOT answered THEN 'unanswered'
             WHEN NOT {HAS_KEYS} THEN 'bad_key'
             WHEN max(answered AND {HAS_KEYS} AND applications > 1)
                  OVER (PARTITION BY data_split, applicant_id) THEN 'multi_applicant'
             WHEN single_character THEN 'single_character'
             WHEN placeholder THEN 'placeholder'
             ELSE 'kept' END AS outcome"""
    return yearly_df.selectExpr(
        *APPLICATION_KEY, "rows", "applications", "response_id", outcome_expr
    )


def get_valid_applications(submissions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the processed table: one row per application, omitting excluded applicants."""
    valid_df = ledger.filter(
        col("outcome").isin("single_character", "placeholder", "kept")
    )
    return (
        deduplicate_responses(
            submissions.filter(IS_APPLICATION).select("response_id", "essay")
        )
        .join(valid_df, "response_id")
        .select("response_id", *APPLICATION_KEY, clean_answer("essay").alias("answer"))
    )


def count_outcomes(ledger: DataFrame) -> DataFrame:
    """Count rows and distinct applicants per split and outcome, including zero counts."""
    non_duplicate_count = "if(outcome IN ('unanswered', 'bad_key'), rows, applications)"
    count_exprs = {
        outcome: f"if(outcome = '{outcome}', {non_duplicate_count}, 0)"
        for outcome in OUTCOMES
    }
    count_exprs["duplicate"] = f"rows - {non_duplicate_count}"
    outcome_structs = (
        f"struct('{name}' AS outcome, sum({name}) AS row_count, "
        f"count_if({name} > 0 AND applicant_id IS NOT NULL) AS applicants)"
        for name in OUTCOMES
    )
    return (
        ledger.groupBy(*APPLICANT_KEY)
        .agg(*(expr(f"sum({count_exprs[name]}) AS {name}") for name in OUTCOMES))
        .groupBy("data_split")
        .agg(expr(f"array({', '.join(outcome_structs)}) AS tallies"))
        .select("data_split", inline("tallies"))
    )


def get_excluded_applicants(ledger: DataFrame) -> DataFrame:
    """Return applicants with multiple applications in one year and the number removed for each."""
    has_multiple = col("applications") > 1
    return (
        ledger.filter("outcome = 'multi_applicant'")
        .groupBy(*APPLICANT_KEY)
        .agg(
            sort_array(collect_list(when(has_multiple, col("app_year")))).alias(
                "crowded_years"
            ),
            F.sum(when(has_multiple, col("applications"))).alias(
                "crowded_applications"
            ),
            F.sum("applications").alias("removed_applications"),
        )
    )
