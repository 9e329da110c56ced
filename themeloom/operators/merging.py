"""Incremental cleaning, where a new batch can delete rows inserted by an earlier one.

Each batch is aggregated into a ledger with one narrow row per applicant and year: the minimum
``response_id`` and the minimum and maximum submission digest. A year has conflicting submissions
if and only if the digests differ. All three aggregates can be merged in any order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from themeloom.functions.text import clean_answer
from themeloom.operators.cleaning import (
    APPLICANT_KEY,
    APPLICATION_KEY,
    IS_APPLICATION,
    deduplicate_responses,
)

LEDGER_SCHEMA = (
    "data_split string, applicant_id bigint, app_year int, batch int, "
    "response_id bigint, lowest string, highest string"
)
CHANGE_SCHEMA = (
    "response_id bigint, data_split string, applicant_id bigint, app_year int, answer string, "
    "deleted boolean"
)

_MERGE_AGGREGATIONS = (
    "min(response_id) AS response_id",
    "min(lowest) AS lowest",
    "max(highest) AS highest",
)


def build_ledger(df: DataFrame) -> DataFrame:
    """Aggregate submissions into one ledger row per application and ``batch``."""
    applications_df = df.filter(IS_APPLICATION).selectExpr(
        "*", "digest lowest", "digest highest"
    )
    return applications_df.groupBy(*APPLICATION_KEY, "batch").agg(
        *map(expr, _MERGE_AGGREGATIONS)
    )


def _resolve_active_ids(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the active ``id_before`` and ``id_after`` the merge, per incoming applicant and year."""
    merged_df = (
        existing_df.join(incoming_df, APPLICANT_KEY, "left_semi")
        .selectExpr("*", "true AS known")
        .unionByName(incoming_df.selectExpr("*", "false AS known"))
        .groupBy(*APPLICATION_KEY)
        .agg(
            *map(expr, _MERGE_AGGREGATIONS),
            expr("min(if(known, response_id, null)) AS known_id"),
            expr(
                "min(if(known, lowest, null)) <> max(if(known, highest, null)) AS was_crowded"
            ),
        )
    )
    over_applicant = f"OVER (PARTITION BY {', '.join(APPLICANT_KEY)})"
    return merged_df.selectExpr(
        *APPLICATION_KEY,
        f"if(max(was_crowded) {over_applicant}, null, known_id) AS id_before",
        f"if(max(lowest <> highest) {over_applicant}, null, response_id) AS id_after",
    )


def compute_table_changes(
    existing_df: DataFrame, incoming_df: DataFrame, submissions_df: DataFrame
) -> DataFrame:
    """Compute a batch's inserts and deletes (flagged ``deleted``) for the processed table.

    ``incoming_df`` is the ledger of this batch, and ``existing_df`` that of all previous batches.
    """
    active_ids_df = _resolve_active_ids(existing_df, incoming_df)
    unpivot_expr = (
        "stack(2, id_before, true, id_after, false) AS (response_id, deleted)"
    )
    changes_df = active_ids_df.filter("id_before IS DISTINCT FROM id_after").selectExpr(
        *APPLICATION_KEY, unpivot_expr
    )
    essays_df = deduplicate_responses(
        submissions_df.filter(IS_APPLICATION).select("response_id", "essay")
    )
    return (
        changes_df.filter("response_id IS NOT NULL")
        .join(essays_df, "response_id", "left")
        .select(
            "response_id",
            *APPLICATION_KEY,
            clean_answer("essay").alias("answer"),
            "deleted",
        )
    )


def get_active_rows(changes_df: DataFrame) -> DataFrame:
    """Return the processed table after applying all changes. Deletes are permanent."""
    deleted_df = changes_df.filter("deleted").select("response_id")
    return (
        changes_df.filter("NOT deleted")
        .join(deleted_df, "response_id", "anti")
        .drop("deleted")
    )


def count_changes_by_batch(ledger_df: DataFrame) -> DataFrame:
    """Count the rows each ``batch`` inserts and deletes when batches merge in ascending order.

    The counts depend only on ids and digests, so they remain correct with late-arriving rows.
    """
    year_window = f"PARTITION BY {', '.join(APPLICATION_KEY)} ORDER BY batch"
    applicant_window = f"PARTITION BY {', '.join(APPLICANT_KEY)}"
    return (
        ledger_df.groupBy(*APPLICATION_KEY, "batch")
        .agg(*map(expr, _MERGE_AGGREGATIONS))
        .withColumnRenamed("response_id", "id")
        .selectExpr(
            "*",
            f"min(id) OVER ({year_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) id_before",
            f"min(lowest) OVER ({year_window}) <> max(highest) OVER ({year_window}) AS crowded",
        )
        .selectExpr(
            "*",
            f"min(if(crowded, batch, NULL)) OVER ({applicant_window}) AS excluded_in",
        )
        .filter("(id >= id_before OR batch >= excluded_in) IS NOT TRUE")
        .selectExpr(
            "batch",
            f"least(lead(batch) OVER ({year_window}), excluded_in) AS deleted_in",
        )
        .selectExpr(
            "stack(2, batch, 1, 0, deleted_in, 0, 1) AS (batch, inserted, deleted)"
        )
        .filter("batch IS NOT NULL")
        .groupBy("batch")
        .agg(F.sum("inserted").alias("inserted"), F.sum("deleted").alias("deleted"))
    )
