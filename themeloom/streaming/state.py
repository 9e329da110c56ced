"""Stateful streaming operators, with keyed state kept on disk in Spark's state store.

Spark's stateful operators have no map-side combine, so each operator here pre-aggregates within
its task. This limits skew by reducing a hot key to a few rows before the state update.
"""

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, timestamp_micros, unhex, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from themeloom.functions.arrays import Batches, to_lists, to_numpy
from themeloom.functions.text import clean_answer
from themeloom.operators.cleaning import APPLICATION_KEY, IS_APPLICATION
from themeloom.operators.merging import CHANGE_SCHEMA

# Consecutive applicant IDs share a state key to amortize the overhead of calling into Python.
APPLICANTS_PER_STATE_KEY = 256


def _parse_field_names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(",")]


def _apply_with_state(
    df: DataFrame, key: list[str], func, schema: str, state: str
) -> DataFrame:
    no_timeout = GroupStateTimeout.NoTimeout
    return df.groupBy(*key).applyInPandasWithState(
        func, schema, state, "update", no_timeout
    )


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, regardless of how late the duplicates arrive."""

    def deduplicate_batches(batches: Batches) -> Batches:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable()).dropDuplicates(
        [key]
    )


def flag_emerging_terms(term_events: DataFrame, min_doc_freq: int) -> DataFrame:
    """Emit a row whenever a term's count increases and is at least ``min_doc_freq``.

    ``term_events`` must have ``token`` and ``phrased_at`` columns. Each term's state holds its
    count and earliest timestamps, which late rows can move earlier.
    """

    def pre_aggregate(batches: Batches) -> Batches:
        for batch in batches:
            ordered = batch.sort_by([("token", "ascending"), ("seen_at", "ascending")])
            tokens = ordered["token"].dictionary_encode()
            codes = to_numpy(tokens.indices)
            is_earliest = (
                np.arange(len(codes)) - np.searchsorted(codes, codes) < min_doc_freq
            )
            timestamps = to_lists(
                ordered["seen_at"].filter(is_earliest),
                codes[is_earliest],
                len(tokens.dictionary),
            )
            yield pa.record_batch(
                [tokens.dictionary, np.bincount(codes), timestamps], agg_columns
            )

    def update_state(
        key: tuple, parts: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        count, earliest = state.getOption or (0, [])
        for pdf in parts:
            count += int(pdf["doc_freq"].to_numpy().sum())
            earliest = sorted(
                [*earliest, *np.concatenate(pdf["earliest"].to_numpy()).tolist()]
            )
            del earliest[min_doc_freq:]
        state.update((count, earliest))
        if count >= min_doc_freq:
            yield pd.DataFrame(
                [(*key, count, earliest[0], earliest[-1])],
                columns=_parse_field_names(output_schema),
            )

    agg_columns = ["token", "doc_freq", "earliest"]
    state_schema = "doc_freq bigint, earliest array<bigint>"
    event_times = term_events.select(
        "token", unix_micros("phrased_at").alias("seen_at")
    ).dropna()
    output_schema = (
        "token string, doc_freq bigint, first_seen_at bigint, qualified_at bigint"
    )
    aggregated = event_times.mapInArrow(pre_aggregate, f"token string, {state_schema}")
    flagged = _apply_with_state(
        aggregated, ["token"], update_state, output_schema, state_schema
    )
    return flagged.withColumns(
        {name: timestamp_micros(name) for name in flagged.columns[2:]}
    )


def _deduplicate_applications(batches: Batches) -> Batches:
    """Keep the lowest-ID row per application key in each batch, flagging conflicting digests."""
    for batch in batches:
        rows = pa.table(batch).sort_by("response_id")
        indexed = rows.append_column("row", [np.arange(len(rows))])
        groups = indexed.group_by(APPLICATION_KEY, use_threads=False).aggregate(
            [("row", "min"), ("digest", "count_distinct")]
        )
        has_conflict = to_numpy(groups["digest_count_distinct"]) > 1
        yield from rows.take(groups["row_min"]).append_column(
            "crowded", [has_conflict]
        ).to_batches()


def _update_applicant_state(
    key: tuple, parts: Iterator[pd.DataFrame], state: GroupState
) -> Iterator:
    """Update applicant state and emit the resulting inserts and deletes.

    The state maps each applicant to a response ID and digest per year, or to None once excluded.
    """
    applicants = pickle.loads(state.get[0]) if state.exists else {}
    changes = {}

    def retract_response(applicant_id: int, year: int) -> None:
        response_id = applicants[applicant_id][year][0]
        if changes.pop(response_id, None) is None:
            changes[response_id] = response_id, key[0], applicant_id, year, None, True

    for pdf in parts:
        columns = (
            "applicant_id",
            "app_year",
            "response_id",
            "digest",
            "answer",
            "crowded",
        )
        for applicant_id, year, response_id, digest, answer, has_conflict in zip(
            *(pdf[c] for c in columns)
        ):
            if (responses_by_year := applicants.setdefault(applicant_id, {})) is None:
                continue
            if has_conflict or (
                year in responses_by_year and responses_by_year[year][1] != digest
            ):
                for stored_year in responses_by_year:
                    retract_response(applicant_id, stored_year)
                applicants[applicant_id] = None
            elif (
                year not in responses_by_year
                or response_id < responses_by_year[year][0]
            ):
                if year in responses_by_year:
                    retract_response(applicant_id, year)
                responses_by_year[year] = response_id, digest
                changes[response_id] = (
                    response_id,
                    key[0],
                    applicant_id,
                    year,
                    answer,
                    False,
                )
    state.update((pickle.dumps(applicants),))
    if changes:
        yield pd.DataFrame(changes.values(), columns=_parse_field_names(CHANGE_SCHEMA))


def compute_processed_changes(submissions: DataFrame) -> DataFrame:
    """Compute the processed table's changelog from submissions, marking retractions ``deleted``."""
    applications = submissions.where(IS_APPLICATION).select(
        "response_id",
        *APPLICATION_KEY,
        unhex("digest").alias("digest"),
        clean_answer("essay").alias("answer"),
        expr(f"applicant_id div {APPLICANTS_PER_STATE_KEY} AS entry"),
    )
    schema = applications.schema.toNullable().add("crowded", "boolean")
    deduplicated = applications.mapInArrow(_deduplicate_applications, schema)
    key = ["data_split", "entry"]
    return _apply_with_state(
        deduplicated, key, _update_applicant_state, CHANGE_SCHEMA, "applicants binary"
    )
