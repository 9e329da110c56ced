"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows_equal
from themeloom.operators.cleaning import (
    build_application_ledger,
    get_valid_applications,
)
from themeloom.operators.side_table import SideTable
from themeloom.plans import answers, cleaning, dictionary, phrasing, scoring, wording
from themeloom.runtime import session_settings
from themeloom.sources import tables


@pytest.fixture
def plan_of(spark, data, capsys, monkeypatch):
    """Return a function that explains a job as if its input were large enough to skip repartitioning."""
    monkeypatch.setattr(tables, "SPLITTABLE_BYTES_PER_CORE", 0)

    def explain(job):
        job(spark, data.path).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job", [dictionary.bag_of_words_new, scoring.sparse_topic_weights]
)
def test_per_document_jobs_do_not_shuffle(plan_of, job):
    assert "Exchange" not in plan_of(job)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(dictionary.bag_of_words_new)
    assert "EqualTo(data_split,inference)" in plan
    assert (
        "ReadSchema: struct<doc_id:bigint,data_split:string,phrased_text:string>"
        in plan
    )


@pytest.mark.parametrize(
    "job",
    [
        cleaning.removal_report,
        cleaning.multi_applicant_report,
        answers.answer_length_features,
        answers.approx_length_quantiles,
    ],
)
def test_reports_do_not_shuffle_essay_text(plan_of, job):
    shuffles = [node for node in plan_of(job).split("\n\n") if ") Exchange\n" in node]
    assert shuffles
    assert not any("resp_motive#" in node or "essay#" in node for node in shuffles)


def cleaned_table(spark, data_dir):
    submissions_df = tables.load_submissions(spark, data_dir)
    return get_valid_applications(
        submissions_df, build_application_ledger(submissions_df)
    )


@pytest.mark.parametrize("job", [cleaned_table, wording.join_entity_spans])
def test_essays_are_shuffled_once(spark, plan_of, job):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        shuffles = [
            node for node in plan_of(job).split("\n\n") if ") Exchange\n" in node
        ]
    # During deduplication, the text column appears in the plan as 'first'.
    text_shuffles = [
        s for s in shuffles if re.search(r"\b(resp_motive|essay|text|first)#", s)
    ]
    assert len(text_shuffles) == 1 < len(shuffles)


def test_large_model_pass_shuffles_only_weights(spark, little_broadcast, capsys):
    terms = SideTable.of(
        spark.range(100).selectExpr("id AS token_id", "array(1D) AS weights")
    )
    bags_df = spark.range(1_000).selectExpr(
        "array(id % 100) AS token_ids", "array(1) AS counts"
    )
    no_broadcast = session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    with no_broadcast, terms.prepared(bags_df) as corpus:
        join_keys = "token_id", col("token_ids")
        result_df = terms.map(
            corpus, lambda batches, _: batches, bags_df.schema, *join_keys
        )
        result_df.explain()
        assert_rows_equal(result_df, bags_df)
    nodes, cache_depth = [], None
    for line in capsys.readouterr().out.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if cache_depth is None or depth <= cache_depth:
            cache_depth = depth if "InMemoryRelation" in line else None
            nodes.append(line)
    shuffle_indices = [i for i, node in enumerate(nodes) if "Exchange" in node]
    bags_scan_index, keys_scan_index = (
        i for i, node in enumerate(nodes) if "InMemoryTableScan" in node
    )
    assert "token_ids" in nodes[bags_scan_index] and len(shuffle_indices) == 2
    assert bags_scan_index < shuffle_indices[0] < keys_scan_index < shuffle_indices[1]


def test_inference_phrasing_uses_a_single_map_in_arrow(
    spark, data, monkeypatch, capsys
):
    phrase_documents = phrasing.phrase_documents

    def phrase_and_explain(*args):
        documents_df = phrase_documents(*args)
        documents_df.explain()
        return documents_df

    monkeypatch.setattr(phrasing, "phrase_documents", phrase_and_explain)
    phrasing.phrase_inference_responses(spark, data.path)
    assert capsys.readouterr().out.count("MapInArrow") == 1
