"""End-to-end tests for multi-stage jobs and for stages chained through an output directory."""

import csv
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests import plain_text
from tests.plain_models import ReferenceModel, reference_dictionary
from tests.plain_text import ReferencePhraser, get_raw_essays, words
from tests.support import as_tuples, assert_rows_equal, report, versions
from themeloom.plans import (
    phrasing,
    scoring,
    training,
    updating,
)
from themeloom.sources.models import load_model, load_phrases
from themeloom.sources.store import Store


def reference_phrased_applications(phraser, exports):
    """Clean the exports together and return (id, year, phrased answer) per valid application."""
    applications = {
        (int(raw_id), int(year), raw_id, raw_year, essay)
        for export in exports
        for status, raw_id, raw_year, essay, year in plain_text.reference_parse_export(
            export
        )[1]
        if status == "good"
    }
    key_counts = Counter(application[:2] for application in applications)
    excluded = {applicant for (applicant, _), count in key_counts.items() if count > 1}
    return [
        (
            applicant,
            year,
            phraser.phrase(
                phraser.sentences(plain_text.reference_repair_text(essay)),
                *phraser.saved,
            ),
        )
        for applicant, year, _, _, essay in applications
        if applicant not in excluded and not plain_text.is_placeholder(essay)
    ]


def write_export(path, essays):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="") as file:
        rows = [(key, 2024, essay) for key, essay in essays.items()]
        csv.writer(file).writerows([("Applicant ID", "App Year", "Motive"), *rows])
    return str(path)


def test_export_files_are_scored_independently(spark, data, folder, output):
    folder.copy(
        data, "term_rules", "word_lists", "saved_phrases", "saved_models", "saved_terms"
    )
    exports = data.rows("export_files", data_split="inference")
    largest_export = max(exports, key=lambda row: len(row["csv_text"] or ""))
    exports.append({**largest_export, "file_id": -77})
    folder.write(
        "export_files", exports + data.rows("export_files", data_split="training")
    )
    phraser = ReferencePhraser(data)
    model = ReferenceModel(data)
    expected = [
        (export["file_id"], applicant, year, *model.score(text))
        for export in exports
        for applicant, year, text in reference_phrased_applications(phraser, [export])
    ]
    assert_rows_equal(scoring.score_export_files(spark, folder.path, output), expected)
    totals = Counter(row[0] for row in expected)
    (version_dir,) = versions(output, "inference/topic_weights_lda20_exports")
    written_counts = {
        int(path.parent.name.partition("=")[2]): len(path.read_text().splitlines()) - 1
        for path in version_dir.glob("file_name=*/file_id=*/*.csv")
    }
    report_rows = report(output, "inference/reports/dominant_topics_by_file")
    counts_by_file = {
        export["file_id"]: totals[export["file_id"]] for export in exports
    }
    assert written_counts == totals and 0 in counts_by_file.values()
    assert {
        int(row["file_id"]): int(row["total"]) for row in report_rows
    } == counts_by_file
    assert_rows_equal(
        scoring.score_export_files(spark, folder.path, phrased=output), expected
    )


def test_documents_are_rescored_after_an_update_from_exports(spark, data, output):
    old_model = ReferenceModel(data)
    new_model = ReferenceModel(data)
    exports = data.rows("export_files", data_split="inference")
    new_model.update(
        [
            text
            for *_, text in reference_phrased_applications(
                ReferencePhraser(data), exports
            )
        ]
    )
    expected = []
    for row in data.rows("phrased_docs"):
        _, weights, topic = new_model.score(row["phrased_text"])
        expected.append(
            (row["doc_id"], old_model.score(row["phrased_text"])[2], topic, weights)
        )
    assert_rows_equal(
        updating.update_and_rescore(spark, data.path, output), expected, 1e-7
    )
    version = load_model(spark, output).version
    assert len(
        report(output, f"inference/topic_weights_{version}_phrased_docs")
    ) == len(expected)
    topic_counts = report(output, "inference/reports/dominant_topics_by_version")
    assert Counter(row["version"] for row in topic_counts) == {"lda20": 20, version: 20}


@pytest.mark.parametrize(
    "job", [scoring.score_export_files, updating.update_and_rescore]
)
def test_missing_file_or_topic_count_raises(spark, data, tmp_path, job):
    with pytest.raises(FileNotFoundError, match="nowhere.csv"):
        job(spark, data.path, csv_files=[str(tmp_path / "nowhere.csv")])
    with pytest.raises(ValueError, match="num_topics"):
        job(spark, data.path, num_topics=None)


def test_every_answer_column_is_scored_with_its_own_models(spark, data, output):
    rows = scoring.score_all_answer_columns(
        spark, data.path, output, prefix="all_"
    ).collect()
    phraser = ReferencePhraser(data)
    for column in ("resp_remarks", "resp_obstacle", "resp_motive"):
        learned = as_tuples(load_phrases(spark, data.path, output, f"all_{column}"))
        phrases = [
            {row[1:4] for row in learned if row[0] == pass_no} for pass_no in (1, 2)
        ]
        training_rows = as_tuples(
            Store(spark, output).load(f"training/all_{column}/phrased")
        )
        vocab, expected = reference_dictionary([text for _, text in training_rows]), {}
        for row in data.rows("responses", data_split="inference"):
            if row[column] is not None and not plain_text.is_placeholder(row[column]):
                text = phraser.phrase(
                    phraser.sentences(plain_text.reference_repair_text(row[column])),
                    *phrases,
                )
                expected[row["response_id"]] = text, sum(
                    term in vocab for term in words(text)
                )
        column_rows = [row for row in rows if row.answer_column == column]
        assert {
            row.response_id: (row.phrased_text, row.known_terms) for row in column_rows
        } == expected
        assert all((row.topic_weights is None) == (not vocab) for row in column_rows)
    overlaps = [
        (
            a.dominant_topic == b.dominant_topic,
            len(vocab.keys() & words(a[2]) & {*words(b[2])}),
        )
        for a, b in combinations([row for row in column_rows if row.known_terms], 2)
    ]
    assert np.mean([n for same, n in overlaps if same]) > 1.5 * np.mean(
        [n for _, n in overlaps]
    )
    rerun_options = dict(models=output, prefix="all_", columns=["resp_motive"])
    assert_rows_equal(
        scoring.score_all_answer_columns(spark, data.path, **rerun_options), column_rows
    )


def test_phrasing_respects_matching_options_and_answer_column(spark, folder):
    row = dict(response_id=1, applicant_id=1, app_year="2024", data_split="inference")
    folder.write("responses", [{**row, "resp_remarks": "US helps us with USB"}])
    folder.write("term_rules", [dict(rule_no=3, find_text="US", put_text="states")])
    for table in ("word_lists", "saved_phrases"):
        folder.write(table, [])

    def run_phrasing(**options):
        job = phrasing.phrase_inference_responses
        return (
            job(spark, folder.path, column="resp_remarks", **options)
            .first()
            .phrased_text
        )

    assert run_phrasing() == "states helps states with usb"
    assert run_phrasing(exact_case=[3]) == "states helps us with usb"
    assert (
        run_phrasing(ignore_case=False, whole_words=False)
        == "states helps us with statesb"
    )
