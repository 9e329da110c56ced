"""Fuzz tests that run jobs on seeded random input rich in edge cases. All data is synthetic."""

import random
from datetime import timedelta
from itertools import product

import pytest

from tests import plain_text
from tests.odd_rows import NEW_YEAR
from tests.plain_text import ReferencePhraser, get_essay_sentences, get_raw_essays
from tests.support import DataFolder, assert_rows_equal
from themeloom.plans import (
    answers,
    answers_sql,
    cleaning,
    cleaning_sql,
    phrases,
    phrases_sql,
    wording,
    wording_sql,
)

_TEXT_FRAGMENTS = [
    *"aaabNnAé7٣𠮷_-'.!?,\"\\#",
    *"     \t\n\r\x0b\x00\x1f\x85\xa0\u200b \u2019\u2014\u0301\ufeff",
    *["the_", "'s", "one", "it", "ab"],
]
_NAMES = ["a", "a a", "a b", "ab a", "-", "𠮷 a", "N."]
_TOKENS = ["x", "y", "z", "x_y", "of", "the"]


def _random_text(rng):
    return "".join(rng.choices(_TEXT_FRAGMENTS, k=rng.choice([0, 1, 2, 4, 8, 30])))


def _random_export(rng):
    def make_field():
        text = rng.choice([_random_text(rng), "12", "2,021.0"])
        needs_quotes = set(text) & set(',"\r\n') or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    header = rng.sample(["Applicant ID", "App Year", '"Motive"'], 3)
    records = [
        [make_field() for _ in range(rng.choice([0, 2, 3, 3, 3, 4]))] for _ in range(8)
    ]
    return rng.choice(["\n", "\r\n"]).join(map(",".join, [header, *records]))


@pytest.fixture(scope="module")
def jumble(spark, tmp_path_factory):
    rng = random.Random(7)
    folder = DataFolder(tmp_path_factory.mktemp("jumble"))
    responses = [
        {
            "response_id": n,
            "applicant_id": rng.randrange(2_500),
            "app_year": rng.choice(["2021", "2,021", "2022", "22"]),
            "data_split": rng.choice(["training", "inference"]),
            "resp_motive": rng.choice(
                [_random_text(rng), _random_text(rng), "same essay"]
            ),
            "resp_remarks": rng.choice([_random_text(rng), None]),
            "submitted_at": NEW_YEAR + timedelta(days=rng.randint(-300, 600)),
        }
        for n in range(9_000)
    ]
    folder.write("responses", responses + responses[::7])
    spans = [
        dict(start_char=rng.randint(-1, 9), end_char=n % 20) for n in range(20_000)
    ]
    span_rows = [dict(response_id=rng.randrange(9_000), spans=[span]) for span in spans]
    folder.write("entity_spans", span_rows)
    folder.write(
        "export_files",
        [dict(file_id=n, csv_text=_random_export(rng)) for n in range(500)],
    )

    lines = [" ".join(rng.choices(_TOKENS, k=n % 15)) for n in range(3_000)]
    essays = [
        dict(essay_id=n, app_year=2021, sentence_lines=lines[n::999])
        for n in range(999)
    ]
    folder.write("sentence_docs", essays)
    words = [*_TOKENS[:4], "x_x", "y_of_z", "x_y_z"]
    pairs = [
        dict(
            first_word=first, middle=middle, last_word=last, pass_no=pass_no, score=61.0
        )
        for first, last, middle, pass_no in product(
            words, words, ["", "of", "of the"], [1, 2]
        )
    ]
    folder.write("saved_phrases", rng.sample(pairs, len(pairs) // 2))
    folder.write("term_rules", [])
    folder.write("word_lists", [dict(list_name="name", entry=name) for name in _NAMES])
    folder.write(
        "word_lists", [dict(list_name="connector", entry=word) for word in _TOKENS[4:]]
    )
    lemmas = {"it": "-PRON-", "ab": "aa", "aa": "one"}
    folder.write(
        "word_lists",
        [dict(list_name="lemma", entry=e, lemma=lemmas[e]) for e in lemmas],
    )
    return folder


@pytest.mark.parametrize(
    "job, statement",
    [
        (cleaning.clean_responses, cleaning_sql.CLEAN_RESPONSES),
        (cleaning.removal_report, cleaning_sql.REMOVALS_BY_RULE),
        (cleaning.merge_response_batches, cleaning_sql.CHANGES_BY_BATCH),
        (cleaning.reload_processed_responses, cleaning_sql.TYPED_RESPONSES),
        (answers.repair_answer_text, answers_sql.REPAIRED_ESSAYS),
        (answers.export_document_lines, answers_sql.DOCUMENT_LINES),
        (wording.join_entity_spans, wording_sql.FUSED_ESSAYS),
        (wording.lemma_sentences, wording_sql.LEMMA_SENTENCES),
        (phrases.count_phrase_candidates, phrases_sql.PAIR_COUNTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_sql(spark, jumble, job, statement):
    assert_rows_equal(job(spark, jumble.path), jumble.sql(statement))


def test_read_export_files_matches_reference_csv_parser(spark, jumble):
    expected = [
        (export["file_id"], *fields)
        for export in jumble.rows("export_files")
        for status, *fields, _ in plain_text.reference_parse_export(export)[1]
        if status != "ragged"
    ]
    assert_rows_equal(cleaning.read_export_files(spark, jumble.path), expected)


def test_names_are_found_without_broadcasting(spark, jumble, little_broadcast):
    reference = ReferencePhraser(jumble)
    essays = get_raw_essays(jumble)
    expected = [
        (key, *span)
        for key, text in essays.items()
        for span in reference.find_names(text)
    ]
    assert_rows_equal(wording.find_listed_names(spark, jumble.path), expected)


def test_long_chains_of_overlapping_phrases(spark, jumble):
    reference, expected = ReferencePhraser(jumble), []
    for essay_id, sentences in get_essay_sentences(jumble).items():
        for sent_no, tokens in enumerate(sentences):
            if bigram_tokens := reference.join(tokens, reference.saved[0]):
                expected.append(
                    (
                        essay_id,
                        sent_no,
                        bigram_tokens,
                        reference.join(bigram_tokens, reference.saved[1]),
                    )
                )
    assert_rows_equal(phrases.apply_saved_phrases(spark, jumble.path), expected)
