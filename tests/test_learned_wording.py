"""Tests for phrasing with learned names and lemmas. Added essays and words are synthetic."""

import unicodedata

import numpy as np
import pytest
import regex

from tests.plain_text import ReferencePhraser, get_raw_essays
from tests.support import DataFolder, as_tuples, assert_rows_equal
from tests.test_unlisted_words import get_annotated_spans
from themeloom.operators.learned_wording import extend_lemmas
from themeloom.operators.lemmas import lemmatize
from themeloom.operators.names import build_name_table
from themeloom.operators.side_table import SideTable
from themeloom.plans import phrasing
from themeloom.runtime import create_small_df
from themeloom.sources.models import (
    load_word_usage_and_tagger,
    get_model_store,
    get_phrases_dataset_name,
)
from themeloom.sources.store import Store

RESUBMITTED_ID_OFFSET = 10**15


def with_ligatures(text):
    return unicodedata.normalize("NFD", text).replace("fi", "ﬁ").replace("o", "ｏ")


@pytest.fixture(scope="module")
def run(spark, data, tmp_path_factory):
    """Resubmit training essays for inference and return the phrased rows and saved sentences."""
    folder = DataFolder(tmp_path_factory.mktemp("data"))
    output = tmp_path_factory.mktemp("output")
    folder.copy(data, "responses", "term_rules", "word_lists")
    training_ids = {
        row["response_id"] for row in data.rows("responses", data_split="training")
    }
    resubmitted_rows = [
        dict(
            response_id=RESUBMITTED_ID_OFFSET + key,
            applicant_id=RESUBMITTED_ID_OFFSET + key,
            resp_motive=with_ligatures(text),
        )
        for key, text in get_raw_essays(data).items()
        if key in training_ids and 0 < key < RESUBMITTED_ID_OFFSET and len(text) > 100
    ]
    inference_fields = dict(app_year="2024", data_split="inference")
    folder.write("responses", [row | inference_fields for row in resubmitted_rows])
    rows = as_tuples(
        phrasing.phrase_with_learned_wording(spark, folder.path, str(output))
    )
    sentences_df = Store.open(spark, output).load(
        "training/resp_motive/unigram_sentences"
    )
    return rows, as_tuples(
        sentences_df.select("response_id", "rewritten", "sentence_lines")
    )


def test_inference_terms_match_training_terms_across_unicode_variants(run):
    phrased = {key: text for key, *_, text in run[0]}
    pairs = [
        (phrased[key], phrased[RESUBMITTED_ID_OFFSET + key])
        for key in phrased
        if RESUBMITTED_ID_OFFSET + key in phrased
    ]
    assert len(phrased) == len(run[0]) and len(pairs) > 100
    assert [pair for pair in pairs if pair[0] != pair[1]] == []


def test_most_unlisted_names_are_merged_into_one_token(data, run):
    essays = get_raw_essays(data)
    annotated_spans = get_annotated_spans(data)
    listed_names = {name.lower() for name in ReferencePhraser(data).names}
    merged_flags = []
    for key, rewritten, _ in run[1]:
        for name in {essays[key][start:end] for start, end in annotated_spans[key]}:
            if (
                regex.fullmatch(r"\p{Lu}\w+( \p{Lu}\w+)+", name)
                and name.lower() not in listed_names
            ):
                merged_flags.append(name.replace(" ", "_") in rewritten)
    assert len(merged_flags) > 100 and np.mean(merged_flags) > 0.5


def test_inferred_lemmas_only_shorten_unlisted_forms_and_reduce_vocabulary(data, run):
    reference, pairs = ReferencePhraser(data), set()
    for _, rewritten, lines in run[1]:
        reference_lemmas = [
            lemma for sentence in reference.lemmatize(rewritten) for lemma in sentence
        ]
        pairs.update(zip(reference_lemmas, " ".join(lines).split(), strict=True))
    changed = {(before, after) for before, after in pairs if before != after}
    assert all(not reference.lemmas.get(form) and form.isalpha() for form, _ in changed)
    assert (
        np.mean(
            [lemma == regex.sub("(s|ed|ing)$", "", form) for form, lemma in changed]
        )
        > 0.99
    )
    assert len({after for _, after in pairs}) < len({before for before, _ in pairs})


def test_names_and_compounds_keep_suffixes_without_broadcasting(
    spark, little_broadcast
):
    rows = [
        *((f"{word}s", word) for word in ("cat", "dog", "cup", "pen")),
        ("owls", None),
    ]
    lemmas = SideTable.of(create_small_df(spark, rows, "entry string, lemma string"))
    names = build_name_table(create_small_df(spark, [("Paris",)], "name string"))
    essays = ["Birds, owls as cats. Paris Twin_Peaks b52s", ""]
    texts_df = create_small_df(spark, zip(essays), "text string")
    sentences_df = lemmatize(texts_df, extend_lemmas(lemmas, texts_df, names))
    assert_rows_equal(
        sentences_df, [(["bird owl as cat", "paris twin_peaks b52s"],), ([],)]
    )


def test_learned_wording_is_not_loaded_for_phrases_trained_without_it(
    spark, data, output
):
    model_store = get_model_store(Store.open(spark, output))
    phrases_df = create_small_df(spark, [], "pass_no int")
    model_store.save(get_phrases_dataset_name(1), phrases_df, learned_wording=True)
    model_store.save(get_phrases_dataset_name(1), phrases_df, learned_wording=False)
    assert [
        load_word_usage_and_tagger(spark, folder)
        for folder in (output, data.path, None)
    ] == [None] * 3
