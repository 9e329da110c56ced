"""Text preprocessing jobs for raw essays: spelling normalization, named entities and lemmas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from themeloom.functions.parsing import parse_year
from themeloom.operators import name_tagger, names, recognizer, spelling
from themeloom.operators.cleaning import select_answers, get_distinct_answers
from themeloom.operators.inflection import (
    Inflections,
    get_inflection_examples,
    evaluate_holdout_accuracy,
)
from themeloom.operators.lemmas import count_forms, lemmatize, explode_sentences
from themeloom.operators.segmenter import (
    Segmenter,
    learn_segmenter,
    restore_sentence_ends,
)
from themeloom.operators.unicode_forms import normalize_unicode
from themeloom.runtime import materialize, run_in_parallel
from themeloom.sources.lines import save_lines
from themeloom.sources.models import get_model_store, open_model_store
from themeloom.sources.resources import Language
from themeloom.sources.store import Store
from themeloom.sources.tables import INFERENCE, MAIN_ANSWER_COLUMN, TRAINING, load_table


def _load_essays(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    responses = load_table(spark, data_dir, "responses")
    filtered_df = (
        responses if split is None else responses.filter(col("data_split") == split)
    )
    return get_distinct_answers(filtered_df, MAIN_ANSWER_COLUMN)


def normalize_terms(
    spark: SparkSession,
    data_dir: str,
    ignore_case: bool = True,
    whole_words: bool = True,
    exact_case: Sequence[int] = (),
) -> DataFrame:
    """Normalize the spelling of key terms and remove boilerplate, applying the rules in order.

    ``exact_case`` lists the rule numbers to match case-sensitively.
    """
    rules = Language(spark, data_dir, ignore_case, whole_words, exact_case).rules
    normalized_df = spelling.apply_in_order(_load_essays(spark, data_dir), rules)
    return normalized_df.withColumnRenamed("text", "normalized")


def normalize_terms_longest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize spelling with longest-match precedence so that no rule shadows another."""
    rules = Language(spark, data_dir).rules
    normalized_df = spelling.apply_longest_first(_load_essays(spark, data_dir), rules)
    return normalized_df.withColumnRenamed("text", "normalized")


def term_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per spelling rule and identify rules shadowed by earlier ones."""
    return spelling.count_hits(
        _load_essays(spark, data_dir), Language(spark, data_dir).rules
    )


def join_entity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each entity span from the external recognizer into a single token."""
    spans = load_table(spark, data_dir, "entity_spans")
    essays = select_answers(
        load_table(spark, data_dir, "responses"), MAIN_ANSWER_COLUMN
    )
    merged_df = names.merge_name_tokens(names.with_marked_spans(essays, spans))
    return merged_df.selectExpr("response_id", "spans_used", "text AS joined_text")


def find_listed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the spans of known names in the essays, preferring the longest match."""
    essays_with_spans = names.with_name_spans(
        _load_essays(spark, data_dir), Language(spark, data_dir).names
    )
    return essays_with_spans.select("response_id", inline("spans"))


def find_unlisted_names(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    passes: int = name_tagger.NUM_EPOCHS,
) -> DataFrame:
    """Train a tagger on occurrences of known names and tag names missing from the name list.

    Spans from the external recognizer are used only to report precision and recall, and do not
    affect the returned rows. The tagger's weights are also saved.
    """
    store = Store.open(spark, output)
    known_names = Language(spark, data_dir).names
    features = name_tagger.extract_word_features(
        _load_essays(spark, data_dir), known_names
    )
    model = name_tagger.train_tagger(features, passes)
    predictions = materialize(
        name_tagger.filter_unlisted_spans(
            name_tagger.tag_names(features, model), known_names
        )
    )
    reference_spans = load_table(spark, data_dir, "entity_spans")
    metrics = name_tagger.score_unlisted(
        predictions, features, reference_spans, known_names
    )
    run_in_parallel(
        spark,
        lambda: store.report("unlisted_names", metrics),
        lambda: get_model_store(store).save(
            "name_tagger", name_tagger.tagger_to_dataframe(spark, model)
        ),
    )
    return predictions


def normalize_unicode_with_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize essays to Unicode NFKC and realign the entity span offsets.

    This prevents ligatures, full-width characters and combining accents from producing distinct
    terms for the same word.
    """
    essays = select_answers(
        load_table(spark, data_dir, "responses"), MAIN_ANSWER_COLUMN
    )
    essays_with_spans = names.with_span_offsets(
        essays, load_table(spark, data_dir, "entity_spans")
    )
    return normalize_unicode(essays_with_spans).withColumnRenamed("text", "normalized")


def entity_mentions_by_year(
    spark: SparkSession, data_dir: str, num_names: int = 20
) -> DataFrame:
    """Rank the names that applicants mention most each year, as candidates for new rules."""
    responses = load_table(spark, data_dir, "responses")
    valid_year_df = responses.withColumn("app_year", parse_year("app_year")).filter(
        "app_year IS NOT NULL"
    )
    essays = get_distinct_answers(
        valid_year_df, MAIN_ANSWER_COLUMN, "applicant_id", "app_year"
    )
    return names.get_top_mentions(
        essays, load_table(spark, data_dir, "entity_spans"), num_names
    )


def lemma_sentences(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split essays into lemmatized sentences, removing punctuation, numbers and pronouns."""
    lemmatized_df = materialize(
        lemmatize(_load_essays(spark, data_dir), Language(spark, data_dir).lemmas)
    )
    sentences = explode_sentences(lemmatized_df, "response_id")
    save_lines(Store.open(spark, output), "sentence_lines", sentences, "line")
    return _to_token_lists(sentences)


def lemmatize_unlisted_forms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Learn inflection rules from the lemma list and predict lemmas for out-of-vocabulary forms.

    Saves ``word_lists`` with these forms added, as a replacement for the data directory's table,
    and reports the accuracy on held-out entries.
    """
    store = Store.open(spark, output)
    lemma_list = Language(spark, data_dir).lemma_list
    examples = get_inflection_examples(lemma_list)
    known_forms = lemma_list.filter("lemma IS NOT NULL")
    unknown_forms, inflections, _ = run_in_parallel(
        spark,
        lambda: materialize(
            count_forms(_load_essays(spark, data_dir)).join(
                known_forms, "entry", "anti"
            )
        ),
        lambda: Inflections.learn(examples),
        lambda: store.report("lemma_accuracy", evaluate_holdout_accuracy(examples)),
    )
    predictions = materialize(
        unknown_forms.join(inflections.guess(unknown_forms.select("entry")), "entry")
    )
    new_entries = predictions.selectExpr("'lemma' AS list_name", "entry", "lemma")
    unchanged_entries = load_table(spark, data_dir, "word_lists").join(
        new_entries, new_entries.columns[:2], "left_anti"
    )
    store.save("word_lists", unchanged_entries.unionByName(new_entries))
    return predictions.selectExpr("entry AS token", "occurrences", "lemma")


def lemma_sentences_learned_ends(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Split essays into lemmatized sentences without relying on punctuation.

    Sentence boundaries are predicted by a model, which is fitted on the training essays unless
    ``models`` points to the output directory of a previous run. Capitalized words in mid-sentence
    are treated as names and are not lemmatized.
    """
    if models:
        model_version = open_model_store(spark, models).current("segmenter")
    else:
        segmenter_df, unseen = learn_segmenter(_load_essays(spark, data_dir, TRAINING))
        model_version = get_model_store(Store.open(spark, output)).save(
            "segmenter", segmenter_df, unseen=unseen
        )
    segmenter = Segmenter(model_version.read(), model_version.notes["unseen"])
    segmented_df = restore_sentence_ends(_load_essays(spark, data_dir), segmenter)
    lemmatized_df = lemmatize(
        segmented_df, Language(spark, data_dir).lemmas, keep_names=True
    )
    return _to_token_lists(explode_sentences(lemmatized_df, "response_id"))


def _to_token_lists(sentences: DataFrame) -> DataFrame:
    return sentences.selectExpr("response_id", "sent_no", "split(line, ' ') AS lemmas")


def _train_recognizer(store: Store, data_dir: str) -> DataFrame:
    spans = load_table(store.spark, data_dir, "entity_spans")
    model_df = recognizer.learn_recognizer(
        _load_essays(store.spark, data_dir, TRAINING), spans
    )
    return get_model_store(store).save("name_recognizer", model_df).read()


def learn_name_recognizer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a named entity recognizer on the training essays' spans and tag the inference essays.

    Precision and recall are reported for the inference essays that have reference spans.
    """
    store = Store.open(spark, output)
    essays = _load_essays(spark, data_dir, INFERENCE)
    predictions = materialize(
        recognizer.recognize_names(essays, _train_recognizer(store, data_dir))
    )
    reference_spans = load_table(spark, data_dir, "entity_spans")
    store.report(
        "name_recognizer",
        recognizer.evaluate_predictions(predictions, essays, reference_spans),
    )
    return predictions.select("response_id", *names.SPAN_COLUMNS)


def mark_learned_names(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Apply the spelling rules, then tag people, places and organizations with their entity type.

    ``models`` is the output directory of ``learn_name_recognizer``. If omitted, a recognizer is
    trained first. Offsets refer to the normalized text.
    """
    if models:
        model_df = open_model_store(spark, models).load("name_recognizer")
    else:
        model_df = _train_recognizer(Store.open(spark, output), data_dir)
    normalized_df = spelling.apply_in_order(
        _load_essays(spark, data_dir), Language(spark, data_dir).rules
    )
    return recognizer.recognize_names(normalized_df, model_df)
