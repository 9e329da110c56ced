"""Jobs that turn essays into phrased documents, the input of every topic model.

Saved datasets are named by ``prefix`` and the answer ``column``. ``ignore_case``, ``whole_words``
and ``exact_case`` are the options of ``normalize_terms``.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from themeloom.functions.text import has_words, is_placeholder, repair_text, word_count
from themeloom.operators import name_tagger
from themeloom.operators.cleaning import get_distinct_answers
from themeloom.operators.learned_wording import (
    merge_names_and_lemmatize,
    prepare_essays,
)
from themeloom.operators.lemmas import lemmatize, explode_sentences
from themeloom.operators.lengths import (
    MIN_LENGTH_QUANTILE,
    answer_columns,
    compute_length_cutoff,
)
from themeloom.operators.names import merge_name_tokens, respell_with_name_spans
from themeloom.operators.phrase_joining import (
    join_phrases,
    phrase_documents,
    build_phrase_table,
)
from themeloom.operators.phrase_mining import (
    MIN_COUNT,
    THRESHOLD,
    Counts,
    accept_phrases,
)
from themeloom.operators.side_table import SideTable
from themeloom.plans.cleaning import process_submissions
from themeloom.runtime import materialize, run_in_parallel, materialize_as_parquet
from themeloom.sources.lines import save_lines
from themeloom.sources.models import (
    WORD_USAGE,
    WORDING_TAGGER,
    load_phrases,
    load_word_usage_and_tagger,
    get_model_store,
    get_phrases_dataset_name,
)
from themeloom.sources.processed import load_processed
from themeloom.sources.resources import Language
from themeloom.sources.store import Store
from themeloom.sources.tables import (
    INFERENCE,
    MAIN_ANSWER_COLUMN,
    TRAINING,
    load_all_answers,
    load_documents,
    load_submissions,
    load_table,
    get_table_path,
)

log = logging.getLogger(__name__)

# Sentence dataset names: before phrase joining, then after each pass.
_SENTENCE_STAGES = ("unigram_sentences", "bigram_sentences", "trigram_sentences")


@dataclass(frozen=True)
class PhrasingPipeline:
    """Phrasing pipeline for one answer column. Each step saves its result so a run can resume.

    With ``learn_wording``, training also detects names and lemmas missing from the word lists.
    """

    store: Store
    language: Language
    min_count: int = MIN_COUNT
    threshold: float = THRESHOLD
    name: str = MAIN_ANSWER_COLUMN
    split: str = TRAINING
    learn_wording: bool = False

    @property
    def texts(self) -> Store:
        """The store for the sentences and documents of this split and name."""
        return self.store / f"{self.split}/{self.name}"

    def to_sentences(self, answers: DataFrame) -> DataFrame:
        """Apply rules and merge names in ``text``, copy it to ``rewritten`` and lemmatize it."""
        language = self.language.preloaded()
        rewritten = merge_name_tokens(
            respell_with_name_spans(answers, language.rules, language.names)
        )
        return lemmatize(
            rewritten.withColumn("rewritten", col("text")), language.lemmas
        )

    def _sentences_with_new_tagger(self, answers: DataFrame) -> DataFrame:
        model_store = get_model_store(self.store, self.name)
        language = self.language.preloaded()
        essays = prepare_essays(answers, language.rules, language.names)
        usage = model_store.stage(WORD_USAGE, lambda: name_tagger.count_usage(essays))
        features = name_tagger.extract_features_from_spans(
            essays, SideTable.of(usage.read())
        )

        def fit_tagger() -> DataFrame:
            return name_tagger.tagger_to_dataframe(
                model_store.spark, name_tagger.train_tagger(features)
            )

        tagger = name_tagger.tagger_from_dataframe(
            model_store.stage(WORDING_TAGGER, fit_tagger).read()
        )
        return merge_names_and_lemmatize(
            features, tagger, language.lemmas, language.names
        )

    def _sentences_as_trained(
        self, answers: DataFrame, models: str | None
    ) -> DataFrame:
        usage_and_tagger = load_word_usage_and_tagger(
            self.store.spark, models, self.name
        )
        if usage_and_tagger is None:
            return self.to_sentences(answers)
        (usage, tagger), language = usage_and_tagger, self.language.preloaded()
        essays = prepare_essays(answers, language.rules, language.names)
        features = name_tagger.extract_features_from_spans(essays, usage)
        return merge_names_and_lemmatize(
            features, tagger, language.lemmas, language.names
        )

    def learn(self, sentences: DataFrame, pass_no: int) -> DataFrame:
        """Train and save the phrase model for one pass."""

        def mine_phrases() -> DataFrame:
            counts = Counts.of(sentences, self.language.connectors, self.min_count)
            accepted = accept_phrases(counts, self.min_count, self.threshold)
            return accepted.select(lit(pass_no).alias("pass_no"), "*")

        model_store = get_model_store(self.store, self.name)
        dataset_name = get_phrases_dataset_name(pass_no)
        return model_store.stage(
            dataset_name, mine_phrases, learned_wording=self.learn_wording
        ).read()

    def join(self, sentences: DataFrame, phrases: DataFrame, pass_no: int) -> DataFrame:
        """Join tokens into phrases for one pass and save the resulting sentences."""

        def apply_phrases() -> DataFrame:
            phrase_table = build_phrase_table(phrases)
            return join_phrases(
                sentences, phrase_table, self.language.connectors, [pass_no]
            )

        joined = self.texts.stage(_SENTENCE_STAGES[pass_no], apply_phrases).read()
        _log_sample_sentences(_SENTENCE_STAGES[pass_no], joined)
        return joined

    def to_documents(
        self, sentences: DataFrame, phrases: DataFrame, expected: int
    ) -> DataFrame:
        """Save the phrased table and its terms; fail if the row count differs from ``expected``."""
        connectors = self.language.connectors
        stop_words = self.language.stop_words
        documents = phrase_documents(
            sentences, build_phrase_table(phrases), connectors, stop_words
        )
        phrased = self.texts.save("phrased", documents, expected_rows=expected).read()
        save_lines(self.texts, "term_lines", phrased, "phrased_text")
        return phrased

    def finish(
        self, sentences: DataFrame, first_pass_phrases: DataFrame, expected: int
    ) -> DataFrame:
        """Apply the first phrase model, train the second and build the phrased documents."""
        bigram_sentences = self.join(sentences, first_pass_phrases, pass_no=1)
        second_pass_phrases = self.learn(bigram_sentences, pass_no=2)
        all_phrases = first_pass_phrases.unionByName(
            second_pass_phrases, allowMissingColumns=True
        )
        phrased, _ = run_in_parallel(
            self.store.spark,
            lambda: self.to_documents(sentences, all_phrases, expected),
            lambda: self.join(bigram_sentences, second_pass_phrases, pass_no=2),
        )
        return phrased

    def cleaned_answers(
        self, processed: str | None, column: str = MAIN_ANSWER_COLUMN
    ) -> DataFrame:
        """Load the split's answers as ``text`` from ``processed``; if unset, run cleaning first."""
        spark = self.store.spark
        if not processed:
            submissions = load_submissions(
                spark, self.language.data_dir, self.split, column
            )
            process_submissions(self.texts, submissions)
        source = Store.open(spark, processed or self.texts.root)
        answers = load_processed(source, self.split, spread=True).drop("data_split")
        return answers.filter("answer IS NOT NULL").withColumnRenamed("answer", "text")

    def apply(self, answers: DataFrame, models: str | None) -> DataFrame:
        """Apply the saved phrases to every answer, without length filtering or training.

        If the phrases were trained with a name tagger, the same tagger is applied.
        """
        phrases = load_phrases(
            self.store.spark, self.language.data_dir, models, self.name
        )
        # Materialize to end the stage: each Python step in a stage needs its own worker per core.
        sentences = materialize_as_parquet(
            self._sentences_as_trained(answers, models).drop("rewritten")
        )
        return self.to_documents(sentences, phrases, answers.count())

    def train(
        self, answers: DataFrame, shortest: float = MIN_LENGTH_QUANTILE
    ) -> DataFrame:
        """Drop the shortest answers, then train both phrase models on ``text`` and apply them."""
        unigrams = self.texts.finished(_SENTENCE_STAGES[0])
        if unigrams is None:
            cutoff = compute_length_cutoff(answers, word_count("text"), shortest)
            self.texts.report_figures("length_cut", **cutoff._asdict())
            split_sentences = (
                self._sentences_with_new_tagger
                if self.learn_wording
                else self.to_sentences
            )
            sentences = split_sentences(
                answers.filter(has_words("text", cutoff.min_words))
            )
            unigrams = self.texts.save(
                _SENTENCE_STAGES[0], sentences, expected_rows=cutoff.kept
            )
        sentences = unigrams.read().drop("rewritten")
        _log_sample_sentences(_SENTENCE_STAGES[0], sentences)
        first_pass_phrases, _ = run_in_parallel(
            self.store.spark,
            lambda: self.learn(sentences, pass_no=1),
            lambda: save_lines(
                self.texts, "rewritten_lines", unigrams.read(), "rewritten"
            ),
        )
        return self.finish(sentences, first_pass_phrases, unigrams.rows)


def _log_sample_sentences(stage: str, sentences: DataFrame) -> None:
    """Log sentences 11 to 20, ordered by the first column and sentence number."""
    if log.isEnabledFor(logging.INFO):
        key_col = sentences.columns[0]
        sample = (
            explode_sentences(sentences, key_col)
            .orderBy(key_col, "sent_no")
            .offset(10)
            .limit(10)
        )
        log.info("%s\n%s", stage, "\n".join(row.line for row in sample.collect()))


def load_phrased_documents(
    spark: SparkSession,
    tables: str,
    split: str,
    phrased: str | None,
    name: str = MAIN_ANSWER_COLUMN,
) -> DataFrame:
    """Load a split's phrased table from output folder ``phrased``, or else data folder ``tables``.

    The first column is ``doc_id``: the response ID or, for exports, a hash of the key columns.
    """
    if not phrased:
        return load_documents(spark, tables, split)
    documents = Store.open(spark, phrased).load(f"{split}/{name}/phrased")
    key_cols = documents.drop("phrased_text").columns
    doc_id = col("response_id") if "response_id" in key_cols else xxhash64(*key_cols)
    return documents.select(doc_id.alias("doc_id"), "*")


def get_valid_answers(responses: DataFrame, split: str, column: str) -> DataFrame:
    """Return a split's deduplicated, non-placeholder ``column`` answers as repaired ``text``."""
    filtered = responses.filter((col("data_split") == split) & ~is_placeholder(column))
    return materialize(
        get_distinct_answers(filtered, column).withColumn("text", repair_text("text"))
    )


def phrase_training_responses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    processed: str | None = None,
    min_count: int = MIN_COUNT,
    threshold: float = THRESHOLD,
    shortest: float = MIN_LENGTH_QUANTILE,
    prefix: str = "",
    column: str = MAIN_ANSWER_COLUMN,
    ignore_case: bool = True,
    whole_words: bool = True,
    exact_case: Sequence[int] = (),
    learn_wording: bool = False,
) -> DataFrame:
    """Train phrase models on the training essays and return the phrased documents.

    ``processed`` is the output folder of a cleaning job. If omitted, cleaning runs first.
    ``shortest`` is the fraction of essays to drop as too short or, if >= 1, the minimum word count.
    ``learn_wording`` handles words missing from the lists; see ``phrase_with_learned_wording``.
    """
    language = Language(spark, data_dir, ignore_case, whole_words, exact_case)
    store = Store.open(spark, output)
    name = prefix + column
    pipeline = PhrasingPipeline(
        store, language, min_count, threshold, name, learn_wording=learn_wording
    )
    return pipeline.train(pipeline.cleaned_answers(processed, column), shortest)


def phrase_inference_responses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: str | None = None,
    processed: str | None = None,
    prefix: str = "",
    column: str = MAIN_ANSWER_COLUMN,
    ignore_case: bool = True,
    whole_words: bool = True,
    exact_case: Sequence[int] = (),
) -> DataFrame:
    """Apply the saved phrases to new essays so that their terms match the trained dictionary."""
    language = Language(spark, data_dir, ignore_case, whole_words, exact_case)
    pipeline = PhrasingPipeline(
        Store.open(spark, output), language, name=prefix + column, split=INFERENCE
    )
    return pipeline.apply(pipeline.cleaned_answers(processed, column), models)


def phrase_with_learned_wording(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    processed: str | None = None,
    prefix: str = "",
    column: str = MAIN_ANSWER_COLUMN,
    ignore_case: bool = True,
    whole_words: bool = True,
    exact_case: Sequence[int] = (),
) -> DataFrame:
    """Phrase both splits, normalizing unlisted names and word forms to avoid fragmented terms.

    Essays are normalized to Unicode NFKC. A tagger fitted on the training essays marks names
    missing from the word lists, and suffix rules lemmatize unlisted forms. Inference essays are
    not used for training: they are phrased with the saved models, as in any job that receives
    ``output`` as its ``models``.
    """
    language = Language(spark, data_dir, ignore_case, whole_words, exact_case)
    training_pipeline = PhrasingPipeline(
        Store.open(spark, output), language, name=prefix + column, learn_wording=True
    )
    inference_pipeline = replace(training_pipeline, split=INFERENCE)
    training_docs, inference_answers = run_in_parallel(
        spark,
        lambda: training_pipeline.train(
            training_pipeline.cleaned_answers(processed, column)
        ),
        lambda: inference_pipeline.cleaned_answers(processed, column),
    )
    docs_by_split = {
        TRAINING: training_docs,
        INFERENCE: inference_pipeline.apply(
            inference_answers, training_pipeline.store.root
        ),
    }
    key_cols = training_docs.drop("phrased_text").columns
    split_dfs = (
        documents.select(*key_cols, lit(split).alias("data_split"), "phrased_text")
        for split, documents in docs_by_split.items()
    )
    return reduce(DataFrame.union, split_dfs)


def phrase_all_answer_columns(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    prefix: str = "",
    columns: Sequence[str] = (),
    ignore_case: bool = True,
    whole_words: bool = True,
    exact_case: Sequence[int] = (),
) -> DataFrame:
    """Phrase the training answers of every answer column, with separate models per column."""
    store = Store.open(spark, output)
    responses = load_all_answers(spark, data_dir)
    language = Language(
        spark, data_dir, ignore_case, whole_words, exact_case
    ).preloaded()

    def phrase_column(column: str) -> DataFrame:
        pipeline = PhrasingPipeline(store, language, name=prefix + column)
        phrased = pipeline.train(get_valid_answers(responses, TRAINING, column))
        return phrased.select(
            "response_id", lit(column).alias("answer_column"), "phrased_text"
        )

    steps = (
        partial(phrase_column, column)
        for column in columns or answer_columns(responses)
    )
    return reduce(DataFrame.unionByName, run_in_parallel(spark, *steps))


def resume_phrasing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume a phrasing run from its saved sentences and first-pass phrase model.

    Rerunning with the same output folder repeats only the incomplete steps.
    """
    sentences = load_table(spark, data_dir, "sentence_docs", spread=True).drop(
        "app_year"
    )
    first_pass_phrases = load_table(spark, data_dir, "saved_phrases").filter(
        "pass_no = 1"
    )
    input_tables = ("sentence_docs", "saved_phrases", "word_lists")
    store = Store.open(spark, output).restartable(
        [get_table_path(data_dir, name) for name in input_tables]
    )
    pipeline = PhrasingPipeline(store, Language(spark, data_dir))
    return pipeline.finish(sentences, first_pass_phrases, expected=sentences.count())
