"""Jobs that train, evaluate and save new topic models.

``phrased`` is the output directory of a phrasing job, used as training input instead of the
documents in the data directory. ``prefix`` is prepended to the answer ``column`` name to namespace
experiments. ``method`` is one of ``METHODS``, which correspond to the three ``train_lda_`` jobs.
"""

import math
import time
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, posexplode

from themeloom.operators.dictionary import NO_BELOW, corpus_frequencies
from themeloom.operators.topic_chunks import train_in_chunks
from themeloom.operators.topic_model import (
    TopicModel,
    frequency_perplexity,
    predictive_perplexity,
)
from themeloom.operators.topic_terms import (
    compute_term_probabilities,
    get_top_term_lists,
    weight_rows,
)
from themeloom.operators.topic_training import (
    PASSES,
    SEED,
    train_by_assignment,
    train_variational,
)
from themeloom.plans.dictionary import Corpus, DictionaryLimits
from themeloom.plans.phrasing import PhrasingPipeline, load_phrased_documents
from themeloom.plans.quality import measure_models
from themeloom.runtime import (
    materialize,
    require_arguments,
    run_in_parallel,
    create_small_df,
)
from themeloom.sources.models import (
    NUM_TOPICS,
    list_models,
    load_model,
    get_model_store,
    read_model,
    save_model,
    get_topics_dataset_name,
)
from themeloom.sources.processed import PROCESSED
from themeloom.sources.resources import Language
from themeloom.sources.store import Store
from themeloom.sources.tables import (
    INFERENCE,
    MAIN_ANSWER_COLUMN,
    TRAINING,
    load_documents,
    get_table_path,
)

METHODS = ("variational", "assignment", "chunks")

_MODEL_SELECTION_SCHEMA = (
    "num_topics int, heldout_occurrences bigint, baseline_perplexity double, "
    "heldout_perplexity double, chosen boolean"
)


def _get_topic_count_range(min_topics: int, max_topics: int, step: int) -> range:
    require_arguments(min_topics=min_topics, max_topics=max_topics, step=step)
    if not 1 <= min_topics <= max_topics or step < 1:
        raise ValueError(
            f"no topic counts from {min_topics} to {max_topics} in steps of {step}"
        )
    return range(min_topics, max_topics + 1, step)


def _check_settings(topic_counts: Sequence[int], method: str = "variational") -> None:
    if not topic_counts or not all(count and count > 0 for count in topic_counts):
        raise ValueError(
            f"topic counts must be positive numbers, not {list(topic_counts)}"
        )
    if method not in METHODS:
        raise ValueError(f"the training method must be one of {', '.join(METHODS)}")


def _train(corpus: Corpus, num_topics: int, method: str) -> TopicModel:
    dictionary = corpus.dictionary.read()
    if method == "chunks":
        # Chunk assignment uses document IDs so that duplicate essays are spread across chunks.
        return train_in_chunks(corpus.documents.read(), dictionary, num_topics)[PASSES]
    trainer = {"variational": train_variational, "assignment": train_by_assignment}[
        method
    ]
    return trainer(corpus.bags, dictionary, num_topics)


def train_models(
    models: Store,
    corpus: Corpus,
    topic_counts: Sequence[int],
    method: str = "variational",
) -> list[TopicModel]:
    """Train one model per topic count, saving and reloading each as soon as it is trained.

    On restart, fully saved models are reused and only the remaining ones are trained.
    """

    def load_or_train(num_topics: int) -> TopicModel:
        version = models.finished(get_topics_dataset_name(num_topics))
        if version is None:
            version = save_model(models, _train(corpus, num_topics, method))
        return read_model(version)

    return run_in_parallel(
        models.spark, *(partial(load_or_train, count) for count in topic_counts)
    )


def _report_top_terms(models: Store, top_terms: DataFrame) -> None:
    models.report(
        "top_terms", top_terms.withColumn("top_terms", array_join("top_terms", " "))
    )


def _explode_top_terms(quality: DataFrame) -> DataFrame:
    return quality.select(
        "num_topics", posexplode("top_terms").alias("topic", "top_terms")
    )


def _save_quality(
    models: Store,
    documents: DataFrame,
    trained_models: Sequence[TopicModel],
    num_words: int,
) -> DataFrame:
    """Evaluate the models, save the quality table, and write quality and top-term reports."""
    versions = [model.version for model in trained_models]
    store = models.restartable([], versions=versions, num_words=num_words)
    quality = store.stage(
        "quality", lambda: measure_models(documents, trained_models, num_words)
    ).read()
    run_in_parallel(
        store.spark,
        lambda: store.report("quality", quality.drop("top_terms")),
        lambda: _report_top_terms(store, _explode_top_terms(quality)),
    )
    return quality


def _train_single_model(
    models: Store, documents: DataFrame, num_topics: int, method: str, num_words: int
) -> tuple[Corpus, TopicModel]:
    _check_settings([num_topics], method)
    corpus = Corpus.build(models, documents)
    (model,) = train_models(models, corpus, [num_topics], method)
    _report_top_terms(models, get_top_term_lists(model.keyed_terms(), num_words))
    return corpus, model


def train_lda_variational(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    num_topics: int = NUM_TOPICS,
    num_words: int = 50,
    phrased: str | None = None,
    prefix: str = "",
    column: str = MAIN_ANSWER_COLUMN,
) -> DataFrame:
    """Train a topic model with learned priors and return its term probabilities."""
    documents = load_phrased_documents(
        spark, data_dir, TRAINING, phrased, prefix + column
    )
    model_store = get_model_store(Store.open(spark, output), prefix + column)
    _, model = _train_single_model(
        model_store, documents, num_topics, "variational", num_words
    )
    probabilities = compute_term_probabilities(model.terms.frame, model.totals)
    return probabilities.withColumn("alpha", lit(model.alpha)[col("topic")])


def train_lda_assignments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    num_topics: int = NUM_TOPICS,
    num_words: int = 10,
    phrased: str | None = None,
    prefix: str = "",
    column: str = MAIN_ANSWER_COLUMN,
) -> DataFrame:
    """Train a topic model by reassigning term occurrences and return the topic-term counts."""
    documents = load_phrased_documents(
        spark, data_dir, TRAINING, phrased, prefix + column
    )
    model_store = get_model_store(Store.open(spark, output), prefix + column)
    corpus, model = _train_single_model(
        model_store, documents, num_topics, "assignment", num_words
    )
    terms_with_frequency = model.terms.frame.join(
        corpus_frequencies(corpus.bags), "token_id"
    )
    weights = weight_rows(terms_with_frequency, "eta", "frequency")
    return weights.selectExpr("topic", "token", "weight - eta AS assigned", "frequency")


def train_lda_in_chunks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    num_topics: int = NUM_TOPICS,
    chunk_size: int | None = None,
    passes: int = PASSES,
    seed: int = SEED,
    num_words: int = 50,
    phrased: str | None = None,
    prefix: str = "",
    column: str = MAIN_ANSWER_COLUMN,
) -> DataFrame:
    """Train an online LDA model, updating the topics and both priors after each document chunk.

    Returns the term probabilities after the final pass and after the first, which is often enough.
    The default chunk size is 10% of the documents, with a minimum of 100.
    """
    _check_settings([num_topics])
    documents = load_phrased_documents(
        spark, data_dir, TRAINING, phrased, prefix + column
    )
    model_store = get_model_store(Store.open(spark, output), prefix + column)
    corpus = Corpus.build(model_store, documents)
    bags = corpus.documents.read()
    dictionary = corpus.dictionary.read()
    models_by_pass = train_in_chunks(
        bags, dictionary, num_topics, {1, passes}, chunk_size, seed
    )
    first_pass_model = models_by_pass[1]
    model = models_by_pass[passes]
    run_in_parallel(
        spark,
        lambda: save_model(model_store, model),
        lambda: _report_top_terms(
            model_store, get_top_term_lists(model.keyed_terms(), num_words)
        ),
    )
    first_pass_df = compute_term_probabilities(
        first_pass_model.terms.frame, first_pass_model.totals
    )
    joined_df = compute_term_probabilities(
        model.terms.frame, model.totals, "doc_freq", "eta"
    ).join(
        first_pass_df.withColumnRenamed("probability", "first_pass_probability"),
        ["topic", "token"],
    )
    alpha = lit(model.alpha)[col("topic")].alias("alpha")
    probability_columns = "probability", "first_pass_probability"
    return joined_df.select(
        "topic", "token", "doc_freq", *probability_columns, alpha, "eta"
    )


def train_topic_sweep(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    prefix: str = "",
    min_topics: int = 16,
    max_topics: int = 20,
    step: int = 2,
    num_words: int = 20,
    method: str = "variational",
    phrased: str | None = None,
    column: str = MAIN_ANSWER_COLUMN,
    no_below: int = NO_BELOW,
    no_above: float = 1.0,
    keep_n: int | None = None,
) -> DataFrame:
    """Train and save one model per topic count, and return their coherence and perplexity.

    See ``build_dictionary`` for the vocabulary filtering parameters.
    """
    start_time = time.monotonic()
    require_arguments(data_dir=data_dir, prefix=prefix)
    topic_counts = _get_topic_count_range(min_topics, max_topics, step)
    _check_settings(topic_counts, method)
    documents = load_phrased_documents(
        spark, data_dir, TRAINING, phrased, prefix + column
    )
    model_store = get_model_store(Store.open(spark, output), prefix + column)
    corpus = Corpus.build(
        model_store, documents, DictionaryLimits(no_below, no_above, keep_n)
    )
    trained_models = train_models(model_store, corpus, topic_counts, method)
    quality = _save_quality(model_store, documents, trained_models, num_words)
    model_store.report_figures(
        "run_time", seconds=round(time.monotonic() - start_time, 1)
    )
    return quality.select(
        "num_topics",
        lit(corpus.documents.rows).cast("bigint").alias("documents"),
        lit(corpus.dictionary.rows).cast("bigint").alias("dictionary_size"),
        "top_terms",
        "c_v",
        "u_mass",
        "perp",
    )


def resume_topic_sweep(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_topics: int = 10,
    max_topics: int = 30,
    step: int = 5,
    num_words: int = 10,
) -> DataFrame:
    """Resume a sweep over topic counts, training only the models that are not saved yet.

    A model is reused if the data directory has one with the same topic count, or if a previous run
    fully saved it to the output directory.
    """
    topic_counts = _get_topic_count_range(min_topics, max_topics, step)
    documents = load_documents(spark, data_dir, TRAINING)
    store = Store.open(spark, output).restartable(
        [get_table_path(data_dir, "phrased_docs")]
    )
    model_store = get_model_store(store)
    latest_keys = {
        row.num_topics: row.model_key for row in reversed(list_models(spark, data_dir))
    }
    existing_counts = [count for count in topic_counts if count in latest_keys]
    missing_counts = [count for count in topic_counts if count not in latest_keys]
    untrained_counts = [
        count
        for count in missing_counts
        if not model_store.finished(get_topics_dataset_name(count))
    ]

    sweep_models = [
        load_model(spark, data_dir, count, latest_keys[count])
        for count in existing_counts
    ]
    if missing_counts:
        sweep_models += train_models(
            model_store, Corpus.build(model_store, documents), missing_counts
        )
    top_terms = _explode_top_terms(
        _save_quality(model_store, documents, sweep_models, num_words)
    )
    is_reused = ~col("num_topics").isin(untrained_counts)
    return top_terms.select(
        "num_topics", "topic", is_reused.alias("reused"), "top_terms"
    )


def choose_topic_count(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic_counts: Sequence[int] = (10, 20, 30),
) -> DataFrame:
    """Select the topic count with the lowest perplexity on held-out documents.

    The baseline is a unigram model built from the term frequencies in the training corpus.
    """
    _check_settings(topic_counts)
    model_store = get_model_store(Store.open(spark, output))
    corpus = Corpus.build(model_store, load_documents(spark, data_dir, TRAINING))
    trained_models = train_models(model_store, corpus, sorted(set(topic_counts)))
    heldout_bags = materialize(
        trained_models[0].encode(load_documents(spark, data_dir, INFERENCE))
    )
    (occurrences, baseline), *perplexities = run_in_parallel(
        spark,
        partial(frequency_perplexity, heldout_bags, corpus.bags),
        *(
            partial(predictive_perplexity, heldout_bags, model)
            for model in trained_models
        ),
    )
    scores = dict(zip(trained_models, perplexities))
    best_model = min(trained_models, key=lambda model: scores[model] or math.inf)
    model_store.report_figures(
        "chosen_model", num_topics=best_model.num_topics, version=best_model.version
    )
    rows = [
        (model.num_topics, occurrences, baseline, score, model is best_model)
        for model, score in scores.items()
    ]
    return create_small_df(spark, rows, _MODEL_SELECTION_SCHEMA)


def raw_responses_to_topics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    num_topics: int = NUM_TOPICS,
    num_words: int = 20,
    method: str = "variational",
    processed: str | None = None,
    no_below: int = NO_BELOW,
    no_above: float = 1.0,
    keep_n: int | None = None,
    prefix: str = "",
    column: str = MAIN_ANSWER_COLUMN,
    ignore_case: bool = True,
    whole_words: bool = True,
    exact_case: Sequence[int] = (),
    learn_wording: bool = False,
) -> DataFrame:
    """Run the end-to-end pipeline: clean, detect phrases, train, evaluate and report topics.

    A restart with the same output directory reuses all completed stages, provided the input
    tables are unchanged. ``processed`` is the output directory of a cleaning job to start from.
    See ``build_dictionary`` for the vocabulary filtering parameters. ``learn_wording`` also infers
    names and lemmas missing from the word lists, as in ``phrase_with_learned_wording``.
    """
    _check_settings([num_topics], method)
    essays_path = (
        f"{processed}/{PROCESSED}"
        if processed
        else get_table_path(data_dir, "responses")
    )
    input_paths = [
        essays_path,
        get_table_path(data_dir, "term_rules"),
        get_table_path(data_dir, "word_lists"),
    ]
    match_options = ignore_case, whole_words, tuple(exact_case)
    store = Store.open(spark, output).restartable(
        input_paths, matching=match_options, learned=learn_wording
    )
    language = Language(spark, data_dir, *match_options)
    pipeline = PhrasingPipeline(
        store, language, name=prefix + column, learn_wording=learn_wording
    )
    documents = pipeline.train(pipeline.cleaned_answers(processed, column))
    limits = DictionaryLimits(no_below, no_above, keep_n)
    model_store = get_model_store(store, pipeline.name).restartable(
        [], limits=limits, method=method
    )
    corpus = Corpus.build(model_store, documents, limits)
    (model,) = train_models(model_store, corpus, [num_topics], method)
    _save_quality(model_store, documents, [model], num_words)
    return compute_term_probabilities(model.terms.frame, model.totals, "doc_freq")
