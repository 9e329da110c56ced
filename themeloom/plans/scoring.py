"""Jobs that score documents with a saved topic model and report on the scores.

``models`` is the output folder of a training job; by default the model in the data folder is used.
``phrased`` is the output folder of a job that has already phrased the new documents. ``prefix`` and
``column`` identify the datasets to load from both and must match the values used when saving.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from themeloom.operators import topic_reports
from themeloom.operators.lengths import answer_columns
from themeloom.operators.topic_model import TopicModel, score_documents
from themeloom.operators.topic_reports import filter_with_known_terms
from themeloom.plans.cleaning import process_exports
from themeloom.plans.dictionary import Corpus
from themeloom.plans.phrasing import (
    PhrasingPipeline,
    load_phrased_documents,
    get_valid_answers,
)
from themeloom.plans.training import train_models
from themeloom.runtime import (
    materialize,
    require_arguments,
    run_in_parallel,
    create_small_df,
)
from themeloom.sources.exports import EXPECTED_HEADERS, load_deliveries
from themeloom.sources.models import NUM_TOPICS, load_model, get_model_store
from themeloom.sources.resources import Language
from themeloom.sources.store import Store
from themeloom.sources.tables import (
    INFERENCE,
    MAIN_ANSWER_COLUMN,
    TRAINING,
    load_all_answers,
    load_documents,
)


def get_result_store(store: Store, name: str) -> Store:
    """Return the topic weights store; names other than the main answer column get a subfolder."""
    return store / (INFERENCE if name == MAIN_ANSWER_COLUMN else f"{INFERENCE}/{name}")


def _publish(
    result_store: Store,
    scored: DataFrame,
    model: TopicModel,
    input_name: str,
    *ids: str,
) -> DataFrame:
    scored = materialize(scored)
    pivoted_weights = topic_reports.pivot_topic_weights(scored, model.num_topics, *ids)
    counts = topic_reports.count_dominant_topics(scored, model.num_topics)
    run_in_parallel(
        result_store.spark,
        lambda: result_store.save_csv(
            f"topic_weights_{model.version}_{input_name}", pivoted_weights
        ),
        lambda: result_store.report("dominant_topics", counts),
    )
    return scored


def _score_all_documents(
    spark: SparkSession, data_dir: str, models: str | None, num_topics: int, *kept: str
) -> DataFrame:
    model = load_model(spark, models or data_dir, num_topics)
    return score_documents(load_documents(spark, data_dir), model, *kept)


def infer_topics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: str | None = None,
    num_topics: int = NUM_TOPICS,
    version: str | None = None,
    input_name: str = "phrased_docs",
    phrased: str | None = None,
    prefix: str = "",
    column: str = MAIN_ANSWER_COLUMN,
) -> DataFrame:
    """Infer the topic weights and dominant topic of each new phrased document.

    ``input_name`` is the table in the data folder whose inference rows are scored.
    """
    require_arguments(input_name=input_name or None, num_topics=num_topics)
    model = load_model(spark, models or data_dir, num_topics, version, prefix + column)
    if phrased:
        documents = load_phrased_documents(
            spark, data_dir, INFERENCE, phrased, prefix + column
        )
    else:
        documents = load_documents(spark, data_dir, INFERENCE, input_name)
    id_cols = [name for name in ("doc_id", "applicant_id") if name in documents.columns]
    result_store = get_result_store(Store.open(spark, output), prefix + column)
    scored = _publish(
        result_store,
        score_documents(documents, model, *id_cols),
        model,
        input_name,
        *id_cols,
    )
    return scored.drop("known_terms")


def score_raw_responses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: str | None = None,
    num_topics: int = NUM_TOPICS,
    processed: str | None = None,
    prefix: str = "",
    column: str = MAIN_ANSWER_COLUMN,
    ignore_case: bool = True,
    whole_words: bool = True,
    exact_case: Sequence[int] = (),
) -> DataFrame:
    """Run end-to-end inference: clean, phrase and score the new essays."""
    model = load_model(spark, models or data_dir, num_topics, name=prefix + column)
    language = Language(spark, data_dir, ignore_case, whole_words, exact_case)
    pipeline = PhrasingPipeline(
        Store.open(spark, output), language, name=prefix + column, split=INFERENCE
    )
    documents = pipeline.apply(pipeline.cleaned_answers(processed, column), models)
    id_cols = [
        name for name in ("response_id", "applicant_id") if name in documents.columns
    ]
    scored = score_documents(documents, model, *id_cols)
    return _publish(
        get_result_store(pipeline.store, pipeline.name),
        scored,
        model,
        "responses",
        *id_cols,
    )


def score_export_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_files: Sequence[str] = (),
    models: str | None = None,
    num_topics: int = NUM_TOPICS,
    version: str | None = None,
    titles: Sequence[str] = EXPECTED_HEADERS,
    phrased: str | None = None,
    prefix: str = "",
    column: str = MAIN_ANSWER_COLUMN,
    ignore_case: bool = True,
    whole_words: bool = True,
    exact_case: Sequence[int] = (),
) -> DataFrame:
    """Clean, phrase and score each input CSV file independently, writing one result file for each.

    Reads ``csv_files``, defaulting to the data folder's inference exports. Output is partitioned
    by file name and ID, so files with the same name do not collide. The report also lists input
    files that produced no rows.
    """
    model = load_model(spark, models or data_dir, num_topics, version, prefix + column)
    language = Language(spark, data_dir, ignore_case, whole_words, exact_case)
    pipeline = PhrasingPipeline(
        Store.open(spark, output), language, name=prefix + column, split=INFERENCE
    )
    file_cols = ["file_name", "file_id"]
    id_cols = ["applicant_id", "app_year"]
    input_files = create_small_df(spark, [], "file_name string, file_id bigint")
    if not phrased:
        deliveries = load_deliveries(spark, data_dir, csv_files, titles)
        input_files = process_exports(
            pipeline.texts, deliveries, titles, each_alone=True
        ).select(*file_cols)
        pipeline.apply(pipeline.cleaned_answers(pipeline.texts.root), models)
    documents = load_phrased_documents(
        spark, data_dir, INFERENCE, phrased or pipeline.store.root, pipeline.name
    )
    scored = materialize(score_documents(documents, model, *file_cols, *id_cols))
    pivoted_weights = topic_reports.pivot_topic_weights(
        scored, num_topics, *file_cols, *id_cols
    )
    all_files = scored.unionByName(input_files, allowMissingColumns=True)
    counts = topic_reports.count_dominant_topics(all_files, num_topics, *file_cols)
    result_store = get_result_store(pipeline.store, pipeline.name)
    run_in_parallel(
        spark,
        lambda: result_store.save_csv(
            f"topic_weights_{model.version}_exports", pivoted_weights, folders=file_cols
        ),
        lambda: result_store.save_csv("reports/dominant_topics_by_file", counts),
    )
    return scored.drop("file_name")


def score_all_answer_columns(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: str | None = None,
    num_topics: int = NUM_TOPICS,
    prefix: str = "",
    columns: Sequence[str] = (),
    ignore_case: bool = True,
    whole_words: bool = True,
    exact_case: Sequence[int] = (),
) -> DataFrame:
    """Phrase and score the new answers of every answer column with that column's own models.

    Without ``models``, phrase and topic models are first fitted on each column's training answers.
    A column with an empty dictionary gets null weights.
    """
    store = Store.open(spark, output)
    responses = load_all_answers(spark, data_dir)
    language = Language(
        spark, data_dir, ignore_case, whole_words, exact_case
    ).preloaded()

    def score_column(column: str) -> DataFrame:
        name = prefix + column
        models_dir = models or store.root
        if not models:
            PhrasingPipeline(store, language, name=name).train(
                get_valid_answers(responses, TRAINING, column)
            )
            training_docs = load_phrased_documents(
                spark, data_dir, TRAINING, store.root, name
            )
            model_store = get_model_store(store, name)
            train_models(
                model_store, Corpus.build(model_store, training_docs), [num_topics]
            )
        model = load_model(spark, models_dir, num_topics, name=name)
        pipeline = PhrasingPipeline(store, language, name=name, split=INFERENCE)
        documents = pipeline.apply(
            get_valid_answers(responses, INFERENCE, column), models_dir
        )
        docs_with_terms = documents.withColumn("terms", col("phrased_text"))
        has_terms = not model.terms.frame.isEmpty()
        scored = score_documents(docs_with_terms, model, "response_id", "terms").select(
            "response_id",
            lit(column).alias("answer_column"),
            col("terms").alias("phrased_text"),
            "known_terms",
            expr(f"if({has_terms}, topic_weights, NULL) AS topic_weights"),
            expr(f"if({has_terms}, dominant_topic, NULL) AS dominant_topic"),
        )
        return _publish(
            get_result_store(store, name), scored, model, "responses", "response_id"
        )

    steps = (
        partial(score_column, column) for column in columns or answer_columns(responses)
    )
    return reduce(DataFrame.unionByName, run_in_parallel(spark, *steps))


def dominant_topic_counts(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    num_topics: int = NUM_TOPICS,
) -> DataFrame:
    """Count documents by split and dominant topic, including topics with no documents."""
    scored = _score_all_documents(spark, data_dir, models, num_topics, "data_split")
    return topic_reports.count_dominant_topics(scored, num_topics, "data_split")


def sparse_topic_weights(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    num_topics: int = NUM_TOPICS,
    min_weight: float = 0.05,
) -> DataFrame:
    """Filter each document's topics by ``min_weight`` and renormalize the weights to sum to 1."""
    scored = _score_all_documents(spark, data_dir, models, num_topics, "doc_id")
    return topic_reports.get_main_topics(scored, min_weight, "doc_id")


def topic_trends_by_year(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    num_topics: int = NUM_TOPICS,
) -> DataFrame:
    """Compute trends in topic prevalence by application year."""
    scored = _score_all_documents(spark, data_dir, models, num_topics, "app_year")
    return topic_reports.compute_yearly_trends(filter_with_known_terms(scored))


def representative_documents(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    num_topics: int = NUM_TOPICS,
    num_documents: int = 10,
) -> DataFrame:
    """Select the most representative essays for each topic to support manual topic labeling."""
    scored = _score_all_documents(
        spark, data_dir, models, num_topics, "doc_id", "applicant_id"
    )
    return topic_reports.get_top_documents(
        filter_with_known_terms(scored), num_documents
    )


def topic_cooccurrence(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    num_topics: int = NUM_TOPICS,
    min_weight: float = 0.1,
) -> DataFrame:
    """Find topics that tend to co-occur in the same essay."""
    scored = _score_all_documents(spark, data_dir, models, num_topics)
    return topic_reports.compute_topic_cooccurrence(
        filter_with_known_terms(scored), num_topics, min_weight
    )


def reapplicant_topic_shift(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    num_topics: int = NUM_TOPICS,
) -> DataFrame:
    """Count dominant topic transitions for applicants who reapply in a later year."""
    scored = _score_all_documents(
        spark, data_dir, models, num_topics, "doc_id", "applicant_id", "app_year"
    )
    return topic_reports.count_topic_transitions(filter_with_known_terms(scored))


def topics_against_themes(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    num_topics: int = NUM_TOPICS,
) -> DataFrame:
    """Cross-tabulate dominant topics with reader-assigned themes to help interpret the topics."""
    model = load_model(spark, models or data_dir, num_topics)
    labeled_docs = load_documents(spark, data_dir).filter("reader_theme IS NOT NULL")
    scored = score_documents(labeled_docs, model, "reader_theme")
    return topic_reports.crosstab_reader_themes(filter_with_known_terms(scored))
