"""Jobs that continue training a saved topic model, preserving its dictionary and topic IDs.

Each job saves a new version, and previous versions remain readable. See the scoring jobs for
``phrased``, ``prefix`` and ``column``.
"""

from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, stack

from themeloom.operators.topic_model import TopicModel, score_documents
from themeloom.operators.topic_reports import count_dominant_topics, pivot_topic_weights
from themeloom.operators.topic_terms import weight_rows
from themeloom.operators.topic_training import PASSES, refit_once, update_model
from themeloom.plans.cleaning import process_exports
from themeloom.plans.phrasing import PhrasingPipeline, load_phrased_documents
from themeloom.plans.scoring import get_result_store
from themeloom.runtime import materialize, require_arguments, run_in_parallel
from themeloom.sources.exports import EXPECTED_HEADERS, load_deliveries
from themeloom.sources.models import (
    NUM_TOPICS,
    load_model,
    get_model_store,
    read_model,
    save_model,
    get_topics_dataset_name,
)
from themeloom.sources.resources import Language
from themeloom.sources.store import Store, Version
from themeloom.sources.tables import (
    INFERENCE,
    MAIN_ANSWER_COLUMN,
    TRAINING,
    load_documents,
    get_table_path,
)


def _update_and_save_model(
    models: Store, documents: DataFrame, model: TopicModel
) -> Version:
    updated_model = update_model(model.encode(documents), model)
    return save_model(models, updated_model, updated_from=model.version)


def update_saved_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: str | None = None,
    num_topics: int = NUM_TOPICS,
    phrased: str | None = None,
    prefix: str = "",
    column: str = MAIN_ANSWER_COLUMN,
) -> DataFrame:
    """Continue training the saved model on the phrased inference documents."""
    model = load_model(spark, models or data_dir, num_topics, name=prefix + column)
    documents = load_phrased_documents(
        spark, data_dir, INFERENCE, phrased, prefix + column
    )
    model_store = get_model_store(Store.open(spark, output), prefix + column)
    return weight_rows(_update_and_save_model(model_store, documents, model).read())


def update_model_from_raw(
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
    """Clean new raw essays, apply phrase detection, and update the saved model with them."""
    require_arguments(data_dir=data_dir, num_topics=num_topics)
    model = load_model(spark, models or data_dir, num_topics, name=prefix + column)
    language = Language(spark, data_dir, ignore_case, whole_words, exact_case)
    pipeline = PhrasingPipeline(
        Store.open(spark, output), language, name=prefix + column, split=INFERENCE
    )
    documents = pipeline.apply(pipeline.cleaned_answers(processed, column), models)
    return weight_rows(
        _update_and_save_model(
            get_model_store(pipeline.store, pipeline.name), documents, model
        ).read()
    )


def update_and_rescore(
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
    """Update the saved model with new exports and compare dominant topics before and after.

    ``csv_files`` (by default, the data directory's inference exports) are cleaned as one batch. All
    phrased documents in the data directory are then scored with both the old and new versions.
    """
    old_model = load_model(
        spark, models or data_dir, num_topics, version, prefix + column
    )
    language = Language(spark, data_dir, ignore_case, whole_words, exact_case)
    pipeline = PhrasingPipeline(
        Store.open(spark, output), language, name=prefix + column, split=INFERENCE
    )
    if not phrased:
        process_exports(
            pipeline.texts, load_deliveries(spark, data_dir, csv_files, titles), titles
        )
        pipeline.apply(pipeline.cleaned_answers(pipeline.texts.root), models)
    batch_df = load_phrased_documents(
        spark, data_dir, INFERENCE, phrased or pipeline.store.root, pipeline.name
    )
    new_version = _update_and_save_model(
        get_model_store(pipeline.store, pipeline.name), batch_df, old_model
    )
    new_model = load_model(
        spark, pipeline.store.root, num_topics, new_version.name, pipeline.name
    )

    documents = load_documents(spark, data_dir).withColumn("terms", col("phrased_text"))
    old_scores = score_documents(documents, old_model, "doc_id", "terms").selectExpr(
        "doc_id", "dominant_topic AS old_topic", "terms AS phrased_text"
    )
    new_scores = materialize(
        score_documents(old_scores, new_model, "doc_id", "old_topic")
    )
    unpivot_expr = stack(
        lit(2),
        lit(old_model.version),
        "old_topic",
        lit(new_model.version),
        "dominant_topic",
    )
    topics_by_version = new_scores.select(
        unpivot_expr.alias("version", "dominant_topic")
    )
    counts = count_dominant_topics(topics_by_version, num_topics, "version")
    pivoted_weights = pivot_topic_weights(new_scores, num_topics, "doc_id")
    result_store = get_result_store(pipeline.store, pipeline.name)
    run_in_parallel(
        spark,
        lambda: result_store.save_csv(
            f"topic_weights_{new_model.version}_phrased_docs", pivoted_weights
        ),
        lambda: result_store.report("dominant_topics_by_version", counts),
    )
    return new_scores.selectExpr(
        "doc_id", "old_topic", "dominant_topic AS new_topic", "topic_weights"
    )


def refit_saved_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: str | None = None,
    num_topics: int = NUM_TOPICS,
    passes: int = PASSES,
) -> DataFrame:
    """Retrain on the current corpus, warm-starting from the saved model to preserve topic IDs.

    Each pass is saved, so a restart with the same output directory resumes after the last
    completed pass.
    """
    if passes < 1:
        raise ValueError("refitting takes at least one pass")
    initial_model = load_model(spark, models or data_dir, num_topics)
    input_paths = [get_table_path(data_dir, "phrased_docs")]
    store = Store.open(spark, output).restartable(
        input_paths, start=initial_model.version, passes=passes
    )
    model_store = get_model_store(store)
    corpus = model_store.save(
        "refit/corpus", initial_model.encode(load_documents(spark, data_dir, TRAINING))
    )

    dataset = get_topics_dataset_name(num_topics)
    pass_stores = [
        *(model_store / f"refit/pass_{pass_no}" for pass_no in range(1, passes)),
        model_store,
    ]
    completed_passes = list(
        takewhile(bool, (pass_store.finished(dataset) for pass_store in pass_stores))
    )
    model = read_model(completed_passes[-1]) if completed_passes else initial_model
    with model.terms.prepared(corpus.read()) as bags:
        for pass_store in pass_stores[len(completed_passes) :]:
            model = refit_once(bags, model)
            save_model(pass_store, model, updated_from=initial_model.version)
    return weight_rows(model_store.load(dataset))
