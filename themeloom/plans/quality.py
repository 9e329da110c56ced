"""Jobs that describe, compare and evaluate saved topic models."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from themeloom.operators import coherence
from themeloom.operators.sharing import collect_bounded
from themeloom.operators.topic_model import (
    TopicModel,
    fit_prior,
    perplexity,
    variational_bound,
)
from themeloom.operators.topic_terms import align_topics, describe_topics
from themeloom.runtime import run_in_parallel, create_small_df
from themeloom.sources.models import (
    NUM_TOPICS,
    list_models,
    get_active_model_key,
    load_model,
)
from themeloom.sources.tables import TRAINING, load_documents, load_table

_PERPLEXITY_SCHEMA = "model_key string, occurrences bigint, bound double, perp double"
_QUALITY_SCHEMA = (
    "num_topics int, version string, top_terms array<array<string>>, "
    "c_v double, u_mass double, perp double"
)


def measure_models(
    documents: DataFrame,
    models: Sequence[TopicModel],
    num_words: int = coherence.TOP_TERMS,
) -> DataFrame:
    """Return one row per model with its ``top_terms``, C_v and UMass coherence, and perplexity."""
    spark = documents.sparkSession
    models_by_key = {str(index): model for index, model in enumerate(models)}
    terms = reduce(
        DataFrame.unionByName,
        (model.keyed_terms(key) for key, model in models_by_key.items()),
    )
    top_terms = coherence.collect_top_terms(terms, max(num_words, coherence.TOP_TERMS))
    coherence_terms = [
        entry._replace(terms=entry.terms[: coherence.TOP_TERMS]) for entry in top_terms
    ]
    display_terms = {
        (key, topic): tokens[:num_words] for key, topic, tokens in top_terms
    }

    def average_by_model(scores: DataFrame, metric: str) -> dict[str, float]:
        return dict(collect_bounded(scores.groupBy("model_key").avg(metric), metric))

    c_v, u_mass, *bounds = run_in_parallel(
        spark,
        lambda: average_by_model(coherence.c_v(documents, coherence_terms), "c_v"),
        lambda: average_by_model(
            coherence.u_mass(documents, coherence_terms), "u_mass"
        ),
        *(
            partial(variational_bound, model.encode(documents), model)
            for model in models
        ),
    )
    rows = [
        (
            model.num_topics,
            model.version,
            [display_terms.get((key, topic), []) for topic in range(model.num_topics)],
            c_v.get(key),
            u_mass.get(key),
            perplexity(*bound),
        )
        for (key, model), bound in zip(models_by_key.items(), bounds)
    ]
    return create_small_df(spark, rows, _QUALITY_SCHEMA)


def describe_saved_topics(
    spark: SparkSession,
    data_dir: str,
    num_words: int = 10,
    num_topics: int | None = None,
    version: str | None = None,
) -> DataFrame:
    """List each topic's top terms with their probabilities.

    By default this covers every model in a data folder. ``num_topics`` selects a single model,
    which can also be loaded from a job's output folder.
    """
    if num_topics is None and version is None:
        terms = load_table(spark, data_dir, "saved_terms")
        topic_counts = load_table(spark, data_dir, "saved_models").select(
            "model_key", "num_topics"
        )
        top_terms = describe_topics(terms, num_words).join(topic_counts, "model_key")
    else:
        terms = load_model(spark, data_dir, num_topics, version).keyed_terms()
        top_terms = describe_topics(terms, num_words).withColumn(
            "num_topics", lit(num_topics)
        )
    return top_terms.select(
        "model_key", "num_topics", "topic", "term_rank", "token", "probability"
    )


def saved_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute C_v, UMass and perplexity for every saved model on the current training documents."""
    models = [
        load_model(spark, data_dir, row.num_topics, row.model_key)
        for row in list_models(spark, data_dir)
    ]
    metrics = measure_models(load_documents(spark, data_dir, TRAINING), models)
    return metrics.withColumnRenamed("version", "model_key").drop("top_terms")


def coherence_umass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved topic's UMass score from top-term co-occurrence in training documents."""
    top_terms = coherence.collect_top_terms(load_table(spark, data_dir, "saved_terms"))
    scores = coherence.u_mass(load_documents(spark, data_dir, TRAINING), top_terms)
    return coherence.with_model_mean(scores, "u_mass")


def coherence_cv(
    spark: SparkSession, data_dir: str, window: int = coherence.WINDOW_SIZE
) -> DataFrame:
    """Compute each saved topic's C_v score from top-term co-occurrence in sliding windows."""
    top_terms = coherence.collect_top_terms(load_table(spark, data_dir, "saved_terms"))
    scores = coherence.c_v(load_documents(spark, data_dir, TRAINING), top_terms, window)
    return coherence.with_model_mean(scores, "c_v")


def model_perplexity(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    num_topics: int = NUM_TOPICS,
) -> DataFrame:
    """Compute the saved model's variational bound and perplexity on the training documents."""
    model = load_model(spark, models or data_dir, num_topics)
    bags_of_words = model.encode(load_documents(spark, data_dir, TRAINING))
    occurrences, bound = variational_bound(bags_of_words, model)
    row = (model.version, occurrences, bound, perplexity(occurrences, bound))
    return create_small_df(spark, [row], _PERPLEXITY_SCHEMA)


def fit_topic_prior(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    num_topics: int = NUM_TOPICS,
) -> DataFrame:
    """Fit the topic prior on the training documents and return the saved and fitted alpha."""
    model = load_model(spark, models or data_dir, num_topics)
    fitted_alpha = fit_prior(
        model.encode(load_documents(spark, data_dir, TRAINING)), model
    )
    rows = zip(range(num_topics), model.alpha, fitted_alpha)
    return create_small_df(
        spark, rows, "topic int, saved_alpha double, fitted_alpha double"
    )


def align_model_versions(
    spark: SparkSession,
    data_dir: str,
    model_key: str = get_active_model_key(),
    old_key: str | None = None,
) -> DataFrame:
    """Match each topic to the nearest one in the previous model version and measure the drift."""
    terms = load_table(spark, data_dir, "saved_terms")
    return align_topics(terms, model_key, old_key or f"{model_key}_old")
