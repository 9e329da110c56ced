"""Save and load topic models and phrase models.

Models are loaded from a data folder's ``saved_models``, ``saved_terms`` and ``saved_phrases``
tables, or from ``models/<name>`` in a job's output folder. ``<name>`` is the answer column name,
optionally prefixed to separate experiments.
"""

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from themeloom.operators.name_tagger import tagger_from_dataframe
from themeloom.operators.sharing import collect_bounded
from themeloom.operators.side_table import SideTable
from themeloom.operators.topic_model import TERM_COLUMNS, TopicModel
from themeloom.runtime import require_arguments, run_in_parallel
from themeloom.sources import files
from themeloom.sources.store import Store, Version
from themeloom.sources.tables import MAIN_ANSWER_COLUMN, load_table, get_table_path

NUM_TOPICS = 20
# Model store datasets for the name detection artifacts learned during phrase training.
WORD_USAGE = "word_usage"
WORDING_TAGGER = "wording_tagger"


def get_model_store(store: Store, name: str = MAIN_ANSWER_COLUMN) -> Store:
    """Return the model store for one answer column within an output folder."""
    return store / f"models/{name}"


def get_topics_dataset_name(num_topics: int) -> str:
    """Return the name of the dataset that stores the model versions for a topic count."""
    return f"{num_topics}_topics"


def get_phrases_dataset_name(pass_no: int) -> str:
    """Return the name of the dataset that stores the phrases from one pass."""
    return f"phrases_pass_{pass_no}"


def save_model(model_store: Store, model: TopicModel, **metadata: object) -> Version:
    """Save a model as a new version, including all state needed for scoring and updates."""
    return model_store.save(
        get_topics_dataset_name(model.num_topics),
        model.terms.frame,
        alpha=model.alpha.tolist(),
        docs_seen=model.docs_seen,
        updates_done=model.updates_done,
        **metadata,
    )


def read_model(version: Version) -> TopicModel:
    """Load a model version written by ``save_model``."""
    metadata = version.notes
    alpha = np.array(version.notes["alpha"])
    terms = SideTable.of(version.read())
    return TopicModel(
        terms, alpha, metadata["docs_seen"], metadata["updates_done"], version.name
    )


def list_models(spark: SparkSession, data_dir: str) -> list[Row]:
    """List the topic models in a data folder, most recently saved first, breaking ties by key."""
    models = collect_bounded(
        load_table(spark, data_dir, "saved_models"), "the list of models"
    )
    return sorted(sorted(models), key=lambda model: model.saved_at, reverse=True)


def get_active_model_key(num_topics: int = NUM_TOPICS) -> str:
    """Return the ``model_key`` of a data folder's active model for a topic count."""
    return f"lda{num_topics}"


def open_model_store(
    spark: SparkSession, folder: str, name: str = MAIN_ANSWER_COLUMN
) -> Store:
    """Open a model store; ``folder`` may be a job's output folder or the store itself."""
    if not folder or not files.exists(spark, folder):
        raise FileNotFoundError(f"model folder is missing: {folder}")
    store = Store.open(spark, folder)
    return (
        get_model_store(store, name)
        if files.exists(spark, f"{store.root}/models")
        else store
    )


def _load_catalog_terms(
    spark: SparkSession, data_dir: str, model_key: str
) -> DataFrame:
    terms = load_table(spark, data_dir, "saved_terms")
    return terms.filter(col("model_key") == model_key).select(*TERM_COLUMNS)


def load_model(
    spark: SparkSession,
    folder: str,
    num_topics: int = NUM_TOPICS,
    version: str | None = None,
    name: str = MAIN_ANSWER_COLUMN,
) -> TopicModel:
    """Load a topic model by topic count and version, defaulting to the active version."""
    require_arguments(num_topics=num_topics)
    if files.exists(spark, get_table_path(folder, "saved_models")):
        key = version or get_active_model_key(num_topics)
        catalog_rows, terms = run_in_parallel(
            spark,
            lambda: list_models(spark, folder),
            lambda: SideTable.of(_load_catalog_terms(spark, folder, key)),
        )
        for row in catalog_rows:
            if (row.model_key, row.num_topics) == (key, num_topics):
                return TopicModel(
                    terms, np.array(row.alpha), row.docs_seen, row.updates_done, key
                )
    for saved_version in open_model_store(spark, folder, name).versions(
        get_topics_dataset_name(num_topics)
    ):
        if version in (None, saved_version.name):
            return read_model(saved_version)
    criteria = f"name: {name}, version: {version or 'any'}"
    raise LookupError(f"{folder} has no model of {num_topics} topics ({criteria})")


def load_dictionary(
    spark: SparkSession, folder: str, num_topics: int = NUM_TOPICS
) -> DataFrame:
    """Load the dictionary of the active model for a topic count."""
    if files.exists(spark, get_table_path(folder, "saved_terms")):
        terms = _load_catalog_terms(spark, folder, get_active_model_key(num_topics))
    else:
        terms = open_model_store(spark, folder).load(
            get_topics_dataset_name(num_topics)
        )
    if terms.isEmpty():
        raise LookupError(f"{folder} has no dictionary for {num_topics} topics")
    return terms.select("token", "token_id", "doc_freq")


def load_phrases(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    name: str = MAIN_ANSWER_COLUMN,
) -> DataFrame:
    """Load the phrases of both passes from ``model_dir``, falling back to ``data_dir``."""
    model_store = open_model_store(spark, model_dir, name) if model_dir else None
    if model_store and model_store.latest(get_phrases_dataset_name(1)):
        return model_store.load(get_phrases_dataset_name(1)).unionByName(
            model_store.load(get_phrases_dataset_name(2))
        )
    return load_table(spark, data_dir, "saved_phrases")


def load_word_usage_and_tagger(
    spark: SparkSession, model_dir: str | None, name: str = MAIN_ANSWER_COLUMN
) -> tuple[SideTable, np.ndarray] | None:
    """Load the word usage table and name tagger used to train the active phrases, if any."""
    model_store = open_model_store(spark, model_dir, name) if model_dir else None
    phrases_version = model_store and model_store.latest(get_phrases_dataset_name(1))
    if not phrases_version or not phrases_version.notes.get("learned_wording"):
        return None
    return SideTable.of(model_store.load(WORD_USAGE)), tagger_from_dataframe(
        model_store.load(WORDING_TAGGER)
    )
