"""Jobs that build, list and evaluate dictionaries and bag-of-words corpora."""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from themeloom.operators import vocabulary
from themeloom.operators.dictionary import (
    NO_BELOW,
    explode_bags,
    corpus_frequencies,
    filter_dictionary,
    document_frequencies,
    update_dictionary,
    to_bags,
)
from themeloom.operators.ordering import number_rows
from themeloom.operators.sharing import join_skewed
from themeloom.operators.side_table import SideTable
from themeloom.runtime import materialize_with_count, run_in_parallel
from themeloom.sources import files
from themeloom.sources.inbox import DeliveryLog, read_batches
from themeloom.sources.matrices import read_coordinates, save_coordinates
from themeloom.sources.models import (
    NUM_TOPICS,
    load_dictionary,
    get_model_store,
    open_model_store,
)
from themeloom.sources.store import Store, Version
from themeloom.sources.tables import INFERENCE, TRAINING, load_documents, load_table

_TERM_COUNTS = "merged_term_counts"


class DictionaryLimits(NamedTuple):
    """Thresholds for filtering dictionary terms.

    A term must appear in at least ``no_below`` documents and at most the fraction ``no_above`` of
    all documents. ``keep_n`` keeps only the top N terms by document frequency.
    """

    no_below: int = NO_BELOW
    no_above: float = 1.0
    keep_n: int | None = None


DEFAULT_LIMITS = DictionaryLimits()


class Corpus(NamedTuple):
    """A saved dictionary and the saved bag-of-words vectors of its source documents."""

    dictionary: Version
    documents: Version

    @classmethod
    def build(
        cls,
        models: Store,
        documents: DataFrame,
        limits: DictionaryLimits = DEFAULT_LIMITS,
    ) -> "Corpus":
        """Build and save a corpus from ``phrased_text``; the first column is the document id."""
        dictionary = save_dictionary(models, documents, limits)
        texts = documents.select(documents.columns[0], "phrased_text")
        bags = models.stage(
            "corpus", lambda: to_bags(texts, SideTable.of(dictionary.read()))
        )
        return cls(dictionary, bags)

    @classmethod
    def load(cls, models: Store) -> "Corpus":
        """Load the corpus saved by ``build``."""
        return cls(models.current("dictionary"), models.current("corpus"))

    @property
    def bags(self) -> DataFrame:
        """The bag-of-words columns used for training."""
        return self.documents.read().select("token_ids", "counts")


def save_dictionary(
    models: Store, documents: DataFrame, limits: DictionaryLimits
) -> Version:
    """Build and save the dictionary, and report its size before and after filtering."""
    if existing := models.finished("dictionary"):
        return existing
    no_below, no_above, keep_n = limits
    doc_freqs, num_terms = materialize_with_count(document_frequencies(documents))
    max_docs = (
        math.floor(Fraction(str(no_above)) * documents.count())
        if no_above < 1
        else None
    )
    version = models.save(
        "dictionary", filter_dictionary(doc_freqs, no_below, max_docs, keep_n)
    )
    models.report_figures(
        "dictionary_size", terms_found=num_terms, terms_kept=version.rows
    )
    return version


def build_dictionary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    no_below: int = NO_BELOW,
    no_above: float = 1.0,
    keep_n: int | None = None,
) -> DataFrame:
    """Build the training dictionary: drop rare terms and assign contiguous ids to the rest.

    A term must appear in at least ``no_below`` documents and at most the fraction ``no_above`` of
    all documents. ``keep_n`` keeps only the top N terms by document frequency.
    """
    models = get_model_store(Store.open(spark, output))
    documents = load_documents(spark, data_dir, TRAINING)
    return save_dictionary(
        models, documents, DictionaryLimits(no_below, no_above, keep_n)
    ).read()


def list_dictionary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Rank saved dictionary terms by corpus frequency and report the first document's term counts.

    ``models`` is the output directory of a training job. If omitted, the dictionary and corpus are
    built and saved first.
    """
    store = Store.open(spark, output)
    if models:
        corpus = Corpus.load(open_model_store(spark, models))
    else:
        corpus = Corpus.build(
            get_model_store(store), load_documents(spark, data_dir, TRAINING)
        )
    dictionary = corpus.dictionary.read()
    bags = corpus.documents.read()
    first_doc = explode_bags(bags.orderBy(bags.columns[0]).limit(1)).join(
        dictionary, "token_id"
    )
    term_freqs = corpus_frequencies(bags).join(dictionary, "token_id")
    ranked, _ = run_in_parallel(
        spark,
        lambda: number_rows(
            term_freqs, [desc("frequency"), "token"], "term_rank", start=1
        ),
        lambda: store.report(
            "first_document", first_doc.select("token", "occurrences")
        ),
    )
    num_docs = lit(corpus.documents.rows).cast("bigint")
    return ranked.select("token", "term_rank", "frequency", num_docs.alias("documents"))


def _select_new_documents(documents: DataFrame) -> DataFrame:
    inference_docs = documents.filter(col("data_split") == INFERENCE)
    return inference_docs.selectExpr("doc_id", "phrased_text", "0 AS batch")


def merge_dictionary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: str | None = None,
    num_topics: int = NUM_TOPICS,
) -> DataFrame:
    """Add the inference documents' terms to a model's dictionary without changing existing ids.

    Resumes from the latest merged dictionary in the output directory, falling back to ``models``,
    and skips documents already merged. ``status`` is relative to the model's original dictionary.
    """
    store = get_model_store(Store.open(spark, output))
    counts = store.latest(_TERM_COUNTS)
    if models and not counts:
        counts = open_model_store(spark, models).latest(_TERM_COUNTS)
    log_path = unquote(files.qualify_path(spark, f"{store.root}/dictionary_inbox"))
    prior_paths = (
        [path for path in counts.notes["inboxes"] if path != log_path] if counts else []
    )
    delivery_log = DeliveryLog(
        Store(spark, log_path), "doc_id", [Store(spark, path) for path in prior_paths]
    )
    batches = delivery_log.receive(data_dir, "phrased_docs", _select_new_documents)
    pending = [
        b for b in batches if not counts or b.name not in counts.notes["includes"]
    ]
    if pending or not counts:
        if counts:
            terms = counts.read()
        else:
            base_dictionary = load_dictionary(spark, models or data_dir, num_topics)
            terms = base_dictionary.withColumn("status", lit("unchanged"))
        terms = update_dictionary(terms, read_batches(pending)) if pending else terms
        names = [batch.name for batch in batches]
        counts = store.save(
            _TERM_COUNTS, terms, includes=names, inboxes=[*prior_paths, log_path]
        )
    dictionary = counts.read().filter("token_id IS NOT NULL")
    return (
        store.restartable([], counts=counts.name)
        .save("merged_dictionary", dictionary)
        .read()
    )


def dictionary_cut_report(
    spark: SparkSession,
    data_dir: str,
    no_below: Sequence[int] = (1, 5),
    no_above_percent: Sequence[int] = (10, 50, 100),
    keep_n: Sequence[int] = (0, 1_000, 100_000),
) -> DataFrame:
    """Report dictionary size and corpus coverage for a grid of frequency and size limits."""
    documents = load_documents(spark, data_dir, TRAINING)
    return vocabulary.compare_vocabulary_limits(
        documents, no_below, no_above_percent, keep_n
    )


def write_sparse_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the training corpus as a sparse matrix in coordinate (COO) format and read it back."""
    models = get_model_store(Store.open(spark, output))
    corpus = Corpus.build(models, load_documents(spark, data_dir, TRAINING))
    bags = number_rows(corpus.documents.read(), ["doc_id"], "matrix_row", start=1)
    entries = explode_bags(bags, "matrix_row").withColumn(
        "matrix_column", col("token_id") + 1
    )
    shape = (corpus.documents.rows, corpus.dictionary.rows)
    matrix, row_index = run_in_parallel(
        spark,
        lambda: save_coordinates(models, "corpus_matrix", entries, shape),
        lambda: models.save("corpus_matrix_rows", bags.select("matrix_row", "doc_id")),
    )
    column_index = corpus.dictionary.read().withColumn(
        "matrix_column", col("token_id") + 1
    )
    return (
        join_skewed(
            read_coordinates(matrix), column_index, ["matrix_column"], "doc_freq"
        )
        .join(row_index.read(), "matrix_row")
        .select("doc_id", "token", "matrix_row", "matrix_column", "occurrences")
    )


def bag_of_words_new(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    num_topics: int = NUM_TOPICS,
) -> DataFrame:
    """Encode the inference documents with a trained model's dictionary."""
    dictionary = SideTable.of(load_dictionary(spark, models or data_dir, num_topics))
    documents = load_documents(spark, data_dir, INFERENCE)
    return to_bags(documents.select("doc_id", "phrased_text"), dictionary)


def unknown_term_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved dictionary's yearly out-of-vocabulary rate, to decide when to retrain."""
    terms = load_table(spark, data_dir, "saved_terms")
    return vocabulary.compute_oov_rates(load_documents(spark, data_dir), terms)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly growth of the unfiltered vocabulary, to size the dictionary."""
    return vocabulary.estimate_growth(load_documents(spark, data_dir))


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Estimate each year's most frequent terms with a sketch, to find filler word candidates."""
    return vocabulary.estimate_frequent_terms(load_documents(spark, data_dir), share)
