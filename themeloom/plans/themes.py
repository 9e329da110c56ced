"""Jobs that describe the themes assigned by human readers and extend them to unlabeled essays."""

from pyspark.sql import DataFrame, SparkSession

from themeloom.operators import theme_text
from themeloom.operators.centroids import (
    MAX_ITERATIONS,
    bin_distances,
    compute_centroids,
    compute_pairwise_distances,
    refine_by_kmeans,
    summarise_distances,
    get_valid_embeddings,
    with_centroid_distance,
    with_two_nearest,
)
from themeloom.operators.side_table import SideTable
from themeloom.runtime import cached, materialize_with_count
from themeloom.sources.lines import save_grouped_text
from themeloom.sources.matrices import save_square_matrix
from themeloom.sources.models import get_model_store
from themeloom.sources.store import Store
from themeloom.sources.tables import load_table


def _read_essays(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    essays = load_table(spark, data_dir, "phrased_docs", spread)
    return essays.filter("reader_theme IS NOT NULL").withColumnRenamed(
        "reader_theme", "theme"
    )


def _load_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_embeddings(load_table(spark, data_dir, "doc_vectors"))


def _load_themed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    essays = _read_essays(spark, data_dir).select(
        "doc_id", "applicant_id", "app_year", "theme"
    )
    return _load_embeddings(spark, data_dir).join(essays, "doc_id")


def _compute_centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    centroids = SideTable.of(theme_centroids(spark, data_dir).drop("documents"))
    distances = with_centroid_distance(
        _load_themed_embeddings(spark, data_dir), centroids, "theme"
    )
    return distances.select(
        "doc_id", "applicant_id", "app_year", "theme", "topic_distance"
    )


def theme_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one concatenated document per theme and return each essay's character offsets."""
    store = Store.open(spark, output)
    sorted_essays = theme_text.sort_by_theme(_read_essays(spark, data_dir))
    save_grouped_text(
        store, "theme_documents", sorted_essays, "theme", "doc_id", "phrased_text"
    )
    return theme_text.compute_essay_offsets(sorted_essays)


def theme_top_words(
    spark: SparkSession, data_dir: str, num_words: int = theme_text.TOP_WORDS
) -> DataFrame:
    """Return each theme's top unigrams and bigrams by TF-IDF."""
    return theme_text.get_top_words(
        _read_essays(spark, data_dir, spread=True), num_words
    )


def theme_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the embeddings of each theme."""
    centroids = compute_centroids(_load_themed_embeddings(spark, data_dir), "theme")
    return centroids.select("theme", "documents", "centroid")


def centroid_distances(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and save each document's distance to its theme centroid."""
    return (
        Store.open(spark, output)
        .save("theme_distances", _compute_centroid_distances(spark, data_dir))
        .read()
    )


def theme_compactness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each theme's document-to-centroid distances to measure its compactness."""
    return summarise_distances(_compute_centroid_distances(spark, data_dir), "theme")


def centroid_distance_histogram(
    spark: SparkSession, data_dir: str, width: float = 0.1
) -> DataFrame:
    """Build a histogram of document-to-centroid distances per theme for plotting compactness."""
    return bin_distances(_compute_centroid_distances(spark, data_dir), "theme", width)


def centroid_distance_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and save pairwise centroid distances to show how similar the themes are."""
    centroids, num_themes = materialize_with_count(theme_centroids(spark, data_dir))
    distances = compute_pairwise_distances(centroids, "theme")
    save_square_matrix(
        Store.open(spark, output), "centroid_distances", distances, num_themes
    )
    return distances


def assign_nearest_theme(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each unlabeled essay its nearest and second-nearest theme by centroid distance."""
    model_store = get_model_store(Store.open(spark, output))
    saved_centroids = model_store.save(
        "theme_centroids", theme_centroids(spark, data_dir)
    )
    unlabeled_docs = load_table(spark, data_dir, "phrased_docs").filter(
        "reader_theme IS NULL"
    )
    embeddings = _load_embeddings(spark, data_dir).join(
        unlabeled_docs, "doc_id", "left_semi"
    )
    return with_two_nearest(embeddings, saved_centroids.read()).drop("embedding")


def refine_themes_kmeans(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Assign themes to all documents with k-means, initialized from the reader theme centroids."""
    initial_centroids = theme_centroids(spark, data_dir)
    with cached(_load_embeddings(spark, data_dir)) as embeddings:
        assignments, centroids = refine_by_kmeans(
            embeddings, initial_centroids, max_iterations
        )
    get_model_store(Store.open(spark, output)).save("refined_centres", centroids)
    return assignments
