"""Jobs that analyze reader-assigned themes."""

import numpy as np
import pytest

from tests.plain_models import get_valid_embeddings
from tests.support import (
    as_tuples,
    assert_rows_equal,
    read_dataset_lines,
    read_part_files,
    versions,
)
from themeloom.operators.centroids import (
    compute_pairwise_distances,
    refine_by_kmeans,
    with_two_nearest,
)
from themeloom.operators.sharing import BROADCAST_SETTING
from themeloom.plans import themes, themes_sql
from themeloom.runtime import session_settings


@pytest.mark.parametrize(
    "job, statement",
    [
        (themes.theme_top_words, themes_sql.TOP_WORDS),
        (themes.theme_centroids, themes_sql.CENTROIDS),
        (themes.centroid_distances, themes_sql.DISTANCES_TO_CENTROID),
        (themes.theme_compactness, themes_sql.COMPACTNESS),
        (themes.centroid_distance_histogram, themes_sql.DISTANCE_HISTOGRAM),
        (themes.assign_nearest_theme, themes_sql.NEAREST_THEMES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_sql(spark, data, many_partitions, job, statement):
    assert_rows_equal(job(spark, data.path), data.sql(statement))


def test_theme_documents_are_written_in_order(spark, data, many_partitions, output):
    assert_rows_equal(
        themes.theme_documents(spark, data.path, output),
        data.sql(themes_sql.ESSAY_OFFSETS),
    )
    for theme in range(5):
        essays = sorted(
            (r["doc_id"], r["phrased_text"])
            for r in data.rows("phrased_docs", reader_theme=theme)
        )
        expected = " ".join(text for _, text in essays if text is not None)
        assert read_part_files(versions(output)[0] / f"theme={theme}") == expected
    assert len(list((versions(output)[0] / "theme=0").glob("part-*"))) > 1


def test_distance_matrix_is_written_with_shape_header(spark, data, output):
    expected = data.sql(themes_sql.DISTANCES_BETWEEN_CENTROIDS)
    assert_rows_equal(
        themes.centroid_distance_matrix(spark, data.path, output), expected
    )
    lines = read_dataset_lines(output, "centroid_distances")
    matrix = np.loadtxt(lines)
    assert lines[0] == f"#{len(matrix)}\t{len(matrix)}"
    assert matrix.ravel() == pytest.approx(
        [distance for *_, distance in sorted(as_tuples(expected))]
    )
    assert (matrix == matrix.T).all() and not matrix.diagonal().any()


@pytest.mark.parametrize("iterations", [1, 100])
def test_kmeans_initialized_from_reader_theme_centroids(spark, data, iterations):
    embeddings = get_valid_embeddings(data)
    reader_themes = {
        row["doc_id"]: row["reader_theme"] for row in data.rows("phrased_docs")
    }
    points, labels = np.array(list(embeddings.values())), np.array(
        [reader_themes[doc_id] for doc_id in embeddings]
    )
    centroids = {
        theme: points[labels == theme].mean(axis=0)
        for theme in sorted(set(labels) - {None})
    }
    for _ in range(iterations):
        distances = [
            np.linalg.norm(points - centroid, axis=1) for centroid in centroids.values()
        ]
        labels = np.array(list(centroids))[np.argmin(distances, axis=0)]
        centroids |= {
            theme: points[labels == theme].mean(axis=0) for theme in set(labels)
        }
    expected = [
        (doc_id, theme, float(np.linalg.norm(embeddings[doc_id] - centroids[theme])))
        for doc_id, theme in zip(embeddings, labels.tolist())
    ]
    assert_rows_equal(
        themes.refine_themes_kmeans(spark, data.path, max_iterations=iterations),
        expected,
    )


def test_second_nearest_is_null_with_single_theme(spark, folder):
    folder.write("phrased_docs", [dict(doc_id=1, reader_theme=4), dict(doc_id=2)])
    folder.write(
        "doc_vectors", [dict(doc_id=n, embedding=[0.0] * 111 + [n]) for n in (1, 2)]
    )
    assert_rows_equal(
        themes.assign_nearest_theme(spark, folder.path), [(2, 4, 1.0, None, None)]
    )


def test_large_centroid_table_is_broadcast_in_shards(spark):
    num_themes = 2_500
    centroids_df = spark.range(num_themes).selectExpr(
        "int(id) AS theme", "array(id * 10D, 0D) AS centroid"
    )
    points_df = spark.range(num_themes - 1).selectExpr(
        "id AS doc_id", "array(id * 10D + 5, 0) embedding"
    )
    with session_settings(spark, {BROADCAST_SETTING: 150_000}):
        nearest_df = with_two_nearest(points_df, centroids_df).drop("embedding")
        assert_rows_equal(
            nearest_df, [(n, n, 5.0, n + 1, 5.0) for n in range(num_themes - 1)]
        )
        assignments_df, refined_centroids_df = refine_by_kmeans(points_df, centroids_df)
        assert_rows_equal(assignments_df, [(n, n, 0.0) for n in range(num_themes - 1)])
        assert refined_centroids_df.count() == num_themes
        distances_df = compute_pairwise_distances(centroids_df, "theme")
        assert (
            distances_df.filter("distance = 10 * abs(theme_a - theme_b)").count()
            == num_themes**2
        )
