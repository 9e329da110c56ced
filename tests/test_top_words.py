"""Top words stay exact even though few candidates are materialized. All texts are synthetic."""

from tests.support import assert_rows_equal
from themeloom.operators import theme_text
from themeloom.plans import themes, themes_sql
from themeloom.runtime import materialize, create_small_df


def test_only_candidate_words_are_materialized(spark, folder, monkeypatch):
    def make_text(theme, doc_id):
        positions = range(doc_id * 3_000, (doc_id + 1) * 3_000)
        return " ".join(f"t{theme}w{n % 600 if n % 2 else n}" for n in positions)

    rows = [
        dict(doc_id=n, reader_theme=n % 2, phrased_text=make_text(n % 2, n))
        for n in range(9)
    ]
    folder.write("phrased_docs", rows)
    row_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(theme_text, "materialize", materialize_spy)
    result_df = themes.theme_top_words(spark, folder.path, num_words=2)
    assert_rows_equal(
        result_df,
        folder.sql(f"SELECT * FROM ({themes_sql.TOP_WORDS}) WHERE word_rank <= 2"),
    )
    assert 0 < max(row_counts) < 3_000


def test_rarer_theme_specific_words_and_ties_keep_their_rank(spark, folder):
    tied_words = " ".join(f"w{n}" for n in range(900))
    texts = [
        (0, "both " * 5 + "own " * 4),
        (1, "both"),
        (1, "!"),
        (1, "End"),
        (2, tied_words),
        (3, None),
    ]
    rows = [
        dict(doc_id=n, reader_theme=row[0], phrased_text=row[1])
        for n, row in enumerate(texts)
    ]
    folder.write("phrased_docs", rows)
    assert_rows_equal(
        themes.theme_top_words(spark, folder.path), folder.sql(themes_sql.TOP_WORDS)
    )


def test_themes_with_identical_vocabularies_have_no_top_words(spark):
    rows = [(1, 0, "same words"), (2, 1, "same words")]
    essays_df = create_small_df(
        spark, rows, "doc_id bigint, theme int, phrased_text string"
    )
    assert theme_text.get_top_words(essays_df).count() == 0
