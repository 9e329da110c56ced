"""Theme documents: the ``phrased_text`` of a theme's essays, space-joined by ascending ``doc_id``.

One theme may cover much of the corpus, so its document is never materialized as a single value.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    desc,
    expr,
    lit,
    lower,
    regexp_extract_all,
    substring_index,
)

from themeloom.functions.arrays import contiguous, to_numpy
from themeloom.functions.text import WORD_CHARACTER
from themeloom.operators.ordering import (
    number_rows,
    range_partition_and_sort,
    top_per_group,
    with_exclusive_running_total,
)
from themeloom.operators.pair_counts import (
    choose_bucket_count,
    count_and_select_entries,
)
from themeloom.runtime import materialize, run_in_parallel, materialize_as_parquet

TOP_WORDS = 10
MAX_THEME_SHARE = 0.5

_CANDIDATE_SCHEMA = "entry string, occurrences bigint, holders bigint, squares double"


def sort_by_theme(essays: DataFrame) -> DataFrame:
    """Drop essays with null text and sort the rest by ``theme`` and ``doc_id``."""
    non_null_df = essays.filter("phrased_text IS NOT NULL").select(
        "doc_id", "theme", "phrased_text"
    )
    return range_partition_and_sort(non_null_df, ["theme", "doc_id"])


def compute_essay_offsets(sorted_df: DataFrame) -> DataFrame:
    """Compute the code point offsets of each essay from ``sort_by_theme`` in its theme document."""
    lengths_df = sorted_df.selectExpr(
        "doc_id", "theme", "range_no", "length(phrased_text) + 1 AS room"
    )
    offsets_df = with_exclusive_running_total(
        lengths_df, "theme", "doc_id", "room", "start_char"
    )
    return offsets_df.selectExpr(
        "doc_id", "theme", "start_char", "start_char + room - 1 AS end_char"
    )


def _get_cross_essay_pairs(tokenised_df: DataFrame) -> DataFrame:
    """Pair each essay's last token with the first token of its theme's next non-empty essay."""
    non_empty_df = tokenised_df.drop("line").filter("opening <> ''")
    numbered_df = number_rows(non_empty_df, ["theme", "doc_id"], "place")
    next_df = numbered_df.selectExpr(
        "theme", "place - 1 AS place", "opening AS next_opening"
    )
    adjacent_df = numbered_df.join(next_df, ["theme", "place"])
    return adjacent_df.selectExpr("theme", "concat(closing, ' ', next_opening) AS line")


def _select_candidates(counts: pa.Table, top_n: int, max_doc_freq: float) -> pa.Table:
    """Select the words in one bucket that could rank in their theme's ``top_n``.

    Within a theme, words with equal document frequency (``holders``) rank by occurrences alone.
    Each such group's top word stores the sum of squared counts in ``squares``, for the L2 norm.
    """
    word_ids, theme_ids = (
        to_numpy(contiguous(counts[name]).dictionary_encode("encode").indices).astype(
            np.int64
        )
        for name in ("entry", "theme")
    )
    doc_freqs = np.bincount(word_ids)[word_ids]
    occurrences = to_numpy(counts["occurrences"])
    group_keys = theme_ids << 32 | doc_freqs
    eligible_rows = np.flatnonzero(doc_freqs <= max_doc_freq)
    order = eligible_rows[
        np.lexsort((-occurrences[eligible_rows], group_keys[eligible_rows]))
    ]
    _, starts, sizes = np.unique(
        group_keys[order], return_index=True, return_counts=True
    )
    sorted_counts = occurrences[order]
    squares = np.zeros(len(order))
    squares[starts] = np.add.reduceat(
        np.square(sorted_counts, dtype=np.float64), starts
    )
    is_candidate = sorted_counts >= np.repeat(
        sorted_counts[starts + sizes.clip(1, max(top_n, 1)) - 1], sizes
    )
    candidates = counts.take(order[is_candidate]).append_column(
        "holders", [doc_freqs[order[is_candidate]]]
    )
    return candidates.append_column("squares", [squares[is_candidate]])


def get_top_words(
    essays: DataFrame, top_n: int = TOP_WORDS, max_share: float = MAX_THEME_SHARE
) -> DataFrame:
    """Return each theme's top unigrams and bigrams, ranked by TF-IDF over the theme documents.

    Words found in more than ``max_share`` of the themes are dropped. The IDF is smoothed, and each
    theme's weights are L2-normalised to give the ``score``.
    """
    tokens = regexp_extract_all(
        lower("phrased_text"), lit(f"{WORD_CHARACTER}{{2,}}"), 0
    )
    # Counting scans the stored lines once; cross-essay pairs read only the first and last tokens.
    tokenised_df = materialize_as_parquet(
        essays.select(
            "theme", "doc_id", array_join(tokens, " ").alias("line")
        ).withColumns(
            {
                "opening": substring_index("line", " ", 1),
                "closing": substring_index("line", " ", -1),
            }
        )
    )
    num_themes, cross_essay_df = run_in_parallel(
        essays.sparkSession,
        tokenised_df.select("theme").distinct().count,
        lambda: _get_cross_essay_pairs(tokenised_df),
    )
    within_essay_df = tokenised_df.selectExpr(
        "theme", "array(line) AS lines", "true AS with_words"
    )
    texts_df = within_essay_df.union(
        cross_essay_df.selectExpr("theme", "array(line)", "false")
    )
    candidates_df = count_and_select_entries(
        texts_df,
        choose_bucket_count(within_essay_df),
        lambda counts: _select_candidates(counts, top_n, max_share * num_themes),
        f"theme {dict(essays.dtypes)['theme']}, {_CANDIDATE_SCHEMA}",
        by=["theme"],
    )
    idf = f"(ln({1 + num_themes} / (1 + holders)) + 1)"
    weighted_df = materialize(candidates_df).selectExpr(
        "theme",
        "entry AS word",
        f"occurrences * {idf} AS weight",
        f"{idf} AS idf",
        "squares",
    )
    norms_df = weighted_df.groupBy("theme").agg(
        expr("sqrt(sum(squares * idf * idf)) AS norm")
    )
    top_words_df = top_per_group(
        weighted_df, ["theme"], [desc("weight"), "word"], top_n, "word_rank"
    )
    scored_df = top_words_df.join(norms_df, "theme").withColumn(
        "score", col("weight") / col("norm")
    )
    return scored_df.select("theme", "word_rank", "word", "score")
