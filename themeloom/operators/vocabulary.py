"""Vocabulary reports: the effect of dictionary limits, out-of-vocabulary rates and growth."""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
)

from themeloom.functions.text import words
from themeloom.operators.dictionary import (
    filter_dictionary,
    distinct_terms,
    term_statistics,
)
from themeloom.operators.sharing import collect_bounded, select_hot_keys, join_skewed
from themeloom.operators.side_table import DistributedSideTable, SideTable
from themeloom.runtime import run_in_parallel, create_small_df

# A HyperLogLog sketch with 2**14 registers counts distinct values with a standard error below 1%.
SKETCH_BITS = 14

_CUT_SCHEMA = (
    "no_below int, no_above_percent int, keep_n int, "
    "terms_kept bigint, occurrences_kept bigint, empty_documents bigint"
)


class _Limits(NamedTuple):
    no_below: int
    no_above_percent: int
    keep_n: int


def _explode_tokens(documents_df: DataFrame, *keep_cols: str) -> DataFrame:
    return documents_df.select(
        *keep_cols, explode(words("phrased_text")).alias("token")
    )


def _get_retained_id_ranges(
    ranked_df: DataFrame, limit_grid: Sequence[_Limits], num_docs: int
) -> list[range]:
    """Return the token ids retained by each set of limits.

    Ids are ordered by document frequency, so each result is a contiguous range.
    """
    bound_exprs = (
        f"array(count_if(doc_freq * 100 > {limits.no_above_percent * num_docs}), "
        f"count_if(doc_freq >= {limits.no_below}))"
        for limits in limit_grid
    )
    bounds_row = ranked_df.selectExpr(*bound_exprs).first()
    return [
        range(*bounds)[: limits.keep_n or None]
        for limits, bounds in zip(limit_grid, bounds_row)
    ]


def _count_occurrences_in_ranges(
    ranked_df: DataFrame, id_ranges: Sequence[range]
) -> Row:
    sum_exprs = (
        f"coalesce(sum(if(token_id BETWEEN {ids.start} AND {ids.stop - 1}, frequency, 0)), 0)"
        for ids in id_ranges
    )
    return ranked_df.selectExpr(*sum_exprs).first()


def _count_documents_in_ranges(
    documents_df: DataFrame, ranked_df: DataFrame, id_ranges: Sequence[range]
) -> Row:
    """For each range, count the documents that contain at least one of its token ids.

    A document matches if its smallest id at or above the range's start falls within the range.
    """
    doc_terms_df = documents_df.select(
        "doc_id", explode(distinct_terms()).alias("token")
    )
    min_id_exprs = (
        expr(f"min(token_id) FILTER (WHERE token_id >= {start}) AS first_from_{start}")
        for start in {ids.start for ids in id_ranges}
    )
    min_ids_df = (
        join_skewed(doc_terms_df, ranked_df, ["token"], "doc_freq")
        .groupBy("doc_id")
        .agg(*min_id_exprs)
    )
    count_exprs = (
        f"count_if(first_from_{ids.start} < {ids.stop})" for ids in id_ranges
    )
    return min_ids_df.selectExpr(*count_exprs).first()


def compare_vocabulary_limits(
    documents_df: DataFrame,
    no_below: Sequence[int],
    no_above_percent: Sequence[int],
    keep_n: Sequence[int],
) -> DataFrame:
    """Count retained terms, retained occurrences and empty documents per combination of limits.

    The text is scanned twice regardless of the number of combinations. A ``keep_n`` of 0 means
    no limit.
    """
    spark = documents_df.sparkSession
    limit_grid = [
        _Limits(*limits) for limits in product(no_below, no_above_percent, keep_n)
    ]
    num_docs = documents_df.count()
    ranked_df = filter_dictionary(term_statistics(documents_df), no_below=1)
    id_ranges = _get_retained_id_ranges(ranked_df, limit_grid, num_docs)
    occurrence_counts, doc_counts = run_in_parallel(
        spark,
        lambda: _count_occurrences_in_ranges(ranked_df, id_ranges),
        lambda: _count_documents_in_ranges(documents_df, ranked_df, id_ranges),
    )
    rows = [
        (*limits, len(ids), occurrence_count, num_docs - doc_count)
        for limits, ids, occurrence_count, doc_count in zip(
            limit_grid, id_ranges, occurrence_counts, doc_counts
        )
    ]
    return create_small_df(spark, rows, _CUT_SCHEMA)


def compute_oov_rates(documents_df: DataFrame, model_terms_df: DataFrame) -> DataFrame:
    """Report out-of-vocabulary (OOV) terms and documents with no known terms, per model and year.

    Each token has one flag per model, so the number of joins does not grow with the model count.
    """
    models = collect_bounded(
        model_terms_df.select("model_key").distinct(), "the list of models"
    )
    flag_cols = {
        model_key: f"known_to_{index}"
        for index, (model_key,) in enumerate(sorted(models))
    }
    vocab_df = model_terms_df.groupBy("token").agg(
        F.max("doc_freq").alias("doc_freq"),
        *(
            F.max(col("model_key") == model_key).alias(flag)
            for model_key, flag in flag_cols.items()
        ),
    )

    def aggregate_per_model(sql_template: str) -> Column:
        agg_exprs = (
            expr(sql_template.format(known=flag)) for flag in flag_cols.values()
        )
        return array(*agg_exprs).cast("array<bigint>")

    tokens_df = _explode_tokens(documents_df, "doc_id", "app_year")
    oov_counts_df = (
        tokens_df.groupBy("app_year", "token")
        .agg(count("*").alias("frequency"))
        .join(vocab_df, "token", "left")
        .groupBy("app_year")
        .agg(
            F.sum("frequency").alias("occurrences"),
            aggregate_per_model("sum(if({known}, 0, frequency))").alias(
                "missed_occurrences"
            ),
            aggregate_per_model("count_if({known} IS NOT TRUE)").alias("missed_terms"),
        )
    )
    doc_coverage_df = (
        join_skewed(tokens_df, vocab_df, ["token"], "doc_freq")
        .groupBy("doc_id")
        .agg(*(F.max(name).alias(name) for name in ["app_year", *flag_cols.values()]))
        .groupBy("app_year")
        .agg(aggregate_per_model("count_if({known})").alias("seen_documents"))
    )
    models = posexplode(lit(list(flag_cols)).cast("array<string>"))
    return (
        documents_df.groupBy("app_year")
        .agg(count("*").alias("documents"))
        .join(oov_counts_df, "app_year", "left")
        .join(doc_coverage_df, "app_year", "left")
        .select("*", models.alias("model", "model_key"))
        .selectExpr(
            "model_key",
            "app_year",
            "coalesce(occurrences, 0) AS occurrences",
            "coalesce(get(missed_occurrences, model), 0) AS unknown_occurrences",
            "coalesce(get(missed_terms, model), 0) AS unknown_terms",
            "get(missed_occurrences, model) / occurrences AS unknown_share",
            "documents - coalesce(get(seen_documents, model), 0) AS blind_documents",
        )
    )


def estimate_growth(documents_df: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct terms from one mergeable HLL sketch per year."""
    tokens_df = documents_df.select(
        "app_year", explode_outer(words("phrased_text")).alias("token")
    )
    yearly_df = tokens_df.groupBy("app_year").agg(
        count("token").alias("occurrences"),
        hll_sketch_agg("token", SKETCH_BITS).alias("sketch"),
    )
    # An unpartitioned window is safe here because there is only one row per year.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("app_year"))
    return yearly_df.select(
        "app_year",
        "occurrences",
        hll_sketch_estimate("sketch").alias("year_terms"),
        hll_sketch_estimate(cumulative_sketch).alias("terms_so_far"),
    )


def estimate_frequent_terms(documents_df: DataFrame, min_share: float) -> DataFrame:
    """Estimate the most frequent terms per year.

    The result includes every term with at least ``min_share`` of the year's occurrences and none
    below half of that. A frequent-items sketch with ``16 / min_share`` counters has an error below
    ``min_share / 4``, so tasks shuffle one sketch per year regardless of vocabulary size.
    """
    sketch_sql = f"approx_top_k(token, {round(2 / min_share)}, {round(16 / min_share)}) AS frequent"
    return (
        _explode_tokens(documents_df, "app_year")
        .groupBy("app_year")
        .agg(count("*").alias("total"), expr(sketch_sql))
        .selectExpr("app_year", "inline(frequent) AS (token, frequency)", "total")
        .filter(col("frequency") >= 0.75 * min_share * col("total"))
    )


def get_oov_term_events(documents_df: DataFrame, dictionary: SideTable) -> DataFrame:
    """Return one event per document and out-of-vocabulary term, timestamped by ``phrased_at``."""
    doc_terms_df = documents_df.select(
        explode(distinct_terms()).alias("token"), "phrased_at"
    )
    if isinstance(dictionary, DistributedSideTable):
        doc_terms_df = doc_terms_df.join(
            select_hot_keys(dictionary.frame, "doc_freq"), "token", "left_anti"
        )
    return doc_terms_df.join(dictionary.joinable, "token", "left_anti")
