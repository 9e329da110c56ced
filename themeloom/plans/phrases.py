"""Jobs that train, apply and evaluate phrase models on lemmatised essays."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from themeloom.operators import phrase_mining
from themeloom.operators.lemmas import explode_sentences
from themeloom.operators.phrase_joining import join_phrases, build_phrase_table
from themeloom.operators.phrase_mining import (
    MIN_COUNT,
    THRESHOLD,
    Counts,
    accept_phrases,
)
from themeloom.plans.phrasing import PhrasingPipeline
from themeloom.runtime import materialize, run_in_parallel, create_small_df
from themeloom.sources.inbox import Batch, DeliveryLog, read_batches
from themeloom.sources.lines import save_lines
from themeloom.sources.models import load_phrases, get_model_store
from themeloom.sources.resources import Language
from themeloom.sources.store import Store, Version
from themeloom.sources.tables import load_table

_YEARLY_SCHEMA = (
    "as_of_year int, first_word string, middle string, last_word string, "
    "pair_count bigint, score double"
)


def _load_essays(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "sentence_docs", spread=True)


def _compute_counts(spark: SparkSession, data_dir: str) -> Counts:
    return Counts.of(
        _load_essays(spark, data_dir), Language(spark, data_dir).connectors
    )


def count_phrase_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidate bigrams and their unigrams, allowing connectors between the two words."""
    return _compute_counts(spark, data_dir).pairs()


def learn_bigram_phrases(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_count: int = MIN_COUNT,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Learn and save bigram phrases (collocations)."""
    pipeline = PhrasingPipeline(
        Store.open(spark, output), Language(spark, data_dir), min_count, threshold
    )
    return pipeline.learn(_load_essays(spark, data_dir), pass_no=1).drop("pass_no")


def learn_trigram_phrases(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_count: int = MIN_COUNT,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Learn bigrams, merge them into single tokens, then learn longer phrases in a second pass."""
    pipeline = PhrasingPipeline(
        Store.open(spark, output), Language(spark, data_dir), min_count, threshold
    )
    essays = _load_essays(spark, data_dir)
    bigrams = pipeline.learn(essays, pass_no=1)
    bigram_docs = pipeline.join(essays, bigrams, pass_no=1)
    trigrams = pipeline.learn(bigram_docs, pass_no=2)
    pipeline.join(bigram_docs, trigrams, pass_no=2)
    return bigrams.unionByName(trigrams)


def apply_saved_phrases(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Apply saved phrases and return each sentence's tokens after the bigram and trigram passes."""
    connectors = Language(spark, data_dir).connectors
    phrases = build_phrase_table(load_phrases(spark, data_dir, models))
    bigram_docs = join_phrases(
        _load_essays(spark, data_dir).drop("app_year"), phrases, connectors, [1]
    )
    with_bigram_lines = bigram_docs.withColumn("bigram_lines", col("sentence_lines"))
    trigram_docs = materialize(
        join_phrases(with_bigram_lines, phrases, connectors, [2])
    )
    lines = (
        explode_sentences(trigram_docs, "essay_id", "bigram_lines")
        .filter("line <> ''")
        .selectExpr(
            "essay_id", "sent_no", "bigram_lines[sent_no] AS bigram", "line AS trigram"
        )
    )
    store = Store.open(spark, output)
    run_in_parallel(
        spark,
        lambda: save_lines(store, "bigram_lines", lines, "bigram"),
        lambda: save_lines(store, "trigram_lines", lines, "trigram"),
    )
    return lines.selectExpr(
        "essay_id",
        "sent_no",
        "split(bigram, ' ') AS bigram_tokens",
        "split(trigram, ' ') AS trigram_tokens",
    )


def phrase_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    min_counts: Sequence[int] = (2, 5),
    thresholds: Sequence[int] = (60, 500),
) -> DataFrame:
    """Compare phrase mining settings by accepted phrase count and essay coverage."""
    essays = _load_essays(spark, data_dir)
    connectors = Language(spark, data_dir).connectors
    return phrase_mining.compare_settings(
        essays, connectors, "essay_id", min_counts, thresholds
    )


def phrase_model_drift(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Compare saved bigram phrases with those in the current data, to decide when to retrain."""
    saved_bigrams = load_phrases(spark, data_dir, models).filter("pass_no = 1")
    return phrase_mining.compare_with_saved(
        _compute_counts(spark, data_dir), saved_bigrams
    )


def approx_phrase_mining(
    spark: SparkSession,
    data_dir: str,
    min_count: int = MIN_COUNT,
    threshold: float = THRESHOLD,
    filter_bits: int | None = None,
) -> DataFrame:
    """Learn bigram phrases when there are too many distinct pairs to count exhaustively.

    Candidates are pruned by their unigram counts, using a filter that is sized from the
    corpus unless ``filter_bits`` is given.
    """
    essays = load_table(spark, data_dir, "sentence_docs")
    connectors = Language(spark, data_dir).connectors
    counts = phrase_mining.estimate_counts(
        essays, connectors, min_count, threshold, filter_bits
    )
    return accept_phrases(counts, min_count, threshold)


def _update_cumulative_counts(
    store: Store,
    batches: Sequence[Batch],
    prior_year_counts: Version | None,
    connectors: list[str],
) -> Version:
    """Add unprocessed batches to the stored counts, falling back to the prior year's as a base."""
    stored = store.latest("counts")
    stored = stored if stored and stored.notes["connectors"] == connectors else None
    base = stored or prior_year_counts
    pending = [
        batch
        for batch in batches
        if not base or batch.name not in base.notes["includes"]
    ]
    if not pending:
        return base
    counts_df = phrase_mining.add_counts(
        base and base.read(), read_batches(pending), connectors
    )
    names = [batch.name for batch in batches]
    return store.save("counts", counts_df, includes=names, connectors=connectors)


def _save_phrases(store: Store, year: int, counts: Version) -> DataFrame:
    def build_phrases() -> DataFrame:
        phrases = accept_phrases(Counts(counts.read(), counts.rows))
        return phrases.select(lit(year).alias("as_of_year"), "*")

    return (
        store.restartable([], counts=counts.name).stage("phrases", build_phrases).read()
    )


def merge_phrase_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add each year's essays to the stored counts, and save the phrases as of that year.

    Only essays not yet ingested into the output directory are counted; earlier ones need not stay
    in the input. A late-arriving or corrected essay updates its own year and all later years.
    """
    store = Store.open(spark, output)
    connectors = Language(spark, data_dir).connectors
    batches = DeliveryLog(store / "inbox/sentence_docs", "essay_id").receive(
        data_dir,
        "sentence_docs",
        lambda essays: essays.withColumnRenamed("app_year", "batch"),
    )
    counts, tasks = None, []
    for year in sorted({batch.value for batch in batches}):
        year_store = get_model_store(store) / f"as_of_{year}"
        cumulative_batches = [batch for batch in batches if batch.value <= year]
        counts = _update_cumulative_counts(
            year_store, cumulative_batches, counts, connectors
        )
        tasks.append(partial(_save_phrases, year_store, year, counts))
    empty_df = create_small_df(spark, [], _YEARLY_SCHEMA)
    return reduce(DataFrame.unionByName, run_in_parallel(spark, *tasks), empty_df)
