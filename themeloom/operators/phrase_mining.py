"""Phrase detection using the collocation score of Mikolov et al. (2013).

Documents have a ``sentence_lines`` column. *Words* are tokens other than connectors such as 'of'.
A *pair* is two consecutive words in a sentence plus the connectors between them (``middle``).
"""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    posexplode_outer,
    transform,
    when,
    xxhash64,
)

from themeloom.functions.text import words
from themeloom.operators.pair_counts import (
    choose_bucket_count,
    count_and_select_entries,
)
from themeloom.operators.sharing import broadcast_rows, join_skewed
from themeloom.operators.vocabulary import SKETCH_BITS
from themeloom.runtime import (
    materialize,
    materialize_with_count,
    run_in_parallel,
    create_small_df,
)

MIN_COUNT = 5
THRESHOLD = 60
FILTER_BITS_PER_WORD = 32
PAIR_COLUMNS = ["first_word", "middle", "last_word"]

_SETTING_SCHEMA = (
    "min_count int, threshold int, phrases bigint, occurrences bigint, essays bigint"
)


class Counts(NamedTuple):
    """Materialized output of ``count_entries`` and the number of distinct words and pairs."""

    table: DataFrame
    entries: int

    @classmethod
    def of(
        cls, documents: DataFrame, connectors: Sequence[str], cutoff: int = 0
    ) -> "Counts":
        """Count all words and pairs, and materialize those with a count above ``cutoff``."""
        counts_df = materialize(count_entries(documents, connectors, cutoff))
        (num_entries,) = counts_df.selectExpr(
            "sum(if(first_word IS NULL, occurrences, 1))"
        ).first()
        return cls(counts_df.filter("first_word IS NOT NULL"), num_entries or 0)

    def pairs(self, cutoff: int = 0) -> DataFrame:
        """Return pairs occurring more than ``cutoff`` times, with their pair and word counts."""
        frequent = self.table.filter(col("occurrences") > cutoff)
        pairs = frequent.filter("last_word IS NOT NULL").withColumnRenamed(
            "occurrences", "pair_count"
        )
        word_counts = frequent.filter("last_word IS NULL").select(
            "first_word", "occurrences"
        )
        for prefix in ("first", "last"):
            lookup_df = word_counts.toDF(f"{prefix}_word", f"{prefix}_count")
            pairs = join_skewed(pairs, lookup_df, [f"{prefix}_word"], f"{prefix}_count")
        return pairs.select(*PAIR_COLUMNS, "pair_count", "first_count", "last_count")


def explode_word_occurrences(
    documents: DataFrame, connectors: Sequence[str], *keep_cols: str
) -> DataFrame:
    """Return one row per word occurrence with the pair it starts (null at the end of a sentence)."""
    lines = documents.select(*keep_cols, explode("sentence_lines").alias("line"))
    tokens = lines.select(*keep_cols, words("line").alias("tokens"))
    word_positions = array_compact(
        transform("tokens", lambda token, pos: when(~token.isin(list(connectors)), pos))
    )
    # posexplode_outer stops Spark from inferring a filter that would tokenize every line again.
    exploded = tokens.withColumn("places", word_positions).select(
        "*", posexplode_outer("places").alias("word_no", "place")
    )
    with_next = exploded.filter("place IS NOT NULL").selectExpr(
        "*", "get(places, word_no + 1) AS next"
    )
    middle_sql = "slice(tokens, place + 2, next - place - 1)"
    return with_next.selectExpr(
        *keep_cols,
        "get(tokens, place) AS first_word",
        f"if(next = place + 1, '', array_join({middle_sql}, ' ')) AS middle",
        "get(tokens, next) AS last_word",
    )


def _explode_entry_occurrences(
    documents: DataFrame, connectors: Sequence[str], *keep_cols: str
) -> DataFrame:
    word_and_pair = "stack(2, true, null, null, false, middle, last_word)"
    return (
        explode_word_occurrences(documents, connectors, *keep_cols)
        .selectExpr(
            *keep_cols, "first_word", f"{word_and_pair} AS (alone, middle, last_word)"
        )
        .filter("alone OR last_word IS NOT NULL")
    )


def _count(entry_occurrences: DataFrame) -> DataFrame:
    return entry_occurrences.groupBy(*PAIR_COLUMNS).agg(
        F.count("*").alias("occurrences")
    )


def count_entries(
    documents: DataFrame, connectors: Sequence[str], cutoff: int = 0
) -> DataFrame:
    """Count the ``occurrences`` of each pair and word. Word rows have a null ``last_word``.

    Entries with a count at or below ``cutoff`` are dropped. Summary rows with null word columns
    record how many were dropped.
    """

    def prune_rare_entries(counts: pa.Table) -> pa.Table:
        frequent = counts.filter(pc.greater(counts["occurrences"], cutoff))
        summary = (
            [{"occurrences": len(counts) - len(frequent)}]
            if len(frequent) < len(counts)
            else []
        )
        return pa.concat_tables(
            [frequent, pa.Table.from_pylist(summary, frequent.schema)]
        ).combine_chunks()

    texts = documents.selectExpr("sentence_lines AS lines", "true AS with_words")
    schema = "entry string, occurrences bigint"
    counts = count_and_select_entries(
        texts, choose_bucket_count(texts), prune_rare_entries, schema, connectors
    )
    middle_sql = "array_join(slice(tokens, 2, size(tokens) - 2), ' ')"
    return counts.selectExpr("split(entry, ' ') AS tokens", "occurrences").selectExpr(
        "get(tokens, 0) AS first_word",
        f"if(size(tokens) > 1, {middle_sql}, null) AS middle",
        "if(size(tokens) > 1, element_at(tokens, -1), null) AS last_word",
        "occurrences",
    )


def add_counts(
    previous_counts: DataFrame | None, changes: DataFrame, connectors: Sequence[str]
) -> DataFrame:
    """Update counts incrementally, adding documents or subtracting those whose ``sign`` is -1."""
    deltas = _explode_entry_occurrences(changes, connectors, "sign")
    deltas = deltas.selectExpr(*PAIR_COLUMNS, "bigint(sign) AS occurrences")
    combined = (
        deltas if previous_counts is None else previous_counts.unionByName(deltas)
    )
    totals = combined.groupBy(*PAIR_COLUMNS).agg(
        F.sum("occurrences").alias("occurrences")
    )
    return totals.filter("occurrences > 0")


def phrase_score(num_entries: int, min_count: int) -> Column:
    """Score a pair by observed over expected frequency, discounted to penalize rare pairs."""
    expected = col("first_count").cast("double") * col("last_count")
    return (col("pair_count") - min_count) * float(num_entries) / expected


def accept_phrases(
    counts: Counts, min_count: int = MIN_COUNT, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the pairs that score above the threshold, with ``pair_count`` and ``score``."""
    if threshold < 0:
        raise ValueError("the phrase threshold must not be negative")
    scored = counts.pairs(min_count).withColumn(
        "score", phrase_score(counts.entries, min_count)
    )
    return scored.filter(col("score") > threshold).select(
        *PAIR_COLUMNS, "pair_count", "score"
    )


def compare_settings(
    documents: DataFrame,
    connectors: Sequence[str],
    key_col: str,
    min_counts: Sequence[int],
    thresholds: Sequence[int],
) -> DataFrame:
    """Count phrases, occurrences and essays with a phrase for each minimum count and threshold.

    Each pair has a bitmask with one bit per setting, so all settings share two passes over the text.
    """
    settings = list(product(min_counts, thresholds))
    if not 0 < len(settings) < 64 or min(thresholds) < 0:
        raise ValueError("give 1 to 63 settings, none with a negative threshold")
    counts = Counts.of(documents, connectors, min(min_counts))
    bitmask = sum(
        (phrase_score(counts.entries, min_count) > threshold).cast("bigint") * 2**bit
        for bit, (min_count, threshold) in enumerate(settings)
    )
    phrases = materialize(
        counts.pairs(min(min_counts)).withColumn("bits", bitmask).filter("bits > 0")
    )
    occurrences = explode_word_occurrences(documents, connectors, key_col)
    matches = join_skewed(occurrences, phrases, PAIR_COLUMNS, "pair_count")
    essays = matches.groupBy(key_col).agg(bit_or("bits").alias("bits"))

    def sum_by_setting(df: DataFrame, value_sql: str) -> Row:
        sums = (
            f"coalesce(sum(getbit(bits, {bit}) * {value_sql}), 0)"
            for bit in range(len(settings))
        )
        return df.selectExpr(*sums).first()

    totals = (
        sum_by_setting(phrases, "1"),
        sum_by_setting(phrases, "pair_count"),
        sum_by_setting(essays, "1"),
    )
    rows = [(*setting, *metrics) for setting, *metrics in zip(settings, *totals)]
    return create_small_df(documents.sparkSession, rows, _SETTING_SCHEMA)


def compare_with_saved(
    counts: Counts,
    saved: DataFrame,
    min_count: int = MIN_COUNT,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Compare current and saved phrases, labelling each as 'kept', 'new' or 'lost'."""
    saved_scores = saved.select(*PAIR_COLUMNS, col("score").alias("saved_score"))
    relevant = counts.table.join(saved_scores, PAIR_COLUMNS, "left").filter(
        f"last_word IS NULL OR occurrences > {min_count} OR saved_score IS NOT NULL"
    )
    current_pairs = Counts(relevant.drop("saved_score"), counts.entries).pairs()
    scored = current_pairs.withColumn("score", phrase_score(counts.entries, min_count))
    accepted = col("score") > threshold
    was_saved = col("saved_score").isNotNull()
    status = when(accepted & was_saved, "kept").when(accepted, "new").otherwise("lost")
    return (
        scored.join(saved_scores, PAIR_COLUMNS, "full")
        .filter(accepted | was_saved)
        .select(
            *PAIR_COLUMNS, status.alias("status"), "pair_count", "score", "saved_score"
        )
        .fillna({"pair_count": 0})
    )


def _apply_word_bloom_filter(
    pairs: DataFrame, candidate_words: DataFrame, num_bits: int
) -> DataFrame:
    """Keep pairs whose words both pass a size-limited Bloom filter of ``candidate_words``."""
    num_cells = min(max(1, num_bits // 64), broadcast_rows(pairs.sparkSession, 2))

    def build_hash_exprs(word_col: str) -> tuple[str, str]:
        return (
            f"pmod(xxhash64({word_col}) >> 6, {num_cells}) AS cell",
            f"int(xxhash64({word_col}) & 63) AS bit",
        )

    bitmask = expr("bit_or(shiftleft(1L, bit)) AS bits")
    masks = materialize(
        candidate_words.selectExpr(*build_hash_exprs("first_word"))
        .groupBy("cell")
        .agg(bitmask)
    )
    for word_col in ("first_word", "last_word"):
        probed = pairs.selectExpr(*PAIR_COLUMNS, *build_hash_exprs(word_col)).join(
            broadcast(masks), "cell"
        )
        pairs = probed.filter("getbit(bits, bit) = 1")
    return pairs


def estimate_counts(
    documents: DataFrame,
    connectors: Sequence[str],
    min_count: int = MIN_COUNT,
    threshold: float = THRESHOLD,
    filter_bits: int | None = None,
) -> Counts:
    """Return exact counts for phrase candidates and an approximate distinct count of all entries.

    The first pass counts words and estimates the number of distinct pairs with HyperLogLog, which
    adds about 1% error to the scores. A pair is no more frequent than its rarer word, so words
    that are too rare or too common cannot be in a phrase. The second pass drops their pairs with a
    Bloom filter before the shuffle. The filter is sized from the remaining words by default; a
    smaller one only produces more false positives.
    """
    entries = _explode_entry_occurrences(documents, connectors)
    approx_distinct = hll_sketch_estimate(
        hll_sketch_agg(xxhash64(*PAIR_COLUMNS), SKETCH_BITS)
    )
    (word_counts, num_words), (num_pairs,) = run_in_parallel(
        documents.sparkSession,
        lambda: materialize_with_count(_count(entries.filter("alone"))),
        entries.filter("NOT alone").agg(approx_distinct).first,
    )
    num_entries = num_words + num_pairs
    count = col("occurrences").cast("double")
    candidate_words = word_counts.filter(
        (count - min_count) * num_entries > threshold * count * count
    )
    num_bits = filter_bits or FILTER_BITS_PER_WORD * candidate_words.count()
    pairs = _count(
        _apply_word_bloom_filter(entries.filter("NOT alone"), candidate_words, num_bits)
    )
    return Counts(
        candidate_words.union(materialize(pairs.filter(count > min_count))), num_entries
    )
