"""Lemma prediction for out-of-vocabulary word forms, using suffix rules learned from known forms.

A rule strips one suffix from a form and appends another. The model is a suffix trie stored as a
table, where each node holds the rules of the examples with that suffix. Prediction interpolates
along the trie, favouring longer suffixes when they have enough examples (Witten and Bell 1991).
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    pmod,
    product,
    sort_array,
    struct,
    xxhash64,
)

from themeloom.functions.text import SPACE
from themeloom.operators.lemmas import PRONOUN
from themeloom.operators.sharing import join_skewed
from themeloom.runtime import materialize

TRIE_DEPTH = 12
MIN_EXAMPLES = 3
KNOWN_LEMMA_ODDS = 1000

# A node has the same weight as its parent once it averages this many examples per rule.
_MIN_TRUSTED_EXAMPLES = 2
_SUFFIX_DEPTHS_EXPR = (
    f"explode(sequence(0, least(length(entry), {TRIE_DEPTH}))) AS depth"
)


def get_inflection_examples(lemmas_df: DataFrame) -> DataFrame:
    """Return the distinct ``entry`` and ``lemma`` pairs that are valid training examples."""
    is_valid = col("lemma").rlike(rf"\A[^{SPACE}]+\z") & (col("lemma") != PRONOUN)
    return (
        lemmas_df.filter(is_valid & col("entry").isNotNull())
        .select("entry", "lemma")
        .distinct()
    )


def _with_suffix_rules(examples_df: DataFrame) -> DataFrame:
    """Derive the suffixes to ``cut`` and ``append`` after the longest common prefix."""
    prefix_lengths = (
        "filter(sequence(0, length(entry)), n -> left(entry, n) = left(lemma, n))"
    )
    return examples_df.selectExpr(
        "*", f"array_max({prefix_lengths}) AS common"
    ).selectExpr(
        "entry",
        "substr(entry, common + 1) AS cut",
        "substr(lemma, common + 1) AS append",
    )


class Inflections(NamedTuple):
    """Suffix model: trie ``nodes`` (``suffix``, ``examples``, ``rules``) and known ``lemmas``."""

    nodes: DataFrame
    lemmas: DataFrame

    @classmethod
    def learn(
        cls, examples_df: DataFrame, min_examples: int = MIN_EXAMPLES
    ) -> "Inflections":
        """Fit the model on the output of ``get_inflection_examples``.

        Each node drops rules with fewer than ``min_examples``, so irregular forms don't generalise.
        """
        nodes_df = (
            _with_suffix_rules(examples_df)
            .selectExpr("*", _SUFFIX_DEPTHS_EXPR)
            .groupBy(expr("right(entry, depth) AS suffix"), "cut", "append")
            .agg(count("*").alias("examples"))
            .filter(col("examples") >= min_examples)
            .groupBy("suffix")
            .agg(
                F.sum("examples").alias("examples"),
                sort_array(collect_list(struct("cut", "append", "examples"))).alias(
                    "rules"
                ),
            )
        )
        return cls(materialize(nodes_df), examples_df.select("lemma").distinct())

    def _chances(self, forms_df: DataFrame) -> DataFrame:
        """Return candidate lemmas for each ``entry``, with a probability (``chance``) per rule."""
        suffixes_df = forms_df.selectExpr("entry", _SUFFIX_DEPTHS_EXPR).selectExpr(
            "*", "right(entry, depth) suffix"
        )
        backoff_weight = (
            f"1 - examples / (examples + {_MIN_TRUSTED_EXAMPLES} * size(rules))"
        )
        longer_suffixes = (
            Window.partitionBy("entry").orderBy("depth").rowsBetween(1, TRIE_DEPTH)
        )
        remaining_mass = coalesce(product("doubt").over(longer_suffixes), lit(1.0))
        return (
            join_skewed(suffixes_df, self.nodes, ["suffix"], "examples")
            .selectExpr("*", f"{backoff_weight} AS doubt")
            .withColumn("weight", remaining_mass * (1 - col("doubt")) / col("examples"))
            .selectExpr(
                "entry", "weight", "inline(filter(rules, r -> endswith(entry, r.cut)))"
            )
            .selectExpr(
                "entry",
                "left(entry, length(entry) - length(cut)) || append AS lemma",
                "weight * examples AS chance",
            )
        )

    def guess(self, forms_df: DataFrame) -> DataFrame:
        """Predict the ``lemma`` of each distinct ``entry``, using the entry if no rule matches.

        Known lemmas are boosted by a factor of ``KNOWN_LEMMA_ODDS``. Predictions are never empty.
        """
        fallback_df = forms_df.selectExpr("entry", "entry AS lemma", "0D AS chance")
        return (
            self._chances(forms_df)
            .union(fallback_df)
            .filter("lemma <> ''")
            .groupBy("entry", "lemma")
            .agg(F.sum("chance").alias("chance"))
            .join(
                self.lemmas.withColumn("odds", lit(KNOWN_LEMMA_ODDS)), "lemma", "left"
            )
            .groupBy("entry")
            .agg(
                expr(
                    "min_by(lemma, (-round(chance * coalesce(odds, 1), 12), lemma)) AS lemma"
                )
            )
        )


def evaluate_holdout_accuracy(examples_df: DataFrame, num_folds: int = 5) -> DataFrame:
    """Compute accuracy on one held-out fold, for the model and for an identity baseline."""
    is_test = pmod(xxhash64("entry"), lit(num_folds)) == 0
    test_df = examples_df.filter(is_test).withColumnRenamed("lemma", "listed")
    predicted_df = Inflections.learn(examples_df.filter(~is_test)).guess(
        test_df.select("entry").distinct()
    )
    return test_df.join(predicted_df, "entry").selectExpr(
        "count(*) AS held_out",
        "avg(int(lemma = listed)) AS accuracy",
        "avg(int(entry = listed)) AS accuracy_unchanged",
    )
