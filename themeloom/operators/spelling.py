"""Spelling rules: manually maintained replacements that normalise the spelling of key terms.

All operators expect a non-null ``text`` column, preserve the other columns and need no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from themeloom.functions.arrays import Batches, derive_schema, with_columns
from themeloom.functions.matching import PhraseFinder, leftmost_longest, replace_matches
from themeloom.operators.sharing import sum_over_batches


@dataclass(frozen=True)
class SpellingRules:
    """Replacement rules in application order. An empty ``put`` string deletes the match.

    Rules whose numbers are in ``exact_case`` are always case-sensitive, so 'US' won't match 'us'.
    """

    numbers: Sequence[int]
    find: Sequence[str]
    put: Sequence[str]
    ignore_case: bool = True
    whole_words: bool = True
    exact_case: Sequence[int] = ()

    @cached_property
    def _folded_put(self) -> list[str]:
        return list(map(self.finder().fold, self.put))

    def finder(self) -> PhraseFinder:
        """Build a finder whose phrase numbers are indices into the rule list."""
        case_insensitive = {
            rule_idx
            for rule_idx, rule_no in enumerate(self.numbers)
            if rule_no not in self.exact_case
        }
        return PhraseFinder(
            self.find, case_insensitive if self.ignore_case else (), self.whole_words
        )

    def rewrite(self, finder: PhraseFinder, text: str) -> tuple[str, dict[int, int]]:
        """Apply the rules in order and return the text and the replacement count per matched rule.

        An initial scan finds the candidate rules. After a replacement, only the surrounding text is
        rescanned for later rules that may now match.
        """
        counts_by_rule, folded = {}, finder.fold(text)
        pending = finder.occurring(folded)
        while pending:
            pending.remove(rule_idx := min(pending))
            if not (matches := finder.find_one(text, folded, rule_idx)):
                continue
            counts_by_rule[rule_idx] = len(matches)
            text = replace_matches(text, matches, self.put)
            folded = replace_matches(folded, matches, self._folded_put)
            length_delta = len(self.put[rule_idx]) - len(self.find[rule_idx])
            for match_idx, (start, end, _) in enumerate(matches):
                window_start = max(0, start + match_idx * length_delta - finder.longest)
                window = folded[
                    window_start : end + (match_idx + 1) * length_delta + finder.longest
                ]
                pending.update(
                    idx for idx in finder.occurring(window) if idx > rule_idx
                )
        return text, counts_by_rule

    def rewrite_batches(self, batches: Batches) -> Batches:
        """Rewrite each batch's ``text`` column. Runs on executors for ``apply_in_order``."""
        finder = self.finder()
        for batch in batches:
            texts = [
                self.rewrite(finder, text)[0] for text in batch["text"].to_pylist()
            ]
            yield with_columns(batch, ["text"], text=pa.array(texts, pa.string()))


def apply_in_order(df: DataFrame, rules: SpellingRules) -> DataFrame:
    """Apply each rule once, in sequence, so earlier rules can trigger or shadow later ones."""
    return df.mapInArrow(
        rules.rewrite_batches, derive_schema(df, ["text"], "text string")
    )


def apply_longest_first(df: DataFrame, rules: SpellingRules) -> DataFrame:
    """Apply all rules in one leftmost-longest scan and add a ``replacements`` count."""

    def rewrite_batches(batches: Batches) -> Batches:
        finder = rules.finder()
        for batch in batches:
            texts = batch["text"].to_pylist()
            matches = [leftmost_longest(finder.find_all(text)) for text in texts]
            rewritten = [
                replace_matches(*pair, rules.put) for pair in zip(texts, matches)
            ]
            yield with_columns(
                batch,
                ["text"],
                text=pa.array(rewritten, pa.string()),
                replacements=pa.array(map(len, matches), pa.int32()),
            )

    schema = derive_schema(df, ["text"], "text string, replacements int")
    return df.mapInArrow(rewrite_batches, schema)


def count_hits(df: DataFrame, rules: SpellingRules) -> DataFrame:
    """Count each rule's in-order replacements, affected texts and matches in the original text."""
    shape = (3, len(rules.numbers))

    def count_batch_hits(batch: pa.RecordBatch) -> np.ndarray:
        finder, counts = rules.finder(), np.zeros(shape)
        replacements, affected_texts, raw_matches = counts
        for text in batch["text"].to_pylist():
            folded = finder.fold(text)
            for rule_idx in finder.occurring(folded):
                raw_matches[rule_idx] += len(finder.find_one(text, folded, rule_idx))
            _, counts_by_rule = rules.rewrite(finder, text)
            for rule_idx, count in counts_by_rule.items():
                replacements[rule_idx] += count
                affected_texts[rule_idx] += 1
        return counts

    totals = sum_over_batches(df.select("text"), count_batch_hits, shape).astype(
        np.int64
    )
    table = pa.table(
        [pa.array(rules.numbers, pa.int64()), *totals],
        ["rule_no", "replacements", "responses", "raw_matches"],
    )
    is_shadowed = (col("raw_matches") > 0) & (col("replacements") == 0)
    return df.sparkSession.createDataFrame(table).withColumn("hidden", is_shadowed)
