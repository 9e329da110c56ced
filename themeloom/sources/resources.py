"""Language resources: spelling rules, word lists and phrases from a previous run."""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from themeloom.operators.names import build_name_table
from themeloom.operators.sharing import collect_bounded
from themeloom.operators.side_table import SideTable
from themeloom.operators.spelling import SpellingRules
from themeloom.runtime import run_in_parallel
from themeloom.sources.tables import load_table


class Language:
    """Lazily loaded language resources from a data folder.

    The options control how spelling rules are matched; see ``SpellingRules``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        ignore_case: bool = True,
        whole_words: bool = True,
        exact_case: Sequence[int] = (),
    ):
        self._spark = spark
        self.data_dir = data_dir
        self._matching = ignore_case, whole_words, exact_case

    def preloaded(self) -> "Language":
        """Load all uncached resources in parallel and return ``self``."""
        resource_names = ("rules", "names", "lemmas", "_function_words")
        run_in_parallel(
            self._spark, *(partial(getattr, self, name) for name in resource_names)
        )
        return self

    def _listed(self, *list_names: str) -> DataFrame:
        word_lists = load_table(self._spark, self.data_dir, "word_lists")
        return word_lists.filter(col("list_name").isin(*list_names))

    @cached_property
    def _function_words(self) -> list:
        words_df = self._listed("connector", "stop", "filler").select(
            "list_name", "entry"
        )
        return collect_bounded(words_df, "the list of connectors and stop words")

    @property
    def connectors(self) -> list[str]:
        """Words allowed inside a phrase but not at its start or end."""
        return sorted(
            {entry for name, entry in self._function_words if name == "connector"}
        )

    @property
    def stop_words(self) -> list[str]:
        """Stop words and filler words, which carry no topic information."""
        return sorted(
            {entry for name, entry in self._function_words if name != "connector"}
        )

    @cached_property
    def lemmas(self) -> SideTable:
        """Lookup table mapping each word form (``entry``) to its ``lemma``."""
        return SideTable.of(self.lemma_list)

    @property
    def lemma_list(self) -> DataFrame:
        """The ``lemmas`` lookup as a DataFrame, for use in joins."""
        return self._listed("lemma").select("entry", "lemma")

    @cached_property
    def names(self) -> SideTable:
        """Known names of people, places and organizations."""
        return build_name_table(self._listed("name").selectExpr("entry AS name"))

    @cached_property
    def rules(self) -> SpellingRules:
        """The spelling rules in the order they are applied."""
        rules_df = load_table(self._spark, self.data_dir, "term_rules")
        rows = sorted(collect_bounded(rules_df, "the list of spelling rules"))
        columns = (tuple(row[name] for row in rows) for name in rules_df.columns)
        return SpellingRules(*columns, *self._matching)
