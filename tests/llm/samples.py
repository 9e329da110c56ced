"""Sample data and helpers for the corpus operator tests. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from themeloom.runtime import create_small_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉTÉ Straße İstanbul ΟΔΟΣ 漢字 😀 no\u00a0break J\u030c e\u0301 \x00\x1c",
    "It's <|endoftext|> 12,5% x=1; wait...?! (Done)\r\n\r\nnext line",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words, with occasional line breaks."""
    rng = random.Random(seed)
    syllables = "an ba de el fo gi ka lu mi no or pe ra si tu ve".split()
    parts = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        + rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0]
        for _ in range(num_words)
    )
    return "".join(parts).rstrip(" ,.\n") + "."


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_small_df(spark, enumerate(texts), DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns that collide with an operator's column names, plus one that needs quoting."""
    return df.withColumns({name: lit("mine") for name in [*names.split(), "odd.`name"]})


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
