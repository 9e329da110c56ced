"""Hash-based URL allowlist and blocklist matching using only built-in Spark functions.

Each URL is expanded into candidate expressions that combine a host suffix with a path prefix.
Candidates are joined to rules on a SHA-256 digest prefix and verified against the full digest.
The longest matching rule determines the verdict.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    length,
    lit,
    raise_error,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from themeloom.llm.frames import (
    column,
    joinable,
    literal_table,
    salted_left_join,
    unique_column_name,
)

ALLOW = "allow"
BLOCK = "block"
PREFIX_BYTES = 4

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())


def _split_host_labels(host: Column | str) -> Column:
    return split(host, r"\.")


def _hash_url(host: Column | str, path: Column | str) -> Column:
    return unhex(sha2(concat(host, path), 256))


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """A table of rules from pairs such as ``("block", "example.org/es/")``."""
    parsed_rules = ((verdict, *rule.partition("/")) for verdict, rule in rules)
    rows = [
        (host, slash + rest, verdict) for verdict, host, slash, rest in parsed_rules
    ]
    return literal_table(spark, rows, "host string, path string, verdict string")


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict")).otherwise(
        raise_error(concat(lit("unknown verdict of a URL rule: "), "verdict"))
    )
    return (
        rules.filter("host != '' AND verdict IS NOT NULL")
        .groupBy(
            _ascii_lower(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
        )
        .agg(F.max(verdict).alias("verdict"))
        .select(
            substring(_hash_url("host", "path"), 1, prefix_bytes).alias("prefix"),
            _hash_url("host", "path").alias("rule_digest"),
            concat("host", "path").alias("rule"),
            "verdict",
            size(_split_host_labels("host")).alias("labels"),
            length("path").alias("path_length"),
        )
    )


def _hash_url_expressions(
    url_keys_df: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Hash candidate expressions, limited to the label counts and path lengths the rules use."""
    labels = _split_host_labels("host")
    counts = F.filter(lit(label_counts).cast("array<int>"), lambda n: n <= size(labels))
    lengths = F.filter(
        lit(path_lengths).cast("array<int>"), lambda n: n <= length("stem")
    )
    suffixes = transform(counts, lambda n: array_join(F.slice(labels, -n, n), "."))
    return (
        url_keys_df.withColumn("suffix", explode(suffixes))
        .withColumn("start", explode(transform(lengths, lambda n: left("stem", n))))
        .select("host", "stem", _hash_url("suffix", "start").alias("digest"))
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_column: str = "url",
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns and may be of any size. A rule matches
    its host and all subdomains if its path is a prefix of the URL path. The longest rule wins;
    ties prefer block over allow, then the lexicographically last rule. If no rule matches,
    ``rule`` is null and the verdict is ``default``. Rules without a host or verdict are ignored.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no
    ``://``. All rows are preserved, including duplicates and URLs of any length; empty input
    gives empty output. Existing columns with the same names as the added ones are replaced. Rows
    are shuffled once, so keep them narrow.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict is {ALLOW} or {BLOCK}, not {default}")
    hashed_rules_df = joinable(_hash_rules(rules, prefix_bytes))
    rule_lengths_df = hashed_rules_df.agg(
        collect_set("labels"), collect_set("path_length")
    )
    label_counts, path_lengths = rule_lengths_df.first()

    url = coalesce(column(url_column), lit(""))
    stem_column = unique_column_name(pages, "stem")
    parsed_df = (
        pages.drop("host", "path", "rule", "verdict")
        .withColumn("host", _ascii_lower(regexp_extract(url, _HOST_PATH_PATTERN, 1)))
        .withColumn("path", regexp_extract(url, _HOST_PATH_PATTERN, 2))
        .withColumn(stem_column, left("path", lit(max(path_lengths, default=0))))
    )
    # Rules only need the stem (truncated path), so a hot host's URLs deduplicate to a few keys.
    url_keys_df = parsed_df.select("host", col(stem_column).alias("stem")).distinct()
    precedence = struct(length("rule"), "verdict", "rule")
    best_matches_df = (
        _hash_url_expressions(url_keys_df, label_counts, path_lengths)
        .withColumn("prefix", substring("digest", 1, prefix_bytes))
        .join(hashed_rules_df, "prefix")
        .groupBy("host", "stem")
        .agg(F.max(when(col("digest") == col("rule_digest"), precedence)).alias("best"))
        .select("host", col("stem").alias(stem_column), "best.rule", "best.verdict")
    )
    joined_df = salted_left_join(parsed_df, best_matches_df, ["host", stem_column])
    return joined_df.drop(stem_column).withColumn(
        "verdict", coalesce("verdict", lit(default))
    )
