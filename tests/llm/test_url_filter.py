"""Test URL rules against reference SQL, hand-written cases, and brute-force rule matching."""

import random

import pytest
from pyspark.errors import PySparkException

from tests.llm.samples import uses_python_udf, with_conflicting_columns
from tests.support import assert_rows_equal
from themeloom.llm import jobs, jobs_sql
from themeloom.llm.url_filter import apply_url_rules, create_rule_table
from themeloom.runtime import create_small_df

URL_SCHEMA = "url string"
RULE_SCHEMA = "host string, path string, verdict string"
LONG_PATH = "/es/" + "x/" * 100_000
URL_TEST_CASES = [
    (
        "https://WWW.Example.ORG/es/a?x#y",
        "www.example.org",
        "/es/a",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/1837",
        "example.org",
        "/en/1837",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://a.b.c.d.e.f.g.com/de/", "a.b.c.d.e.f.g.com", "/de/", "com/de/", "block"),
    ("http://com/de/", "com", "/de/", "com/de/", "block"),
    ("http://x.com/de", "x.com", "/de", None, "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://example.org?to=/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    (
        "x://É.com/de/http://y.org/\n",
        "É.com",
        "/de/http://y.org/\n",
        "com/de/",
        "block",
    ),
    (
        "http://example.org" + LONG_PATH,
        "example.org",
        LONG_PATH,
        "example.org/es/",
        "block",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_job_matches_sql_without_python_udfs(spark, corpus):
    result = jobs.filter_urls(spark, corpus.path)
    assert not uses_python_udf(result)
    assert_rows_equal(result, corpus.sql(jobs_sql.URL_VERDICTS_SQL))


def test_known_urls_with_duplicate_rows_and_conflicting_columns(spark):
    urls = create_small_df(spark, [case[:1] for case in URL_TEST_CASES * 2], URL_SCHEMA)
    pages = with_conflicting_columns(urls, "host verdict stem salt prefix")
    result = apply_url_rules(pages, create_rule_table(spark, jobs.URL_RULES))
    assert_rows_equal(
        result.select("url", "host", "path", "rule", "verdict"), URL_TEST_CASES * 2
    )
    assert_rows_equal(
        result.select("stem", "salt", "prefix").distinct(), [("mine",) * 3]
    )


def test_prefix_collisions_and_ties_when_rules_exceed_broadcast_threshold(
    spark, little_broadcast
):
    rng = random.Random(1)

    def generate_host_and_path(max_length):
        host = ".".join(rng.choices("abc", k=rng.randint(1, max_length)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_length)))

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    url_parts = [generate_host_and_path(5) for _ in range(1500)]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            (len(host_suffix + path_prefix), verdict, host_suffix + path_prefix)
            for host_suffix, path_prefix, verdict in rules
            if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "block", None))
        expected.append((f"http://{host}{path}", host, path, rule, verdict))
    urls = create_small_df(spark, [row[:1] for row in expected], URL_SCHEMA)
    result = apply_url_rules(
        urls,
        create_small_df(spark, rules, RULE_SCHEMA),
        default="block",
        prefix_bytes=1,
    )
    assert_rows_equal(result, expected)


def test_empty_inputs_and_malformed_rules(spark):
    urls = create_small_df(spark, [("http://a.org",)], URL_SCHEMA)

    def evaluate_rules(*rules):
        return apply_url_rules(urls, create_small_df(spark, rules, RULE_SCHEMA)).select(
            "rule", "verdict"
        )

    assert_rows_equal(evaluate_rules(), [(None, "allow")])
    rules_with_nulls = (None, "/", "allow"), ("a.org", "", None), ("ORG", None, "block")
    assert_rows_equal(evaluate_rules(*rules_with_nulls), [("org", "block")])
    with pytest.raises(PySparkException, match="unknown verdict"):
        evaluate_rules(("org", "/", "maybe"))
    assert (
        apply_url_rules(urls.limit(0), create_rule_table(spark, jobs.URL_RULES)).count()
        == 0
    )
