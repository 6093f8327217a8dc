"""Tests for URL filtering. All URLs are synthetic, and no requests are sent to them."""

import re

import pytest
from pyspark.sql.functions import col

from lendkit.llm.urls import (
    BLOCK_BITS,
    BlockedBloomFilter,
    canonicalize_url,
    classify_urls,
)
from tests.comparing import get_physical_plan, sorted_rows, collect_as_dict
from tests.llm.corpora import has_clashing_columns, table, with_conflicting_columns

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("Ok.Example.org", "/es/1", "allow"),
    ("tie.net", "/", "allow"),
    ("tie.net", "/", "block"),
    ("whole.net", None, "block"),
    (None, "/", "block"),
    ("com", "/", None),
]


def apply_url_rules(
    spark, urls: list, rules: list = RULES, listed: list = (), **options
):
    pages_df = table(spark, list(enumerate(urls)), "page_id long, url string")
    return classify_urls(
        with_conflicting_columns(pages_df, "host", "verdict"),
        table(spark, rules, "host string, path string, verdict string"),
        table(spark, [(url,) for url in listed], "url string"),
        **options,
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://A.EXAMPLE.org/es/x?y#z": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "x://ok.example.org/es/12": (
            "ok.example.org",
            "/es/12",
            "ok.example.org/es/1",
            "allow",
        ),
        "http://example.org?u=http://a.org/": ("example.org", "", None, "allow"),
        "http://tie.net/": ("tie.net", "/", "tie.net/", "block"),
        "http://whole.net#/": ("whole.net", "", "whole.net", "block"),
        "http://É.com/a\nb": ("É.com", "/a\nb", None, "allow"),
        "http://"
        + "a." * 20_000
        + "org/": ("a." * 20_000 + "org", "/", "org/", "allow"),
        "file:///es/": ("", "/es/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = apply_url_rules(spark, list(expected) * 2, RULES * 2).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected
    assert len(rows) == 2 * len(expected) and all(map(has_clashing_columns, rows))


def test_equivalent_urls_have_same_canonical_form(spark):
    expected = {
        "https://me@WWW.a.com:443/x/?b=2&utm_source=n&a=1#top": "a.com/x?a=1&b=2",
        "http://a.com./x?a=1&&b=2&ref=z": "a.com/x?a=1&b=2",
        "http://a.com:8080/X?referee=1": "a.com:8080/X?referee=1",
        "http://a.com/": "a.com?",
        "a.com/x": None,
        None: None,
    }
    urls_df = table(spark, [(url,) for url in expected], "url string")
    assert (
        collect_as_dict(
            urls_df.withColumn("key", canonicalize_url(col("url"))), "url", "key"
        )
        == expected
    )


def test_blocklisted_url_is_blocked_unless_overridden_by_rule(spark, either_join):
    blocklist = [
        "http://www.a.com/x/",
        "https://a.com/x",
        "http://a.org/x",
        None,
        "no url",
    ]
    urls = ["https://a.com/x#top", "https://a.com/xy", "http://a.org/x", "no url"]
    assert sorted_rows(
        apply_url_rules(spark, urls, listed=blocklist),
        "page_id",
        "is_listed",
        "verdict",
    ) == [
        (0, True, "block"),
        (1, False, "allow"),
        (2, True, "allow"),
        (3, False, "allow"),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(60_000).select("id", col("id").cast("string").alias("key"))
    bloom = BlockedBloomFilter(
        keys_df.where("id < 10000"), n_blocks=10_000 * 12 // BLOCK_BITS
    )
    candidates_df = bloom.possible_hits(keys_df)
    assert candidates_df.where("id < 10000").count() == 10_000
    assert 0 < candidates_df.where("id >= 10000").count() < 0.01 * 50_000


def test_join_removes_false_positives_from_saturated_bloom_filter(spark):
    urls = [f"http://a.com/{i}" for i in range(3_000)]
    result_df = apply_url_rules(spark, urls, listed=urls[::3], max_filter_bytes=64)
    assert {row.url for row in result_df.where("verdict = 'block'").collect()} == set(
        urls[::3]
    )


@pytest.mark.parametrize("urls", [[], ["http://a.org/"]])
def test_allows_all_urls_when_rules_and_blocklist_are_empty(spark, urls):
    assert sorted_rows(apply_url_rules(spark, urls, rules=[]), "verdict") == [
        ("allow",)
    ] * len(urls)


def test_preserves_rows_with_duplicate_or_null_page_ids(spark):
    rows = [
        (None, "http://whole.net"),
        (None, "http://a.com"),
        (1, "http://whole.net"),
    ] * 2
    result_df = classify_urls(
        table(spark, rows, "page_id long, url string"),
        table(spark, RULES, "host string, path string, verdict string"),
        table(spark, [], "url string"),
    )
    expected = [(None, "allow")] * 2 + [(None, "block")] * 2 + [(1, "block")] * 2
    assert sorted_rows(result_df, "page_id", "verdict") == expected


def test_plan_has_no_python_udfs_and_only_equi_joins(spark):
    plan = get_physical_plan(apply_url_rules(spark, ["http://a.org/"]))
    assert not re.search("Python|Arrow|Pandas|NestedLoop|Cartesian", plan)
