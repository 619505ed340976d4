"""Tests for URL filtering. All hosts and pages are synthetic."""

import random
from urllib.parse import urlsplit

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count_if, expr

from formloom.llm.bloom import BloomFilter
from formloom.llm.recipe import URL_RULES
from formloom.llm.url_filter import UrlRule, judge_urls
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    records,
    add_colliding_columns,
)
from tests.support import sort_rows, get_plan, collect_sorted

PAGE_SCHEMA = pa.schema({"url": pa.string(), "page_id": pa.int64()})


def test_longest_matching_rule_takes_precedence_over_blocklist(table):
    expected = [
        ("http://Example.NET/x?a#b", "example.net", "/x", "net/", "block"),
        (
            "https://m.example.net/en/1",
            "m.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("https://badexample.net/en/1", "badexample.net", "/en/1", "net/", "block"),
        ("https://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("https://example.net?/en/", "example.net", "", None, "allow"),
        ("https://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("https://example.com/de", "example.com", "/de", None, "block"),
        ("x://org/fr/a://b", "org", "/fr/a://b", "org/fr/", "allow"),
        ("https://ÄB.internet:8/", "Äb.internet:8", "/", None, "allow"),
        ("example.net/x", "", "", None, "allow"),
        (
            "http://long.example/" + "x/" * 50_000,
            "long.example",
            "/" + "x/" * 50_000,
            None,
            "allow",
        ),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    blocklist = [
        "https://m.example.net/en/1",
        "http://example.com/de",
        "http://example.com/de",
        "example.net/x",
        None,
    ]
    pages_df = add_colliding_columns(table([row[:1] for row in expected], PAGE_SCHEMA))
    result_rows = records(
        judge_urls(pages_df, table(zip(blocklist), PAGE_SCHEMA), URL_RULES)
    )
    actual = (
        tuple(row[name] for name in ("url", "host", "path", "rule", "verdict"))
        for row in result_rows
    )
    assert sort_rows(actual) == sort_rows(expected)
    assert_colliding_columns_preserved(result_rows, "host")


def test_blocks_only_urls_equivalent_to_blocklist_entry(table):
    equivalent = [
        "https://WWW.Site.example:443/a/b/?y=2&x=1#top",
        "ftp://user@site.example./a//b/index.html?x=1&utm_source=feed&y=2&",
    ]
    different = [
        "http://site.example/a/B?x=1&y=2",
        "http://site.example/a/b?x=1",
        "http://m.site.example/a/b?x=1&y=2",
    ]
    result_df = judge_urls(
        table(zip(equivalent + different), PAGE_SCHEMA),
        table([("http://site.example/a/b?x=1&y=2",)], PAGE_SCHEMA),
    )
    verdicts = dict(collect_sorted(result_df.select("url", "verdict")))
    assert verdicts == dict.fromkeys(equivalent, "block") | dict.fromkeys(
        different, "allow"
    )


def test_exact_join_removes_false_positives_of_saturated_bloom_filter(
    spark, as_if_large
):
    pages_df = spark.range(6000).selectExpr(
        "id AS page_id", "'http://a.example/' || IF(id % 3 = 0, 0, id) AS url"
    )
    result_df = judge_urls(pages_df, pages_df.filter("page_id < 600"), max_blocks=1)
    assert "ShuffledHashJoin" in get_plan(result_df) and "_salt" in get_plan(result_df)
    counts_df = result_df.groupBy(
        "verdict", expr("page_id < 600 OR page_id % 3 = 0")
    ).count()
    assert collect_sorted(counts_df) == [("allow", False, 3600), ("block", True, 2400)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    probed_df = BloomFilter.of(spark.range(20_000)).probe(spark.range(120_000), "hit")
    [(_, false_positives), (_, true_positives)] = collect_sorted(
        probed_df.groupBy(col("id") < 20_000).agg(count_if("hit"))
    )
    assert true_positives == 20_000 and false_positives < 300


def test_handles_empty_inputs_and_rejects_invalid_verdict(table):
    single_row_df = table([("http://a.example/", 1)], PAGE_SCHEMA)
    empty_df = table([], PAGE_SCHEMA)
    assert collect_sorted(judge_urls(empty_df, single_row_df)) == []
    assert collect_sorted(judge_urls(single_row_df, empty_df).select("verdict")) == [
        ("allow",)
    ]
    with pytest.raises(ValueError):
        UrlRule("deny", "example")


def test_random_urls_match_reference_implementation(table):
    rng = random.Random(5)
    url_components = [
        ["http://", "https://"],
        ["", "www.", "m.", "me@"],
        ["example.net", "Example.COM", "example.org", "other.net", "org"],
        ["", "", ":80", ":8080"],
        ["", "/", "/en/", "/en//a", "/de/a/", "/fr/index.html", "/fr"],
        ["", "?", "?a=1&b=2", "?b=2&utm_source=x&a=1", "?ref"],
        ["", "#top"],
    ]
    urls, blocklist = (
        ["".join(map(rng.choice, url_components)) for _ in range(count)]
        for count in (1500, 120)
    )

    def canonicalize(url):
        parts = urlsplit(url)
        segments = [
            segment
            for segment in parts.path.split("/")
            if segment not in ("", "index.html")
        ]
        query_params = sorted(
            pair
            for pair in parts.query.split("&")
            if pair.partition("=")[0] in ("a", "b")
        )
        return (
            parts.hostname.removeprefix("www."),
            parts.port or 80,
            tuple(segments),
            tuple(query_params),
        )

    blocked = set(map(canonicalize, blocklist))
    expected = []
    for url in urls:
        host, path = urlsplit(url).netloc.lower(), urlsplit(url).path
        matching_rules = [
            rule
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        blocklist_verdict = "block" if canonicalize(url) in blocked else "allow"
        expected.append(
            (
                url,
                host,
                path,
                rule and rule.name,
                rule.verdict if rule else blocklist_verdict,
            )
        )
    result_df = judge_urls(
        table(zip(urls), PAGE_SCHEMA),
        table(zip(blocklist), PAGE_SCHEMA),
        URL_RULES,
        bits_per_url=2,
    )
    assert collect_sorted(
        result_df.select("url", "host", "path", "rule", "verdict")
    ) == sort_rows(expected)
