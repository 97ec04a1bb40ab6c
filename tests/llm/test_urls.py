"""Tests for rule-based and vocabulary-based URL filtering, using synthetic URLs."""

import re

import pytest

from isohyet.llm import queries
from isohyet.llm.urls import SOFT_TERMS, STRICT_TERMS, Rule, Vocabulary, classify_urls
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.builders import table, with_conflicting_columns

pytestmark = pytest.mark.usefixtures("spark")


def make_urls_df(urls):
    return table(((url,) for url in urls), "url string")


def test_longest_matching_rule_overrides_other_rules_and_vocabulary():
    cases = [
        (
            "https://WWW.Example.ORG/es/x?q=/en/1",
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/123#/es/",
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/ES/porn", "example.org", "/ES/porn", "org/", "allow"),
        ("https://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("https://porn.org", "porn.org", "", None, "block"),
        ("://com/de/a://b", "com", "/de/a://b", "com/de/", "block"),
        ("http://É.com:80/de/\n", "É.com:80", "/de/\n", None, "allow"),
        ("http://a.com?/de/", "a.com", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    classified_df = classify_urls(
        with_conflicting_columns(make_urls_df(url for url, *_ in cases)),
        queries.URL_RULES,
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), cases
    )


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms():
    blocked = [
        "a.net/XXX",
        "a.net/%70orn",
        "a.net/porn4u",
        "casino-win.net",
        "a" * 2_000_000 + "/cheap_pills",
    ]
    allowed = [
        "essex.net/bets",
        "a.net/specialist",
        "casino.net/casino/casino",
        "a.net/free-click-win",
        "%zz%ff",
    ]
    expected = [
        (url, "block" if url in blocked else "allow") for url in blocked + allowed
    ]
    assert_same_rows(
        classify_urls(make_urls_df(blocked + allowed)).select("url", "verdict"),
        expected,
    )


def test_block_rule_takes_precedence_on_tie():
    rules = [Rule("allow", "a.net"), Rule("block", "a.net")]
    assert to_tuples(
        classify_urls(make_urls_df(["http://a.net"]), rules, Vocabulary((), {})).select(
            "verdict"
        )
    ) == [("block",)]


def test_handles_empty_input():
    assert classify_urls(make_urls_df([])).isEmpty()


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    expected = []
    for page_id, url in to_tuples(
        spark.read.parquet(f"{sample_dir}/pages.parquet").select("page_id", "url")
    ):
        host, slash, path = re.split("[?#]", url.partition("://")[2])[0].partition("/")
        host, path, words = (
            host.lower(),
            slash + path,
            set(re.findall("[a-z]+", url.lower())),
        )
        weights = [SOFT_TERMS[word] for word in words & SOFT_TERMS.keys()]
        outcome = None, (
            "block"
            if words & STRICT_TERMS or (len(weights) > 1 and sum(weights) >= 2)
            else "allow"
        )
        for rule in sorted(queries.URL_RULES, key=lambda rule: len(rule.name)):
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path):
                outcome = rule.name, rule.verdict
        expected.append((page_id, host, path, *outcome))
    assert_same_rows(queries.url_verdicts(spark, sample_dir).drop("terms"), expected)
