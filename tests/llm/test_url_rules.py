"""URL filtering on small made-up URLs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from polarity.llm import url_rules
from polarity.llm.url_rules import ALLOW, BLOCK, RULES, Rule

PAGES = "page_id long, url string, verdict string, rule string, parts string"


def judged(spark, urls, rules=RULES):
    pages = spark.createDataFrame([(at, url, "x", "y", "z") for at, url in enumerate(urls)], PAGES)
    rows = url_rules.judge_urls(pages, rules).collect()
    assert len(rows) == len(urls)
    return {row.page_id: row for row in rows}


@pytest.mark.parametrize(
    ("url", "host", "path", "rule", "verdict"),
    [
        ("https://WWW.Example.org/es/1?x#y", "www.example.org", "/es/1", "example.org/es/", BLOCK),
        ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", BLOCK),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", ALLOW),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("http://a.org", "a.org", "", None, ALLOW),
        ("http://a.org?x=/fr/", "a.org", "", None, ALLOW),
        ("http://a.com/de/#/fr/", "a.com", "/de/", "com/de/", BLOCK),
        ("http://a.com/DE/", "a.com", "/DE/", None, ALLOW),
        ("http://ÄA.net/x://b.org/", "Äa.net", "/x://b.org/", None, ALLOW),
        ("a.org/es/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        ("://", "", "", None, ALLOW),
    ],
)
def test_longest_fitting_rule_decides(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(url,)], "url string")
    host_column, path_column = url_rules.host_and_path("url")
    parsed = pages.select(host_column.alias("host"), path_column.alias("path"))
    name, own = url_rules.matching_rule("host", "path", RULES)
    row = parsed.select("*", name.alias("rule"), F.coalesce(own, F.lit(ALLOW)).alias("verdict")).first()
    assert tuple(row) == (host, path, rule, verdict)


def test_combinations_are_learned_from_decided_urls(spark):
    """Neither part of a blocked pair is suspicious alone."""
    rules = [Rule(ALLOW, "known.org", "/"), Rule(BLOCK, "known.org", "/shop/pills")]
    known = ["shop/books", "shop/tea", "news/pills", "news/tea", "shop/pills"]
    urls = [f"http://known.org/{path}/{at}" for path in known for at in range(20)]
    new = ["http://new.net/shop/pills/1", "http://new.net/shop/9", "http://new.net/news/pills", "http://new.net/x"]
    rows = judged(spark, [*urls, *new, new[0], None, ""], rules)
    assert rows[100].verdict == BLOCK and rows[100].because == ["path pills", "path shop"]
    assert [rows[at].verdict for at in (101, 102, 103, 104, 105, 106)] == [ALLOW, ALLOW, ALLOW, BLOCK, ALLOW, ALLOW]


def test_long_urls_do_not_multiply(spark):
    """Forty parts that always occur together would give 2**40 combinations."""
    long = "http://a.com/de/" + "/".join(f"p{at}" for at in range(40))
    rows = judged(spark, [*[f"{long}/{at}" for at in range(30)], long.replace("a.com", "a.net")])
    assert rows[30].verdict == BLOCK and rows[30].rule is None


def test_without_pages_or_labels(spark):
    assert judged(spark, []) == {}
    assert judged(spark, ["http://a.net/x"])[0].verdict == ALLOW
