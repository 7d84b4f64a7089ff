"""Tests for URL rule matching against a brute-force reference implementation."""

import random
import re

import pytest

from loadwright.llm.url_filter import classify_urls
from tests.helpers import row_multiset, create_df

RULE_SCHEMA = "host string, path string, verdict string"
PAGE_SCHEMA = "page_id long, url string"


def reference_classify_url(url, rules, default):
    host, path = (
        (match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        and match.groups()
        or ("", "")
    )
    host = host.encode().lower().decode()
    matching_rules = [
        (
            len(rule_host + path_prefix),
            len(rule_host),
            verdict == "block",
            rule_host + path_prefix,
            verdict,
        )
        for rule_host, path_prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    return host, path, *(max(matching_rules)[3:] if matching_rules else (None, default))


@pytest.mark.usefixtures("many_partitions")
def test_longest_matching_rule_takes_precedence(spark, scratch):
    # Build synthetic hosts and paths from a few components so that rules often overlap and tie.
    rng = random.Random(3)

    def random_host():
        return ".".join(rng.choices(["a", "ab", "a-b", "é", ""], k=rng.randint(1, 4)))

    def random_path():
        return "/" + "".join(rng.choices("ab/\U0010ffff", k=rng.randint(0, 5)))

    rules = [
        (
            random_host(),
            random_path()[: rng.randint(0, 5)],
            rng.choice(["allow", "block"]),
        )
        for _ in range(300)
    ]
    urls = [f"https://{random_host()}{random_path()}?x=/a#b" for _ in range(600)] + [
        "http://a.a/a"
    ] * 300
    urls += [
        None,
        "",
        "a/b",
        "x://",
        "HTTP://É.AB",
        "x://a?://b/",
        "x://u@a:80/a\nb",
        "x://a/" + "b" * 50_000,
    ]
    pages = create_df(spark, PAGE_SCHEMA, enumerate(urls))
    actual = classify_urls(
        pages, create_df(spark, RULE_SCHEMA, rules), scratch, default="block"
    ).select("page_id", "judgement.*")
    assert row_multiset(actual) == row_multiset(
        (page_id, *reference_classify_url(url, rules, "block"))
        for page_id, url in enumerate(urls)
    )


def test_handles_edge_case_rules_and_column_name_collisions(spark, scratch):
    rules = create_df(
        spark,
        RULE_SCHEMA,
        [(None, "/", "block"), ("org", "/", None), ("ORG", None, "block")],
    )
    pages = create_df(
        spark,
        f"{PAGE_SCHEMA}, host int, own int, `a.b` int, judgement int",
        [(None, "x://a.org", 1, 2, 3, 4)] * 2,
    )
    expected = (None, "x://a.org", 1, 2, 3, ("a.org", "", "org", "block"))
    assert row_multiset(classify_urls(pages, rules, scratch)) == row_multiset(
        [expected] * 2
    )


def test_empty_tables(spark, scratch):
    pages = create_df(spark, PAGE_SCHEMA, [(1, "x://a/b")])
    rules = create_df(spark, RULE_SCHEMA, [("a", "/", "block")])
    assert classify_urls(pages, rules.limit(0), scratch).first().judgement == (
        "a",
        "/b",
        None,
        "allow",
    )
    assert classify_urls(pages.limit(0), rules, scratch).collect() == []
