"""Tests for indexed URL rule matching against a brute-force reference. All URLs are fake."""

import random
import re

import pytest

from kithmark.llm import queries, queries_sql
from kithmark.llm.url_filter import index_rules, classify_urls
from kithmark.plans import scratch
from tests.llm.support import (
    assert_matches_sql,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.comparing import assert_same_rows

RULES = "rule string, verdict string"
PAGES = "page_id bigint, url string"


def matches_rule(rule: str, url: str) -> bool:
    def to_regex(rule_part: str) -> str:
        boundary = "(?:(?<![a-z0-9])|(?![a-z0-9]))"
        return "".join(
            {"*": ".*", "^": boundary}.get(char) or re.escape(char)
            for char in rule_part
        )

    host, rest = re.search("://([^/?#]*)(.*)", url).groups()
    rule_host, slash, rule_path = rule.partition("/")
    flags = re.IGNORECASE if set(rule) & set("*^") else 0
    host_match = re.fullmatch(rf"(.*\.)?{to_regex(rule_host.lower())}", host.lower())
    return bool(host_match and re.match(to_regex(slash + rule_path), rest, flags))


@pytest.mark.parametrize("broadcast_rows", [0, 10**6], ids=["shuffled", "broadcast"])
def test_indexed_lookup_matches_brute_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(1)
    words = ["ab", "abc", "b", "Ab", "x1"]

    def join_random_words(separators: str, max_words: int) -> str:
        return "".join(
            rng.choice(words) + rng.choice(separators)
            for _ in range(rng.randint(1, max_words))
        )[:-1]

    urls = [
        f"http://{join_random_words('..-', 3)}{rng.choice('///?')}{join_random_words('//.=', 3)}"
        for _ in range(600)
    ]
    hosts = [
        rng.choice(["", "", "*", "*^"])
        + join_random_words(".-*", 2)
        + rng.choice(["", "", "^*"])
        for _ in range(60)
    ]
    rules = {
        host
        + rng.choice(["/", "/*", "/*^"])
        + join_random_words("/*", 2): rng.choice(["allow", "block"])
        for host in hosts
    }
    rules |= {"x1.b": "block", "*c-*": "block"}

    def classify_brute_force(url: str) -> tuple:
        matches = [
            (not set(rule) & set("*^"), len(rule), rules[rule], rule)
            for rule in rules
            if matches_rule(rule, url)
        ]
        return max(matches, default=(None, 0, "allow", None))[2:]

    verdicts_df = classify_urls(
        table(spark, PAGES, list(enumerate(urls))),
        table(spark, RULES, list(rules.items())),
    )
    expected = [
        (page_id, *classify_brute_force(url)) for page_id, url in enumerate(urls)
    ]
    assert len({rule for _, _, rule in expected}) > 15
    assert_same_rows(verdicts_df.select("page_id", "verdict", "rule"), expected)


def test_rules_are_indexed_by_rarest_complete_token(spark):
    patterns = ["shop.example.com/en/", "example.com/rare", "*rare*.com", "*x*"]
    tokens_df = table(
        spark,
        "token string",
        [(token,) for token in ["com"] * 9 + ["example"] * 5 + ["en"] * 3 + ["shop"]],
    )
    index_df = index_rules(
        table(spark, RULES, [(pattern, "block") for pattern in patterns]), tokens_df
    )
    assert_same_rows(
        index_df.select("rule", "token"),
        zip(patterns, ["shop", "example", "com", ""], strict=True),
    )


def test_handles_invalid_rules_ties_and_duplicate_rows(spark):
    rules = [("a.b/(x)+", "allow"), *[("a.b/(x)+", "block")] * 2]
    rules += [("a.b/", "maybe"), (None, "block"), ("a.b", None), ("", "block")]
    pages = [(1, "x://a.b/(x)+"), (1, "x://a.b/(x)+"), (None, "x://a.b/xx"), (3, None)]
    pages_df = with_conflicting_columns(
        table(spark, PAGES, pages), "host", "rule", "token", "_address", "_winner"
    )
    verdicts_df = classify_urls(
        pages_df, with_conflicting_columns(table(spark, RULES, rules), "token", "url")
    )
    assert verdicts_df.columns == [*pages_df.columns, "path", "is_literal", "verdict"]
    expected = [
        (1, "a.b", "block"),
        (1, "a.b", "block"),
        (None, "a.b", "allow"),
        (3, "", "allow"),
    ]
    assert_same_rows(verdicts_df.select("page_id", "host", "verdict"), expected)
    assert {
        row.verdict
        for row in classify_urls(pages_df, table(spark, RULES, [])).collect()
    } == {"allow"}


def test_site_rules_on_edge_case_urls(spark, tmp_path):
    cases = {
        "https://WWW.Example.NET/en/a?b#c": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "https://casino.example.net/en/": (
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "https://my-casino.example.com/en/": (
            "my-casino.example.com",
            "/en/",
            None,
            "block",
        ),
        "https://example.net": ("example.net", "", None, "allow"),
        "https://example.net:80/": ("example.net:80", "/", None, "allow"),
        "https://É.com?to=http://a.net/": ("É.com", "", None, "allow"),
        "://org/fr/\n"
        + "x/" * 100_000: ("org", "/fr/\n" + "x/" * 100_000, "org/fr/", "allow"),
        "example.net/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    corpus_dir = write_corpus(
        str(tmp_path), pages=[(n, url, None) for n, url in enumerate(cases)]
    )
    result_df = queries.url_verdicts(spark, corpus_dir)
    assert [row[1:5] for row in sorted(result_df.collect())] == list(cases.values())
    assert_matches_sql(result_df, queries_sql.URL_VERDICTS, corpus_dir)


def test_url_verdicts_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, medium_dir), queries_sql.URL_VERDICTS, medium_dir
    )
