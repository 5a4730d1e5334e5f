"""The rule trie against a scan over all rules, and the parsing of odd addresses."""

from __future__ import annotations

import random

import pytest

from basketlab.llm.url_filter import UrlRule, UrlTrie, judge_urls

RULES = [
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
    UrlRule("allow", "example.com", "/de/ok"),
]


def scan(rules, host, path):
    fit = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fit, key=lambda r: (len(r.host), len(r.path)), default=None)


def test_trie_finds_the_rule_that_a_scan_finds():
    rng = random.Random(5)
    hosts = [".".join(rng.choices(["a", "b", "net", ""], k=rng.randint(1, 4))) for _ in range(60)]
    paths = ["/".join(rng.choices(["", "x", "xy", "y"], k=rng.randint(1, 4))) for _ in range(60)]
    rules = list({(h, p): UrlRule("block", h, p) for h, p in zip(hosts, paths, strict=True) if h}.values())
    trie = UrlTrie(rules)
    for host in hosts:
        for path in paths:
            assert trie.match(host, path) == scan(rules, host, path), (host, path)


def test_many_rules_on_one_host():
    trie = UrlTrie([UrlRule("block", "a.net", f"/{i}") for i in range(50_000)] + [UrlRule("allow", "a.net", "/" + "x" * 3000)])
    for path, rule in (("/49999/x", "/49999"), ("/123456", "/12345"), ("/0", "/0"), ("/y", None), ("/" + "x" * 4000, "/" + "x" * 3000)):
        found = trie.match("www.a.net", path)
        assert (found and found.path) == rule


def test_verdicts_of_ordinary_and_odd_addresses(spark):
    rows = [
        (1, "https://Shop.NET/a?b=/en/", "shop.net", "/a", "net/", "block"),
        (2, "http://example.net/en/x#y", "example.net", "/en/x", "example.net/en/", "allow"),
        (3, "http://www.example.com/de/okay", "www.example.com", "/de/okay", "example.com/de/ok", "allow"),
        (4, "http://www.example.com/de/no", "www.example.com", "/de/no", "example.com/de/", "block"),
        (5, "http://a.net?x", "a.net", "", None, "allow"),
        (6, "http://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
        (7, "no scheme.net/", "", "", None, "allow"),
        (8, None, "", "", None, "allow"),
        (9, "x://ÄB.net/\n/", "Äb.net", "/\n/", "net/", "block"),
        (9, "", "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(*r[:2], "clash") for r in rows], "page_id long, url string, host string")
    got = [tuple(r) for r in judge_urls(pages, RULES).collect()]
    assert sorted(got, key=str) == sorted([(r[0], *r[2:]) for r in rows], key=str)
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_a_rule_needs_a_host_and_a_verdict():
    with pytest.raises(ValueError):
        UrlTrie([UrlRule("block", "", "/")])
    with pytest.raises(ValueError):
        UrlTrie([UrlRule("maybe", "net", "/")])
