"""URL parts, given rules and learned rules on small made-up pages."""

from __future__ import annotations

from fareline.llm.url_filters import judge_urls, learned_rules

BLOCK, ALLOW = ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]
PAGES = "page_id long, url string, host string, verdict string"
LABELS = "url string, unwanted boolean"


def judged(spark, urls, labels=()):
    pages = spark.createDataFrame([(i, u, "clash", "clash") for i, u in enumerate(urls)], PAGES)
    found = judge_urls(pages, spark.createDataFrame(list(labels), LABELS), BLOCK, ALLOW).collect()
    return [tuple(r)[1:] for r in sorted(found)]


def test_longest_given_rule_decides(spark):
    cases = {
        "http://A.Example.NET/en/1?x=/de/#top": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://planet/x": ("planet", "/x", None, "allow"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "http://m.example.com/de/9": ("m.example.com", "/de/9", "example.com/de/", "block"),
        "https://a.org/fr/": ("a.org", "/fr/", "org/fr/", "allow"),
        "ftp://x.net?y": ("x.net", "", None, "allow"),
        "http://a://b.net/c": ("a:", "//b.net/c", None, "allow"),
        "no scheme.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://É.com/\nline": ("É.com", "/\nline", None, "allow"),
        "http://long.com/" + "a/" * 20000: ("long.com", "/" + "a/" * 20000, None, "allow"),
    }
    assert judged(spark, [*cases, *cases]) == [*cases.values(), *cases.values()]


def test_token_combinations_are_learned(spark):
    # Made-up labels: casino sites are unwanted where their path is a bonus; either token alone is not enough.
    labels = [(f"http://casino.site{i % 3}.com/bonus/{i}", True) for i in range(60)]
    labels += [(f"http://casino.site{i % 3}.com/history/{i}", False) for i in range(60)]
    labels += [(f"http://shop.site{i % 3}.com/bonus/{i}", False) for i in range(60)]
    labels += [("http://rare.com/", True), (None, True), ("http://casino.site1.com/bonus/", None)]
    urls = ["https://casino.new.com/en/bonus?id=4", "https://casino.new.com/history", "https://shop.new.com/bonus", "http://rare.com/", "http://casino.org/fr/bonus"]
    verdicts = [(org or "") + v for *_, org, v in judged(spark, urls, labels)]
    assert verdicts == ["block", "allow", "allow", "allow", "org/fr/allow"]
    rules = learned_rules(spark.createDataFrame(labels, LABELS)).collect()
    assert {frozenset(r.tokens) for r in rules} >= {frozenset({"host casino", "path bonus"})}
    assert all(r.confidence >= 0.9 and {"host casino", "path bonus"} <= set(r.tokens) for r in rules)
    assert learned_rules(spark.createDataFrame(labels[:5], LABELS)).count() == 0
