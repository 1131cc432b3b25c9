"""URL verdicts against rules and aliases followed one by one, on addresses made up for the test."""

from __future__ import annotations

import random

from eventlens.llm import url_filters

RULES = [("com", "/", "allow"), ("bad.com", "/x", "block"), ("a.bad.com", "/x/ok", "allow"), ("net", "/ads/", "block"),
         ("ORG", "", "block"), ("twice.io", "/", "allow"), ("twice.io", "/", "block"), (None, "/", "block")]


def address(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
    host, slash, path = rest.partition("/")
    return host.lower(), slash + path


def rule_for(host, path):
    fitting = [(len(h) + len(p), len(h), verdict == "allow", h.lower() + p, verdict) for h, p, verdict in RULES if h and (
        host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    return max(fitting)[3:] if host and fitting else (None, None)


def brute_verdicts(urls, aliases):
    group = {}
    for pair in aliases:
        ends = [address(url) for url in pair]
        if all(host for host, _ in ends):
            merged = set.union({*ends}, *(group.get(end, set()) for end in ends))
            group.update(dict.fromkeys(merged, merged))
    out = []
    for url in urls:
        rule, verdict = rule_for(*address(url))
        others = {rule_for(*other)[1] for other in group.get(address(url), ())}
        out.append((*address(url), rule, verdict or ("block" if "block" in others and "allow" not in others else "allow")))
    return out


def test_rules_and_aliases(spark):
    rng = random.Random(11)
    hosts = ["x.com", "bad.com", "A.Bad.com", "notbad.com", "s.net", "t.io", "u.io", "v.io", "w.org", "twice.io"]
    paths = ["", "/", "/x", "/x/ok", "/x/ok/1", "/ads/1", "/ads", "/p?q=http://bad.com/x", "/p#/x", "?/x", "/y\nz"]
    some = lambda: "http://" + rng.choice(hosts) + rng.choice(paths)
    urls = [None, "", "no-scheme.com/x", "://", "https://", *(some() for _ in range(300))]
    aliases = [(some(), some()) for _ in range(25)] + [("http://t.io/", "http://t.io/#top"), (None, "http://s.net/ads/1")]
    aliases += [(f"http://chain{k}.io/", f"http://chain{k + 1}.io/") for k in range(40)] + [("http://chain40.io/", "http://s.net/ads/9")]
    urls.append("https://chain0.io/")
    pages = spark.createDataFrame([(k, url, "x", "y") for k, url in enumerate(urls)], "page_id long, url string, key string, rule string")
    got = url_filters.judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"),
                                 spark.createDataFrame(aliases, "from_url string, to_url string"))
    assert got.columns == ["page_id", "url", "key", "host", "path", "rule", "verdict"]
    rows = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in got.collect()}
    assert [rows[k] for k in range(len(urls))] == brute_verdicts(urls, aliases)
    assert rows[len(urls) - 1] == ("chain0.io", "/", None, "block")


def test_empty_tables(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    aliases = spark.createDataFrame([], "from_url string, to_url string")
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert [row.verdict for row in url_filters.judge_urls(pages, rules, aliases).collect()] == ["allow"]
    assert url_filters.judge_urls(pages.limit(0), rules, aliases).count() == 0


def test_links_that_pages_declare(spark):
    made_up_pages = [
        ("http://a.com/x/1", "<head><LINK href='/x?a=1&amp;b=2' rel=\"canonical\"></head>"),
        ("http://a.com/x/2", "<link rel=canonical href=other.html>"),
        ("https://a.com/x/3", '<meta http-equiv="refresh" content="0; URL=//b.com/y"><link rel="canonical" href="http://c.com/">'),
        ("http://a.com/x/4", "<!-- <link rel=canonical href=/no> --><link rel=stylesheet href=/style.css> canonical"),
        (None, "<link rel=canonical href=http://d.com/>"), ("http://a.com/x/5", None)]
    pages = spark.createDataFrame(made_up_pages, "url string, html string")
    assert {tuple(row) for row in url_filters.declared_aliases(pages).collect()} == {
        ("http://a.com/x/1", "http://a.com/x?a=1&b=2"), ("http://a.com/x/2", "http://a.com/x/other.html"),
        ("https://a.com/x/3", "https://b.com/y"), ("https://a.com/x/3", "http://c.com/")}
