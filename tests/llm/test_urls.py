"""URL rules against a plain search through the list."""

import re

from villaledger.llm import urls
from villaledger.llm.urls import judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/fr/", "block"), ("a.b.c.net", "", "allow")]
URLS = ["http://Example.COM/en/1", "https://www.example.com/en/?q=/", "http://x.example.com/en", "http://badexample.com/en/",
        "http://com/", "http://com", "ftp://a.net/fr/x#y", "http://a.net?/fr/", "http://a.net/FR/", "a.net/fr/", None, "",
        "://", "http://", "x://y://net/fr/", "http://z.a.b.c.net/fr/1", "http://a.net/fr/x", "http://..com/", "http://ÄÖ.com/é\n#",
        "http://a.net/fr/" + "x" * 50_000]


def verdict(url):
    rest = re.split(r"[?#]", url.split("://", 1)[1])[0] if url and "://" in url else ""
    host, slash, path = rest.partition("/")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for h, p, v in RULES
            if (host == h or host.endswith("." + h)) and (slash + path).startswith(p)]
    return (host, slash + path, *(max(fits)[1:] if fits else (None, "allow")))


def judged(spark, rows, rules=RULES):
    pages = spark.createDataFrame([(i, u, "kept", "gone") for i, u in rows], "page_id long, url string, note string, rule string")
    got = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert all(r.note == "kept" for r in got)
    return sorted(((r.page_id, r.host, r.path, r.rule, r.verdict) for r in got), key=str)


def test_verdicts(spark):
    rows = [*enumerate(URLS), (0, URLS[0])]
    assert judged(spark, rows) == sorted(((i, *verdict(u)) for i, u in rows), key=str)


def test_false_positives_of_a_full_filter_are_removed(spark, monkeypatch):
    monkeypatch.setattr(urls, "MOST_BLOCKS", 1)
    many = RULES + [(f"host{i}.org", "/", "block") for i in range(300)]
    rows = [*enumerate(URLS)]
    assert judged(spark, rows, many) == sorted(((i, *verdict(u)) for i, u in rows), key=str)


def test_no_pages_no_rules(spark):
    assert judged(spark, []) == []
    assert judged(spark, [(1, URLS[0])], [(None, "/", "block")]) == [(1, "example.com", "/en/1", None, "allow")]
