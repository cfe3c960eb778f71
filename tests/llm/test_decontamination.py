"""Benchmark passages against a plain search."""

import re
from collections import defaultdict

import pytest

from villaledger.llm.decontaminate import mark_contamination

ITEM = "one two three four five six seven eight nine ten eleven twelve"
ITEMS = [(1, ITEM), (1, ITEM), (2, "Short, ITEM!"), (3, None), (4, " .,"), (None, "Ünique wörds héré"), (10, ITEM + " more")]
DOCS = [(1, "x " + ITEM.upper().replace(" ", "--") + " y"), (2, "one two three four five six seven eight nine"), (3, None),
        (4, ""), (5, "a short\nitem, a short... item"), (6, "ünique wörds héré"), (6, "Ünique wörds héré"), (None, "short item"),
        (7, "filler " * 50_000 + ITEM), (8, "one two three"), (8, "four five six seven eight nine ten")]


def expected(width=10):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in ITEMS:
        w = words(text)
        for i in range(max(1, len(w) - width + 1) if w else 0):
            windows[tuple(w[i:i + width])] |= {str(item)} if item is not None else set()
    out = []
    for doc, text in DOCS:
        w, hits, items = words(text), set(), set()
        for i, n in ((i, n) for n in {len(k) for k in windows} for i in range(len(w) - n + 1)):
            if tuple(w[i:i + n]) in windows:
                hits |= set(range(i, i + n))
                items |= windows[tuple(w[i:i + n])]
        out.append((doc, len(w), sorted(hits), sorted(items)))
    return sorted(out, key=str)


@pytest.mark.parametrize("most_windows", [1000, 2])
def test_marks(spark, most_windows):
    """Also where the benchmark is scanned for in several parts."""
    docs = spark.createDataFrame([(*d, "gone") for d in DOCS], "doc_id long, text string, hits string")
    got = mark_contamination(docs, spark.createDataFrame(ITEMS, "item_id long, text string"), most_windows=most_windows)
    assert sorted(((r.doc_id, r.n_words, sorted(r.hits), sorted(r["items"])) for r in got.collect()), key=str) == expected()


def test_cut(spark):
    docs = spark.createDataFrame([(1, "Keep this. A short item! And this: SHORT item"), (2, None), (3, "clean  text")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(2, "short item")], "item_id long, text string")
    assert [r.text for r in mark_contamination(docs, items, cut=True).orderBy("doc_id").collect()] \
        == ["Keep this. A ! And this: ", None, "clean  text"]


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert mark_contamination(docs.limit(0), items).count() == 0
    assert all(not r.hits for r in mark_contamination(docs, items.limit(0)).collect())
