"""Distances between sources and their marked terms, against a plain version on rows made up here."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from villaledger.llm import divergence
from villaledger.llm.divergence import gallop, share, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "value string, lang string, source string, text string"


def plain(rows, least, top):
    used, seen, out = defaultdict(Counter), defaultdict(Counter), []
    for _, lang, source, text in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        used[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    for lang in {lang for lang, _ in used}:
        kept = [t for t, n in seen[lang].items() if n >= least]
        sources = [s for x, s in used if x == lang]

        def shares(count):
            size = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 5) // size for t in kept}

        whole = shares(sum((used[lang, s] for s in sources), Counter()))
        by_source = {s: shares(used[lang, s]) for s in sources}
        for s in sources:
            parts = {"pair": [(o, sum(abs(by_source[s][t] - by_source[o][t]) for t in kept)) for o in sources if o != s],
                     "term": [(t, by_source[s][t] - whole[t]) for t in kept if used[lang, s][t] and by_source[s][t] > whole[t]]}
            for part, items in parts.items():
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, *x, i + 1) for i, x in enumerate(items) if part == "pair" or i < top]
    return sorted(out)


def test_like_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(divergence, "SLICE_BITS", 3)  # sources meet in many slices
    pick = random.Random(5)
    words = [f"{a}{b}" for a in ("Tea", "été", "ss", "ßx", "q") for b in ("", "a", "b", "ö", "cc", "dd")]
    rows = [("x", pick.choice(["en", "de", None]), pick.choice(["s1", "s2", "S3", "ü", None]),
             " 1-".join(pick.choices(words, weights=range(1, 31), k=pick.randrange(12)))) for _ in range(600)]
    rows += [("x", "en", "only empty", None), ("x", "one source", "s", "tea " * 3), ("x", "fr", "a", "rare"), ("x", "fr", "b", "")]
    rows += [("x", "en", "s1", "long " * 30_000)] + [("x", "en", "copies", "same tea")] * 50
    got = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(4), least_docs=20, top_terms=7)
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, 20, 7)
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


@given(st.sets(st.integers(0, 5000), max_size=900), st.sets(st.integers(0, 5000), max_size=900))
@settings(max_examples=60, deadline=None)
def test_gallop(few, many):
    few, many = sorted(few), sorted(many)
    at = {x: i for i, x in enumerate(many)}
    assert gallop(np.array(few, int), np.array(many, int)).tolist() == [at.get(x, -1) for x in few]


@given(st.integers(0, 10 ** 14), st.integers(1, 10 ** 14))
def test_shares_are_exact_beyond_64_bits(count, more):
    size = count + 5 + more
    assert share(np.array([count]), size).tolist() == [1 + 10 ** 9 * (count + 5) // size]
