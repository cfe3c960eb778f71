"""Importance weights and draws against a plain version, on rows made up here."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from villaledger.llm.importance import draw, importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, weight string"


def runs(text, longest):
    words = WORD.findall((text or "").translate(LOWER))
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain(rows, target, longest, buckets, percent, least):
    def counts(texts):
        return Counter(crc32(run.encode()) % buckets for text in texts for run in runs(text, longest)[1])

    corpus, wanted = counts(t for _, t, _ in rows), counts(target)
    total, goal, out = sum(corpus.values()), sum(wanted.values()), []
    for doc_id, text, _ in rows:
        words, found = runs(text, longest)
        weight = 0
        for run in found:
            b = crc32(run.encode()) % buckets
            weight += math.floor(1000 * math.log((wanted[b] + 1) * (total + buckets) / ((corpus[b] + 1) * (goal + buckets))))
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), len(words)])
    fits = sorted((-r[3], r[0]) for r in out if r[4] >= least)
    rank = {doc_id: i + 1 for i, (_, doc_id) in enumerate(fits[:len(fits) * percent // 100])}
    return sorted([(*r[:4], rank.get(r[0])) for r in out], key=str)


@pytest.mark.parametrize("longest", [1, 3])
def test_like_a_plain_version(spark, longest):
    rows = [(i, " ".join(["Alpha", "bÉta", "gamma7", "δelta", "x-y"][(i * j) % 5] for j in range(i % 40)), "x") for i in range(400)]
    rows += [(1000, None, None), (1001, "", "x"), (1002, "?! \x00", "x"), (1003, "word " * 50_000, "x")]
    target = ["alpha beta gamma7 gamma7", None, "Δelta x"]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    weighed = importance(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest, 50)
    assert weighed.columns == ["doc_id", "text", "n_words", "n_features", "weight", "score"]
    got = draw(weighed.drop("text"), percent=30, least_words=5).collect()
    assert sorted(((r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in got), key=str) \
        == plain(rows, target, longest, 50, 30, 5)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    target = spark.createDataFrame([("a b",)], "text string")
    rows = [(None, "a b c", "x"), (1, "a b c", "x"), (1, "a b c", "x"), (2, "a", "x")]
    got = draw(importance(spark.createDataFrame(rows, SCHEMA), target), percent=100, least_words=2).collect()
    assert sorted(r["rank"] or 0 for r in got) == [0, 1, 2, 3]
    none = spark.createDataFrame([], SCHEMA)
    assert draw(importance(none, target)).collect() == []
    assert {r.weight for r in importance(spark.createDataFrame(rows[3:], SCHEMA), none).collect()} == {-694}  # floor(1000 * ln(10001 / 20000))
