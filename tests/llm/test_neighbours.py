"""Nearest neighbours against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from villaledger.llm import neighbours
from villaledger.llm.neighbours import nearest_neighbours
from villaledger.llm.postings import PostingLists

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, k=5):
    rows = {(i, tuple(v)) for i, v, *_ in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for i, q in rows:
        if i % 50 == 0:
            q = np.array(q, float)
            near = sorted((-round(float(q @ np.array(v)) / np.linalg.norm(q) / np.linalg.norm(v), 12), j)
                          for j, v in rows if j != i)[:k]
            out[i] = [(j, -s) for s, j in near]
    return out


def searched(spark, rows, **options):
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0, **options).collect()
    out = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 12)))
        assert r.rank == len(out[r.query_id])
    return out


def random_rows(n, dimensions=16, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((20, dimensions)) * 1.5
    data = (centres[rng.integers(0, 20, n)] + rng.standard_normal((n, dimensions))).astype(np.float32)
    return [(i, v.tolist(), 0) for i, v in enumerate(data)]


@pytest.mark.parametrize("part", [20_000, 40])
def test_recall(spark, monkeypatch, part):
    """Also where lists and queries are dealt to several tasks."""
    monkeypatch.setattr(neighbours, "LIST_PART", part)
    monkeypatch.setattr(neighbours, "QUERY_PART", max(1, part // 20))
    rows = random_rows(3000)
    want, got = brute_force(rows), searched(spark, rows, sample=1000)
    assert want.keys() == got.keys() and all(len(x) == 5 for x in got.values())
    assert sum(len(set(want[i]) & set(got[i])) for i in want) > 0.9 * 5 * len(want)


def test_copies_and_ties_go_to_the_smaller_id(spark):
    rows = [(i, [1.0, 2.0, 0.5], 0) for i in range(120)] + [(200 + i, [float(i), 1.0, 0.0], 0) for i in range(5)]
    got = searched(spark, rows)
    assert [j for j, _ in got[0]] == [1, 2, 3, 4, 5] and [j for j, _ in got[50]] == [0, 1, 2, 3, 4]
    assert got == brute_force(rows)


def test_a_query_in_a_small_list_of_its_own_gets_all_its_neighbours(spark, monkeypatch):
    lists = PostingLists(np.eye(2), np.array([[1], [0]]), ratio=1.0, beam=2)
    monkeypatch.setattr(PostingLists, "fit", lambda *_: lists)
    rows = [(i, [i / 1e4, 1.0] if i < 3 else [1.0, i / 1e4], 0) for i in range(120)]
    assert [j for j, _ in searched(spark, rows)[0]] == [1, 2, 119, 118, 117]


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0, 1.0], 1), (50, None, 1), (100, [0.0, 0.0], 1), (2, [nan, 1.0], 1),
            (3, [inf, 1.0], 1), (4, [None, 1.0], 1), (None, [1.0, 0.0], 1), (5, [], 1), (6, [1.0, 2.0, 3.0], 1), (7, [-1.0, 0.0], 1)]
    assert searched(spark, rows) == {0: [(1, round(0.5 ** 0.5, 12)), (7, -1.0)]}
    assert searched(spark, []) == {} == searched(spark, [(0, None, 1)])
    assert searched(spark, [(0, [1.0], 1)]) == {}
