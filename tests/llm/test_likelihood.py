"""Frequencies against a plain version; the model against its own rules and on held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from villaledger.llm import likelihood
from villaledger.llm.likelihood import text_likelihoods
from villaledger.llm.logbilinear import LogBilinear, Scorer, contexts

SCHEMA = "id long, text string, score string"


def words(text):
    return (text or "").encode().lower().split() + [b""]


def sentence(pick):
    """Made-up text in which the next word depends on the last one."""
    ring, at = [f"w{i}" for i in range(30)], pick.randrange(30)
    out = []
    for _ in range(pick.randrange(20, 60)):
        at = (at + pick.choice([1, 1, 1, 2])) % 30
        out.append(ring[at] if pick.random() < 0.9 else f"rare{pick.randrange(500)}")
    return " ".join(out)


@pytest.mark.parametrize("lookup", [10, 250_000])
def test_scores(spark, monkeypatch, lookup):
    monkeypatch.setattr(likelihood, "LOOKUP", lookup)  # 10: nearly all counts are joined
    pick = random.Random(3)
    rows = [(i, sentence(pick), "x") for i in range(1500)]
    rows += [(2000, None, "x"), (2001, "", "x"), (2004, "W1\tw2\nÉ é w1 " * 3000, "x"), (2005, "unseen w3", "x"), (2005, "unseen w3", "x")]
    got = text_likelihoods(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("id") % 5 != 0).collect()
    assert len(got) == len(rows) and got[0].asDict().keys() == {
        "id", "n_tokens", "n_known", "train_tokens", "base_score", "score"}
    count = Counter(w for i, t, _ in rows if i % 5 for w in words(t))
    size = sum(count.values()) + 0.5 * (len(count) + 1)
    texts = {i: words(t) for i, t, _ in rows}
    for r in got:
        tokens = texts[r.id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(count[t] > 0 for t in tokens), sum(count.values()))
        assert r.base_score == pytest.approx(sum(math.log10((count[t] + 0.5) / size) for t in tokens))
    held_out = [r for r in got if r.id % 5 == 0 and r.id < 1500]
    if lookup > 10:  # the words that the model tells apart
        assert sum(r.score for r in held_out) > 0.9 * sum(r.base_score for r in held_out)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, None, "x")], SCHEMA)
    got = sorted(text_likelihoods(docs, F.lit(False)).collect())
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got] == [(3, 0, 0, 0.0), (1, 0, 0, 0.0)]
    assert text_likelihoods(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_probabilities_add_up_to_one():
    model = LogBilinear(np.arange(50.0))
    model.start_learning()
    tokens = np.random.default_rng(2).integers(0, 50, 5000)
    model.learn(tokens, *contexts(tokens, 0))
    every = np.arange(50)
    scores = Scorer(model).log_probabilities(every, np.full(50, 3), np.full(50, 7))
    assert np.exp(scores).sum() == pytest.approx(1, abs=1e-4)


def test_contexts_stay_within_a_text():
    last, second = contexts(np.array([5, 6, 7, 0, 0, 8, 0]), 0)
    assert last.tolist() == [0, 5, 6, 7, 0, 0, 8] and second.tolist() == [0, 0, 5, 6, 0, 0, 0]
