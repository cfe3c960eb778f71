"""Medians put together from ranges of values, against the plain ones."""

import random
import statistics

from villaledger.operators.stats import exact_median_of_many


def test_median_of_many_values(spark):
    draw = random.Random(4)
    groups = {"one": [2.5], "two": [1.0, 4.0], "equal": [3.0] * 500, "odd": [draw.random() for _ in range(3001)],
              "even": [draw.gauss(0, 9) for _ in range(2000)], "steps": [float(draw.randrange(5)) for _ in range(1000)],
              "split": [0.0] * 300 + [1.0] * 300}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double")
    got = {r.g: (r.n, r.low, r.mid, r.high) for r in exact_median_of_many(df, ["g"], "v", "mid", "n", "low", "high").collect()}
    assert got == {g: (len(v), min(v), statistics.median(v), max(v)) for g, v in groups.items()}
    assert exact_median_of_many(df.limit(0), ["g"], "v", "mid", "n", "low", "high").count() == 0
