"""Subtotals, stock overlaps and level shifts against exact results."""

import itertools
import math
from collections import defaultdict

import numpy as np
import pytest

from villaledger.plans import levels

# Each code's latest priced sighting of a month.
MONTHLY = """SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY month, code ORDER BY run_ts DESC) AS last_ FROM (
  SELECT date_trunc('month', run_ts)::date AS month, code, run_ts, location, property_type, last_price_usd, payment_period_usd,
    CASE WHEN lower(sale_type) IN ('leasehold', 'freehold') THEN lower(sale_type) ELSE 'other' END AS tenure,
    row_number() OVER (PARTITION BY run_ts, code ORDER BY section_ord, page_no, link_pos) AS first_
  FROM run_listings) WHERE first_ = 1 AND payment_period_usd = 'one time' AND last_price_usd > 0) WHERE last_ = 1"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_subtotals(spark, data_dir, folder):
    from frames import duckdb_result

    groups = defaultdict(list)
    for r in duckdb_result(f"{data_dir}/{folder}", MONTHLY).astype(object).itertuples():
        values = [None if v != v else v for v in (r.location, r.property_type, r.tenure)]
        for every in itertools.product((False, True), repeat=3):
            key = [x for e, v in zip(every, values) for x in (e, None if e else v)]
            groups[r.month.date(), *key].append(r.last_price_usd)
    got = {tuple(r)[:7]: tuple(r)[7:] for r in levels.price_report_with_subtotals(spark, f"{data_dir}/{folder}").collect()}
    assert got.keys() == groups.keys()
    for key, prices in groups.items():
        n, median = got[key]
        prices.sort()
        middle, off = math.ceil(0.5 * len(prices)), math.ceil(0.01 * len(prices))
        assert n == len(prices) and prices[max(0, middle - off - 1)] <= median <= prices[min(n, middle + off) - 1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stock_overlap(spark, data_dir, folder):
    from frames import duckdb_result

    stocks = defaultdict(lambda: defaultdict(set))
    for r in duckdb_result(f"{data_dir}/{folder}", "SELECT DISTINCT location, code, date_trunc('month', run_ts)::date AS m "
                                                    "FROM run_listings").itertuples():
        stocks[r.location if r.location == r.location else None][r.m.date()].add(r.code)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in levels.monthly_stock_overlap(spark, f"{data_dir}/{folder}").collect()}
    want = {(place, a, b): (len(x & y), len(x - y), len(y - x), len(x | y)) for place, months in stocks.items()
            for (a, x), (b, y) in itertools.combinations(sorted(months.items()), 2)}
    assert got.keys() == want.keys()
    assert all(abs(g - w) <= max(3, 0.05 * want[k][3]) for k in want for g, w in zip(got[k], want[k]))


def test_cuts_are_the_best_ones():
    random = np.random.default_rng(4)
    for n in range(1, 9):
        for _ in range(15):
            x = random.choice([0.0, 1.0, 2.5], n) + random.choice([0, 0.3], n)

            def cost(cuts):
                bounds = [0, *cuts, n]
                return sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip(bounds, bounds[1:])) + len(cuts)

            every = [c for k in range(n) for c in itertools.combinations(range(1, n), k)]
            least = min(map(cost, every))
            assert levels.level_cuts(x) == list(min((c for c in every if cost(c) <= least + 1e-9), key=lambda c: (len(c), c)))


def test_level_shifts(spark, tmp_path):
    """A made-up market: one place doubles its prices threefold once, another only wavers."""
    rows = []
    for day in range(1, 21):
        for code, place, price in (("A", "up", 100_000 if day < 8 else 900_000), ("B", "even", 200_000 + day % 3 * 9_000)):
            rows.append(f"(TIMESTAMP_NTZ '2025-03-{day:02} 06:00:00', 0, 1, 1, '{code}', 'Listed', {price}, 'one time', '{place}', 'villa')")
    columns = "run_ts, section_ord, page_no, link_pos, code, listed, last_price_usd, payment_period_usd, location, property_type"
    spark.sql(f"SELECT * FROM VALUES {', '.join(rows)} AS t({columns})").selectExpr(
        "*", "CAST(last_price_usd AS BIGINT) AS p").drop("last_price_usd").withColumnRenamed("p", "last_price_usd") \
        .write.parquet(f"{tmp_path}/run_listings.parquet")
    [shift] = levels.price_level_shifts(spark, str(tmp_path)).collect()
    assert (shift.location, shift.property_type, str(shift.shift_run)) == ("up", "villa", "2025-03-08 06:00:00")
    assert (shift.level_before, shift.level_after) == (pytest.approx(100_000), pytest.approx(900_000))
