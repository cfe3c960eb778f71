"""History merge: the three-run scenario, edge cases, and the closed-form replay
against a run-by-run fold written independently here."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from villaledger.operators import history as H
from villaledger.plans import history as jobs
from villaledger.schema import CRAWL_ORDER, LISTING_COLUMNS, RUN_LISTINGS
from villaledger.sources import sheet as S

D1, D2, D3 = (dt.datetime(2024, 1, d, 6, 0, 0) for d in (1, 2, 3))


def run_rows(spark, run_ts, cards):
    """cards: list of (code, usd price, redirected)."""
    rows = []
    for pos, (code, price, redirected) in enumerate(cards):
        values = {c: None for c in RUN_LISTINGS.names}
        values.update(run_ts=run_ts, section_ord=0, page_no=1, link_pos=pos, code=code, title=f"T{code}",
                      listed="Unlisted" if redirected else "Listed", last_price_usd=price,
                      last_price_idr=price * 10, url=f"/p/{code}", ingest_ts=run_ts)
        rows.append(tuple(values[c] for c in RUN_LISTINGS.names))
    return spark.createDataFrame(rows, RUN_LISTINGS)


def with_crawl_seq(history_df):
    """A first-run history keeps duplicates; number its rows in crawl order."""
    return history_df.withColumn("seq", F.monotonically_increasing_id())


def summary(df):
    out = []
    for r in df.collect():
        first = {D1: 1, D2: 2, D3: 3}[r["first_scrape_ts"]]
        last = {D1: 1, D2: 2, D3: 3}[r["last_scrape_ts"]]
        out.append(f"{r['code']}:{first},{last},{r['original_price_usd']},{r['last_price_usd']},{r['listed'][0]}")
    return sorted(out)


def test_three_run_scenario(spark):
    r1 = run_rows(spark, D1, [("A", 100, False), ("B", 200, False), ("C", 0, False), ("A", 111, False)])
    h1 = H.init_history(r1, D1)
    assert summary(h1) == ["A:1,1,100,100,L", "A:1,1,111,111,L", "B:1,1,200,200,L", "C:1,1,0,0,L"]
    r2 = run_rows(spark, D2, [("A", 90, False), ("C", 300, False), ("D", 400, False), ("D", 444, False)])
    h2 = H.merge_history(r2, with_crawl_seq(h1), D2)
    assert summary(h2) == ["A:1,2,100,90,L", "B:1,1,200,200,U", "C:1,2,0,300,L", "D:2,2,400,400,L"]
    r3 = run_rows(spark, D3, [("B", 250, False), ("D", 410, True)])
    h3 = H.merge_history(r3, H.with_seq(h2), D3)
    assert summary(h3) == ["A:1,2,100,90,U", "B:1,3,200,250,L", "C:1,2,0,300,U", "D:2,3,400,410,U"]
    assert [r["code"] for r in H.order_history(h3).collect()] == ["D", "A", "B", "C"]


def test_replay_equals_chained_merges(spark):
    r1 = run_rows(spark, D1, [("A", 100, False), ("B", 200, False), ("C", 0, False), ("A", 111, False)])
    start = H.init_history(r1, D1).withColumn("seq", F.monotonically_increasing_id())
    r2 = run_rows(spark, D2, [("A", 90, False), ("C", 300, False), ("D", 400, False), ("D", 444, False)])
    r3 = run_rows(spark, D3, [("B", 250, False), ("D", 410, True)])
    chained = H.merge_history(r3, H.with_seq(H.merge_history(r2, start, D2)), D3)
    replayed = H.replay_runs(r2.unionByName(r3), start, D3)
    assert summary(chained) == summary(replayed)


def test_null_original_is_filled_and_null_new_value_replaces(spark):
    prev = run_rows(spark, D1, [("A", 100, False)])
    hist = H.init_history(prev, D1).withColumn("original_price_usd", F.lit(None).cast("bigint")) \
        .withColumn("location", F.lit("Old Town")).withColumn("seq", F.lit(1).cast("bigint"))
    new = run_rows(spark, D2, [("A", 120, False)])
    row = H.merge_history(new, hist, D2).first()
    assert row["original_price_usd"] == 120 and row["location"] is None and row["first_scrape_ts"] == D1


def test_empty_run_is_refused(spark):
    prev = H.init_history(run_rows(spark, D1, [("A", 1, False)]), D1).withColumn("seq", F.lit(1).cast("bigint"))
    with pytest.raises(H.EmptyRunError):
        H.merge_history(run_rows(spark, D2, [("A", 1, False)]).limit(0), prev, D2)


def test_codes_compare_exactly(spark):
    prev = H.init_history(run_rows(spark, D1, [("A1", 5, False)]), D1).withColumn("seq", F.lit(1).cast("bigint"))
    merged = H.merge_history(run_rows(spark, D2, [("a1", 6, False), (" A1", 7, False)]), prev, D2)
    assert sorted(r["code"] for r in merged.collect()) == [" A1", "A1", "a1"]


def fold_reference(rl: pd.DataFrame, sheet: pd.DataFrame) -> dict:
    """Run-by-run merge, written plainly over pandas rows."""
    hist = {}
    for row in sheet.sort_values("seq").to_dict("records"):
        hist.setdefault(row["code"], row)
    for run_ts in sorted(rl["run_ts"].unique()):
        rows = rl[rl["run_ts"] == run_ts].sort_values(CRAWL_ORDER).to_dict("records")
        new = {}
        for row in rows:
            new.setdefault(row["code"], row)
        for code, old in hist.items():
            if code not in new:
                old["listed"] = "Unlisted"
        for code, row in new.items():
            old = hist.get(code)
            merged = {c: row[c] for c in LISTING_COLUMNS}
            merged["last_scrape_ts"] = run_ts
            for preserved, fallback in (("first_scrape_ts", run_ts), ("original_price_usd", row["last_price_usd"]),
                                        ("original_price_idr", row["last_price_idr"])):
                value = old.get(preserved) if old else None
                merged[preserved] = fallback if value is None or pd.isna(value) else value
            hist[code] = merged
    return hist


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_closed_form_replay_matches_fold(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rl = spark.read.parquet(f"{root}/run_listings.parquet")
    sheet = S.typed_sheet(spark.read.parquet(f"{root}/sheet_history.parquet"))
    got = {r["code"]: r.asDict() for r in jobs.replayed_history(spark, root).collect()}
    expected = fold_reference(rl.toPandas().astype(object).where(lambda d: d.notna(), None),
                              sheet.toPandas().astype(object).where(lambda d: d.notna(), None))
    assert set(got) == set(expected)
    cols = ["first_scrape_ts", "last_scrape_ts", "listed", "original_price_usd", "original_price_idr",
            "last_price_usd", "location", "title"]
    bad = [(code, c, got[code][c], expected[code].get(c)) for code in got for c in cols
           if not (got[code][c] == expected[code].get(c) or (got[code][c] is None and expected[code].get(c) is None))]
    assert bad[:5] == []


def test_version_diff_kinds(spark):
    prev_rows = run_rows(spark, D1, [("A", 100, False), ("B", 200, False), ("C", 300, True), ("D", 400, False)])
    a = H.init_history(prev_rows, D1)
    new = run_rows(spark, D2, [("A", 100, False), ("B", 210, False), ("C", 300, False), ("E", 50, False)])
    b = H.merge_history(new, H.with_seq(a), D2)
    got = {r["code"]: (r["change"], r["old_price_usd"], r["new_price_usd"], r["old_listed"], r["new_listed"])
           for r in jobs.diff_histories(a, b).collect()}
    assert got == {
        "A": ("updated", 100, 100, "Listed", "Listed"),
        "B": ("price", 200, 210, "Listed", "Listed"),
        "C": ("relisted", 300, 300, "Unlisted", "Listed"),
        "D": ("unlisted", 400, 400, "Listed", "Unlisted"),
        "E": ("added", None, 50, None, "Listed"),
    }
