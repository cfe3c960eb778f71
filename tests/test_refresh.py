"""Full refresh and capture ingest on a small made-up site folder."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sitepages import capture, detail_page, index_page
from villaledger.operators.history import EmptyRunError
from villaledger.plans import crawl
from villaledger.schema import CAPTURES, RUN_LISTINGS, SECTIONS, SHEET_HISTORY

SALE = "https://homes.example/villas-for-sale"
R1, R2 = dt.datetime(2024, 1, 1, 6), dt.datetime(2024, 1, 2, 6)


def run_captures(run, codes, skip_page=False):
    links = [f"https://homes.example/p/{c}" for c in codes]
    rows = [capture(SALE, None, index_page([], last_page=2), kind="index", run=run)]
    if not skip_page:
        rows.append(capture(SALE + "?page=1", None, index_page(links), kind="index", run=run))
    for code, url in zip(codes, links):
        page = detail_page().replace("V1", code)
        rows.append(capture(url, "USD", page.replace("IDR 4,500,000,000", "USD 300,000"), run=run))
        rows.append(capture(url, "IDR", page, run=run))
    return rows


def make_folder(spark, path, rows):
    spark.createDataFrame([(0, SALE)], SECTIONS).write.parquet(f"{path}/sections.parquet")
    spark.createDataFrame(rows, CAPTURES).write.parquet(f"{path}/captures.parquet")
    spark.createDataFrame([], RUN_LISTINGS).write.parquet(f"{path}/run_listings.parquet")
    spark.createDataFrame([], SHEET_HISTORY).write.parquet(f"{path}/sheet_history.parquet")
    return str(path)


def test_rebuilt_runs_replace_their_listings(spark, tmp_path):
    """A run whose links all turn into rejects leaves no listings of its earlier build."""
    root = make_folder(spark, tmp_path / "site", run_captures(R1, ["A1", "B2"]))
    listings = crawl.build_run_listings(spark, root)
    assert listings.count() == 2 and dict(listings.dtypes)["run_ts"] == "timestamp_ntz"
    index_only = [r for r in run_captures(R1, ["A1", "B2"]) if r[1] == "index"]
    spark.createDataFrame(index_only, CAPTURES).write.mode("overwrite").parquet(f"{root}/captures.parquet")
    assert crawl.build_run_listings(spark, root).count() == 0
    assert dict(crawl.ingest_captures(spark, root).dtypes)["run_ts"] == "timestamp_ntz"
    assert dict(crawl.discover_listing_links(spark, root).dtypes)["run_ts"] == "timestamp_ntz"


def test_ingest_quarantines_and_is_idempotent(spark, tmp_path):
    good = run_captures(R1, ["A1"])
    # Made-up faulty rows for the test: bad kind, bad currency, attempt 0, null html.
    bad = [(R1, "listing", "u", "u", None, 1, R1, "x"), (R1, "detail", "u", "u", "usd", 1, R1, "x"),
           (R1, "detail", "u", "u", "USD", 0, R1, "x"), (R1, "index", "u", "u", None, 1, R1, None)]
    later = [(*good[-1][:6], good[-1][6] + dt.timedelta(hours=1), good[-1][7] + " ")]
    root = make_folder(spark, tmp_path / "site", good + good + bad + later)
    out = crawl.ingest_captures(spark, root)
    assert out.count() == len(good)
    kept = {(r["url"], r["currency"]): r for r in out.collect()}
    assert kept[(good[-1][2], "IDR")]["captured_at"] == good[-1][6]
    from villaledger.plans.common import job_dir
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{job_dir(spark, root, 'ingest')}/quarantine").collect())
    assert reasons == ["bad_attempt", "bad_currency", "bad_kind", "null_html"]
    again = make_folder(spark, tmp_path / "again", [tuple(r) for r in out.select(*CAPTURES.names).collect()])
    assert sorted(map(tuple, crawl.ingest_captures(spark, again).collect())) == sorted(map(tuple, out.collect()))
