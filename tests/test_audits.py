"""History audits, comparable prices and survival on small made-up listings."""

import datetime as dt

import pytest

from test_refresh import R1, R2, make_folder, run_captures
from villaledger.plans import audits, valuation
from villaledger.schema import RUN_LISTINGS

DAY = dt.timedelta(days=1)


def listing(run, code, late=dt.timedelta(), **values):
    base = dict(run_ts=run, section_ord=0, page_no=1, link_pos=1, code=code, title=code, listed="Listed", last_price_usd=100,
                payment_period_usd="one time", url=f"/p/{code}", property_type="villa", sale_type="leasehold", bedrooms=2,
                location="Bay", building_size_sqm=100.0, ingest_ts=run + late)
    return tuple({**base, **values}.get(c) for c in RUN_LISTINGS.names)


def folder_with(spark, path, rows, captures=()):
    root = make_folder(spark, path, list(captures))
    spark.createDataFrame(rows, RUN_LISTINGS).write.mode("overwrite").parquet(f"{root}/run_listings.parquet")
    return root


def test_backfill_lists_codes_that_late_rows_change(spark, tmp_path):
    rows = [listing(R1, "A"), listing(R1, "B", late=DAY), listing(R2, "B"), listing(R2, "C", late=DAY - dt.timedelta(seconds=1)),
            listing(R2, "D", late=3 * DAY)]
    got = {r.code: r for r in audits.backfill_late_listings(spark, folder_with(spark, tmp_path / "s", rows)).collect()}
    assert set(got) == {"B", "D"}
    assert (got["B"].old_first_scrape_ts, got["B"].new_first_scrape_ts) == (R2, R1)
    assert got["D"].old_listed is None and got["D"].new_listed == "Listed"


def test_versions_of_a_chain_with_a_refused_run(spark, tmp_path):
    r3, r4 = R1 + 2 * DAY, R1 + 3 * DAY
    captures = run_captures(R2, ["A", "B"]) + run_captures(r3, ["A"], skip_page=True) + run_captures(r4, ["B"])
    root = folder_with(spark, tmp_path / "s", [listing(R1, "A"), listing(R1, "Z")], captures)
    got = audits.history_versions_by_run(spark, root).orderBy("run_ts").collect()
    assert [tuple(r) for r in got] == [(R1, 2, 2, 0), (R2, 3, 2, 1), (r4, 3, 1, 2)]


def test_restore_brings_a_day_back_or_changes_nothing(spark, tmp_path):
    rows = [listing(R1, "A"), listing(R2, "B"), listing(R2 + DAY, "C")]
    root = folder_with(spark, tmp_path / "s", rows)
    for _ in range(2):
        assert {r.code: r.listed for r in audits.restore_history_backup(spark, root).collect()} == {"A": "Unlisted", "B": "Listed"}
    with pytest.raises(LookupError):
        audits.restore_history_backup(spark, root, "2023-12-31")
    assert {r.code for r in audits.restore_history_backup(spark, root, R1.date()).collect()} == {"A"}


def test_reasons_for_unlisted_codes(spark, tmp_path):
    url = lambda code: f"https://homes.example/p/{code}"
    rows = [listing(R1, c, url=url(u)) for c, u in (("A", "A"), ("OLD", "B"), ("GONE", "GONE"), ("BAD", "BAD"), ("NULL", "x"))]
    captures = [c for c in run_captures(R2, ["A", "B", "BAD"]) if not (c[2] == url("BAD") and c[4] == "USD")]
    got = audits.explain_unlisted_codes(spark, folder_with(spark, tmp_path / "s", rows, captures)).collect()
    assert {r.code: (r.reason, r.reject_reason) for r in got} == {
        "OLD": ("recoded", None), "GONE": ("absent", None), "BAD": ("rejected", "no_capture"), "NULL": ("absent", None)}
    assert all(r.run_ts == R2 and r.last_seen == R1 for r in got)


def test_comparables_are_the_nearest_sizes_then_codes(spark, tmp_path):
    rows = [listing(R2, f"V{i}", last_price_usd=100 * (i + 1), building_size_sqm=100.0 + (i % 4), location=[" bay", "Bay"][i % 2])
            for i in range(9)] + [listing(R1, "GONE", last_price_usd=7), listing(R2, "ALONE", bedrooms=9), listing(R2, "X", location=None)]
    got = {r.code: r for r in valuation.comparable_villa_prices(spark, folder_with(spark, tmp_path / "s", rows)).collect()}
    assert set(got) == {f"V{i}" for i in range(9)} | {"ALONE"}
    assert got["V0"].comparables == ["GONE", "V4", "V8", "V1", "V5"] and got["V0"].comparable_usd == 500
    assert got["ALONE"].comparables == [] and got["ALONE"].ratio is None


def test_survival_counts_current_listings_until_now(spark, tmp_path):
    runs = [R1 + i * DAY for i in range(4)]
    rows = [listing(r, c, sale_type=s) for c, s, n in (("A", "Leasehold", 1), ("B", "leasehold", 2), ("C", "leasehold", 4))
            for r in runs[:n]] + [listing(runs[3], "NEW")]
    got = valuation.time_on_market_survival(spark, folder_with(spark, tmp_path / "s", rows)).orderBy("days").collect()
    assert [(r.sale_type, r.days, r.at_risk, r.gone, round(r.share_remaining, 9)) for r in got] == [
        ("leasehold", 0, 4, 1, 0.75), ("leasehold", 1, 2, 1, 0.375)]
