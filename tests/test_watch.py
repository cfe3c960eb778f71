"""Streams that wait for later input, stopped midway and resumed, on arrivals made up here."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from villaledger.schema import CAPTURES, RUN_LISTINGS
from villaledger.streaming import watch

START = dt.datetime(2025, 1, 1, 6)
DAY, MINUTE = dt.timedelta(days=1), dt.timedelta(minutes=1)


def arrive(folder, schema, rows, time, number):
    """One file holding ``rows``, newer than those before it."""
    from pyspark.sql.pandas.types import to_arrow_schema

    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/part-{number}.parquet"
    full = [{c: row.get(c) for c in schema.names} for row in sorted(rows, key=lambda r: r[time])]
    pq.write_table(pa.Table.from_pylist(full, to_arrow_schema(schema, prefers_large_types=False)), path)
    os.utime(path, (1_700_000_000 + number, 1_700_000_000 + number))


def card(code, day, late=0, position=1, price=5):
    run = START + day * DAY
    return {"run_ts": run, "ingest_ts": run + late * DAY + 30 * MINUTE, "code": code, "section_ord": 0, "page_no": 1,
            "link_pos": position, "title": f"{code} {position}", "location": None, "last_price_usd": price}


def test_missing_listings(spark, tmp_path):
    source, out = f"{tmp_path}/in", f"{tmp_path}/out"
    rows = [card("always", day) for day in range(60) for _ in range(2)]
    rows += [card("gone twice", day, position=p, price=None) for day in (0, 1, 20, 21) for p in (4, 3)]
    rows += [card("back in time", day) for day in (0, 14, 28, 42, 56)]
    rows += [card("seen late", 3), card("seen late", 10, late=9), card("seen too late", 3), card("seen too late", 10, late=11)]
    rows += [card("recent", 50)]

    def run(first, last, **more):
        for day in range(first, last):
            arrive(source, RUN_LISTINGS, [r for r in rows if (r["ingest_ts"] - START).days == day], "ingest_ts", day)
        found = watch.stream_missing_listing_alerts(spark, source, out, days=14, max_files=9, **more).collect()
        return sorted((r.code, (r.last_run - START).days, (r.alert_at - START).days, r.title, r.last_price_usd) for r in found)

    early = run(0, 30)
    assert early == [("gone twice", 1, 15, "gone twice 3", None), ("seen too late", 3, 17, "seen too late 1", 5)]
    later = run(30, 75, input_complete=True)
    assert later == sorted([*early, ("gone twice", 21, 35, "gone twice 3", None), ("seen late", 10, 24, "seen late 1", 5)])


def test_a_listing_waits_as_one_row_however_often_it_was_seen(spark, tmp_path):
    source, out = f"{tmp_path}/in", f"{tmp_path}/out"
    for day in range(12):
        arrive(source, RUN_LISTINGS, [card(code, day) for code in ("a", "b")], "ingest_ts", day)
    watch.stream_missing_listing_alerts(spark, source, out, max_files=5)
    with watch._settings(spark):
        assert spark.read.format("statestore").load(f"{out}/checkpoint").count() == 2


def load(minute, url="/a", currency="USD", attempt=1, run=0, kind="detail", price="USD 5"):
    return {"run_ts": START + run * DAY, "kind": kind, "url": url, "final_url": url, "currency": currency, "attempt": attempt,
            "captured_at": START + run * DAY + minute * MINUTE, "html": f"<p class='regular-price'> {price} </p>" if price else ""}


def test_currency_pairs(spark, tmp_path):
    source, out = f"{tmp_path}/in", f"{tmp_path}/out"
    first = [load(0), load(0), load(3, currency="IDR", price="IDR 9"), load(5, "/far"), load(7, "/alone", "IDR", price=None)]
    second = [load(126, "/far", "IDR"), load(130, "/edge", "IDR"), load(250, "/edge"), load(251, attempt=2), load(252, kind="index", currency=None)]
    seen = []
    for number, rows in enumerate((first, second)):
        arrive(source, CAPTURES, rows, "captured_at", number)
        got = watch.stream_pair_currencies(spark, source, out, input_complete=number == 1).collect()
        seen.append(sorted((r.url, r.attempt, r.found, r.usd_price_text, r.idr_price_text) for r in got))
    assert seen[0] == [("/a", 1, "both", "USD 5", "IDR 9")]
    assert seen[1] == [("/a", 1, "both", "USD 5", "IDR 9"), ("/a", 2, "usd", "USD 5", None), ("/alone", 1, "idr", None, None),
                       ("/edge", 1, "both", "USD 5", "USD 5"), ("/far", 1, "idr", None, "USD 5"), ("/far", 1, "usd", "USD 5", None)]


def test_state_is_split_by_cores_not_by_shuffle_partitions(spark, tmp_path):
    source, out = f"{tmp_path}/in", f"{tmp_path}/out"
    arrive(source, CAPTURES, [load(0), load(3, currency="IDR")], "captured_at", 0)
    watch.stream_pair_currencies(spark, source, out)
    parts = {int(name) for name in os.listdir(f"{out}/checkpoint/state/0") if name.isdigit()}
    assert parts == set(range(spark.sparkContext.defaultParallelism)) and len(parts) != int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_crawl_sessions(spark, tmp_path):
    source, out = f"{tmp_path}/in", f"{tmp_path}/out"
    first = [load(0), load(0), load(30, attempt=2), load(60, "/b"), load(91, "/b", attempt=2)]
    second = [load(100, "/c"), load(0, run=1), load(10, run=1, kind="index", currency=None)]
    for number, rows in enumerate((first, second)):
        arrive(source, CAPTURES, rows, "captured_at", number)
        got = watch.stream_crawl_sessions(spark, source, out, input_complete=number == 1).collect()
    minutes = lambda t, run: (t - run).total_seconds() / 60
    assert sorted((r.run_ts, minutes(r.session_start, r.run_ts), minutes(r.session_end, r.run_ts), r.captures, r.urls, r.retries)
                  for r in got) == [(START, 0, 60, 3, 2, 1), (START, 91, 100, 2, 2, 1), (START + DAY, 0, 10, 2, 1, 0)]
