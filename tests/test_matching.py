"""Joins on time and on shared words against plain loops, on random rows made up here."""

import datetime as dt
import random
import re
import unicodedata
from villaledger.operators.similarity import similar_sets
from villaledger.plans import matching
from villaledger.plans.history import replay_history_runs

DAY = dt.datetime(2025, 1, 1)


def moment(pick, days=40):
    return DAY + dt.timedelta(hours=pick.randrange(24 * days) // 5 * 5)


def test_similar_sets(spark):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(12)]
    sets = {(pick.choice("gh"), tuple(sorted(set(pick.choices(words, k=pick.randrange(1, 8)))))) for _ in range(250)}
    got = similar_sets(spark.createDataFrame(list(sets), "g string, words array<string>"), ["g"], "words", 0.6).collect()
    want = [(g, list(a), list(b), len({*a} & {*b}) / len({*a} | {*b})) for g, a in sets for h, b in sets
            if g == h and len({*a} & {*b}) >= 0.6 * len({*a} | {*b})]
    assert sorted(map(tuple, got)) == sorted(want)


def test_reposted_listings(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        root = f"{data_dir}/{folder}"
        rows = [r for r in replay_history_runs(spark, root).collect()
                if None not in (r.title, r.location, r.property_type, r.sale_type) and r.location != "Unknown"]
        words = {r.code: set(re.findall(r"[^\W_]+", unicodedata.normalize("NFKC", r.title).lower())) for r in rows}
        group = {r.code: tuple(x.strip().lower() for x in (r.location, r.property_type, r.sale_type)) for r in rows}
        want = []
        for b in rows:
            options = []
            for a in rows:
                if group[a.code] == group[b.code] and a.last_scrape_ts and b.first_scrape_ts and a.last_scrape_ts < b.first_scrape_ts:
                    both = len(words[a.code] & words[b.code])
                    if both and both / len(words[a.code] | words[b.code]) >= 0.6:
                        options.append((-both / len(words[a.code] | words[b.code]), -a.last_scrape_ts.timestamp(), a.code, a))
            if options:
                similarity, _, code, a = min(options)
                want.append((b.code, code, -similarity, a.last_scrape_ts, b.first_scrape_ts, a.last_price_usd, b.original_price_usd))
        got = matching.reposted_listings(spark, root)
        assert sorted(map(tuple, got.collect())) == sorted(want)
        assert want


def test_prices_known_before_every_page_are_one_row(spark):
    at = lambda day: DAY + dt.timedelta(days=day)
    cards = [(at(run), 0, 0, pos, "u", usd, "one time", idr, "one time", at(arrived)) for run, pos, usd, idr, arrived in (
        (0, 0, 10, 100, 0), (2, 1, 13, 130, 2), (2, 0, 12, 0, 2), (1, 0, 11, 110, 4), (5, 0, 15, None, 10), (6, 0, 16, 160, 12), (7, 0, 17, 170, 20))]
    listings = spark.createDataFrame(cards, "run_ts timestamp_ntz, section_ord int, page_no int, link_pos int, url string, last_price_usd long, "
                                     "payment_period_usd string, last_price_idr long, payment_period_idr string, ingest_ts timestamp_ntz")
    got = matching.known_prices(listings, at(10), at(20)).select("currency", "captured_at", "known.run_ts", "known.price")
    before = at(10) - dt.timedelta(microseconds=1)
    assert sorted(map(tuple, got.collect())) == [
        ("IDR", before, at(2), 130), ("IDR", at(12), at(6), 160),
        ("USD", before, at(2), 12), ("USD", at(10), at(5), 15), ("USD", at(12), at(6), 16)]


def test_title_words(spark):
    df = spark.createDataFrame([("Ocean-VIEW  villa, ocean ﬁne_2",), (None,), ("…",)], "t string")
    assert [r[0] for r in df.select(matching.title_words("t")).collect()] == [["2", "fine", "ocean", "view", "villa"], [], []]
