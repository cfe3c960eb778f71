"""Template reports, price repairs and a first history on small made-up pages and listings."""

import datetime as dt

import pytest

from sitepages import capture, detail_page, index_page
from test_refresh import R1, R2, SALE, make_folder
from villaledger.operators.history import EmptyRunError
from villaledger.plans import drift

R3 = R2 + dt.timedelta(days=1)


def captured(run, pages):
    urls = [f"https://homes.example/p/{i}" for i in range(len(pages))]
    return [capture(SALE, None, index_page([], last_page=2), kind="index", run=run),
            capture(SALE + "?page=1", None, index_page(urls + urls[:1]), kind="index", run=run),
            capture("https://homes.example/unlinked", "IDR", detail_page(), run=run),
            *[capture(u, "IDR", p, run=run) for u, p in zip(urls, pages)]]


def test_price_shapes(spark, tmp_path):
    prices = ["IDR 5", "IDR 1,500", "IDR 1.500 / year", "IDR 5 / year", "Price on request", None]
    first = [detail_page(price=p) for p in prices] + ["<html></html>"] * 2
    root = make_folder(spark, tmp_path / "s", captured(R1, first) + captured(R3, first[:2]))
    got = {(r.run_ts, r.shape): (r.pages, r.share, r.previous_share) for r in drift.price_text_drift(spark, root).collect()}
    assert got == {
        **{(R1, s): (n, n / 8, None) for s, n in zip(drift.SHAPES, (2, 1, 1, 1, 1, 2))},
        **{(R3, s): (n, n / 2, m / 8) for s, n, m in zip(drift.SHAPES, (0, 0, 0, 0, 0, 2), (2, 1, 1, 1, 1, 2))}}


def test_a_new_description_layout_is_marked(spark, tmp_path):
    usual, moved = detail_page(), detail_page(year=False)
    root = make_folder(spark, tmp_path / "s", captured(R1, [usual, detail_page(land="9")]) + captured(R2, [usual, moved, moved, "<p>x</p>"]))
    got = [(r.run_ts, "Year Built" in r.labels, r.pages, r.share, r.is_new)
           for r in drift.description_layouts_by_run(spark, root).orderBy("run_ts", "pages").collect()]
    assert got == [(R1, True, 2, 1, None), (R2, True, 1, 1 / 3, False), (R2, False, 2, 2 / 3, True)]
