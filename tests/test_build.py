"""Listings and rejects of one link under page variants (pages made up for the tests)."""

import pytest

from sitepages import capture, index_page
from villaledger.plans import crawl
from villaledger.schema import CAPTURES

SALE = "https://homes.example/villas-for-sale"
RENT = "https://homes.example/villas-for-rent"
LAND = "https://homes.example/land"
URL = "https://homes.example/p/V1"


def both(idr_html, usd_html=None, attempt=1, idr_final=None, usd_final=None):
    usd_html = usd_html if usd_html is not None else idr_html.replace("IDR 4,500,000,000", "USD 300,000")
    return [capture(URL, "USD", usd_html, attempt, usd_final), capture(URL, "IDR", idr_html, attempt, idr_final)]


def test_link_discovery_skips_last_page_and_reports_gaps(spark):
    sections = spark.createDataFrame([(0, SALE), (2, LAND)], "section_ord int, section_url string")
    rows = [capture(SALE, None, index_page([], last_page=3), kind="index"),
            capture(SALE + "?page=1", None, index_page(["/a", "/b", "/a"]), kind="index"),
            capture(SALE + "?page=2", None, index_page(["/c"]), kind="index"),
            capture(SALE + "?page=3", None, index_page(["/never"]), kind="index"),
            capture(LAND, None, index_page([], last_page=3), kind="index"),
            capture(LAND + "?page=1", None, index_page(["/l"]), kind="index")]
    links, problems = crawl.discover_links(spark.createDataFrame(rows, CAPTURES), sections)
    got = sorted((r["section_ord"], r["page_no"], r["link_pos"], r["url"]) for r in links.collect())
    assert got == [(0, 1, 0, "/a"), (0, 1, 1, "/b"), (0, 1, 2, "/a"), (0, 2, 0, "/c")]
    assert [(r["section_ord"], r["page_no"], r["problem"]) for r in problems.collect()] == \
        [(2, 2, "missing_index_page")]
