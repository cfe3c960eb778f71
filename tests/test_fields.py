"""Field rules on small inputs built here, including malformed ones."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from villaledger.functions import fields as X
from villaledger.functions.text import capitalize_words, price_amount, strip_ws

# raw price text: (sale, rent, land) as (amount, period)
PRICE_GOLDENS = [
    ("USD 300,000", (300000, "one time"), (0, "on request"), (300000, "one time")),
    ("IDR 4,500,000,000", (4500000000, "one time"), (0, "on request"), (4500000000, "one time")),
    ("USD 2,000 / month", (2000, "one time"), (2000, "month"), (2000, " month")),
    ("USD 2,000\n/ year", (2000, "one time"), (2000, "year"), (2000, "one time")),
    ("USD 900 / are / year", (900, "one time"), (900, "are"), (900, " are ")),
    ("USD 2,000 / month\nUSD 20,000 / year", (200020000, "one time"), (2000, "year"), (2000, " month")),
    ("USD 2,000 / month\nnegotiable", (2000, "one time"), (0, "on request"), (2000, " month")),
    ("USD 100\n25 left / year", (10025, "one time"), (10025, "year"), (100, "one time")),
    ("USD 500 / 25 years", (50025, "one time"), (500, "25 years"), (500, " 25 years")),
    ("USD 500/", (500, "one time"), (500, ""), (500, "")),
    ("USD 1,250.50 / month", (0, "on request"), (0, "on request"), (0, "on request")),
    ("Rp. 5,000 / year", (0, "on request"), (0, "on request"), (0, "on request")),
    ("Price on request", (0, "on request"), (0, "on request"), (0, "on request")),
    ("", (0, "on request"), (0, "on request"), (0, "on request")),
]


@pytest.fixture(scope="module")
def prices(spark):
    df = spark.createDataFrame([(r[0],) for r in PRICE_GOLDENS], "raw string")
    got = df.select("raw", X.sale_price(F.col("raw")).alias("s"), X.rent_price(F.col("raw")).alias("r"),
                    X.land_price(F.col("raw")).alias("l")).collect()
    return {row["raw"]: row for row in got}


@pytest.mark.parametrize("raw,sale,rent,land", PRICE_GOLDENS)
def test_price_rules(prices, raw, sale, rent, land):
    row = prices[raw]
    assert (row["s"]["price"], row["s"]["period"]) == sale
    assert (row["r"]["price"], row["r"]["period"]) == rent
    assert (row["l"]["price"], row["l"]["period"]) == land


def test_amount_rejects_overflow_and_foreign_digits(spark):
    df = spark.createDataFrame([("USD 99999999999999999999",), ("USD ١٢",), ("1_0",), (None,)], "raw string")
    assert [r[0] for r in df.select(price_amount(F.col("raw"))).collect()] == [None, None, 10, None]


FURNISHING = [
    ("yes", "Furnished"), ("furnish", "Furnished"),
    ("full furnished", "Fully Furnished"), ("fully", "Fully Furnished"), ("full furnish", "Fully Furnished"),
    ("full", "Fully Furnished"),
    ("no furnish", "Unfurnished"), ("no", "Unfurnished"), ("un-furnish", "Unfurnished"),
    ("semi", "Semi Furnished"), ("semi-furnished", "Semi Furnished"), ("semi frunished", "Semi Furnished"),
    ("semi furnish", "Semi Furnished"),
    ("YES", "Furnished"), ("Full", "Fully Furnished"), ("un-furnish", "Unfurnished"),
    ("Semi-Furnished", "Semi Furnished"), ("fully furnished", "Fully Furnished"),
    ("NON-FURNISHED", "Non-furnished"), ("partly  equipped", "Partly  Equipped"), (None, "Unknown"),
]


def test_furnishing(spark):
    df = spark.createDataFrame(FURNISHING, "raw string, expected string")
    got = df.select("expected", X.normalize_furnishing(F.col("raw")).alias("got")).collect()
    assert [(r["got"], r["expected"]) for r in got if r["got"] != r["expected"]] == []


def test_capitalize_words_keeps_spaces(spark):
    df = spark.createDataFrame([("  two  SPACES ",), ("éclat ÉTÉ",)], "s string")
    assert [r[0] for r in df.select(capitalize_words(F.col("s"))).collect()] == ["  Two  Spaces ", "Éclat Été"]


def test_strip_ws_unicode(spark):
    df = spark.createDataFrame([(" \n x y \t ",)], "s string")
    assert df.select(strip_ws(F.col("s"))).first()[0] == "x y"


SUMMARY = T.StructType([T.StructField("summary", T.ArrayType(T.StringType()))])


@pytest.mark.parametrize("summary,location,sale_type,lease,ok", [
    (["place\nLocation\nCanggu", "key\nStatus\nlease hold\n/ 25 years"], "Canggu", "leasehold", 25, True),
    (["place\nLocation\nNorth-Canggu", "key\nStatus\nfree hold"], "Unknown", "freehold", 0, True),
    (["place\nLocation\n  Canggu", "key\nStatus\nLease hold"], "  Canggu", "Leasehold", 0, True),
    (["place\nLocation\nCanggu", "key\nStatus\nlease hold"], "Canggu", "leasehold", None, False),
    (["place\nLocation\nCanggu", "key\nStatus"], "Canggu", None, None, False),
    (["place\nLocation\nCanggu"], "Canggu", None, None, False),
])
def test_location_and_tenure(spark, summary, location, sale_type, lease, ok):
    row = spark.createDataFrame([(summary,)], SUMMARY).select(
        X.location(F.col("summary")).alias("loc"), X.sale_type(F.col("summary")).alias("st"),
        X.lease_years(F.col("summary")).alias("ly"), X.tenure_ok(F.col("summary")).alias("ok")).first()
    assert (row["loc"], row["st"], row["ly"], row["ok"]) == (location, sale_type, lease, ok)


DESCRIPTION = ["Code", "Area", "Status", "Land Size\n4.5", "View", "Year Built: 2019", "Building Size\n220",
               "Furnished\nsemi frunished"]


@pytest.mark.parametrize("desc,year,land,building,furnished", [
    (DESCRIPTION, "2019", 4.5, 220.0, "Semi Furnished"),
    (DESCRIPTION[:5] + DESCRIPTION[6:], "Unknown", 4.5, 220.0, "Semi Furnished"),
    (DESCRIPTION[:7], "2019", 4.5, 220.0, "Unknown"),
    (DESCRIPTION[:3] + ["Land Size\n4,5"] + DESCRIPTION[4:], "2019", None, 220.0, "Semi Furnished"),
    (DESCRIPTION[:5], None, 4.5, None, "Unknown"),
])
def test_sale_specifications(spark, desc, year, land, building, furnished):
    df = spark.createDataFrame([(desc,)], "d array<string>")
    d = F.col("d")
    row = df.select(X.sale_year_built(d), X.sale_land_size(d), X.sale_building_size(d),
                    X.normalize_furnishing(X.raw_furnishing(d))).first()
    assert tuple(row) == (year, land, building, furnished)


def test_rent_and_land_sizes(spark):
    unchanged = DESCRIPTION
    no_year = DESCRIPTION[:5] + DESCRIPTION[6:]
    bad_land = DESCRIPTION[:3] + ["Land Size\n4,5"] + DESCRIPTION[4:]
    df = spark.createDataFrame([(unchanged,), (no_year,), (bad_land,)], "d array<string>")
    d = F.col("d")
    got = [tuple(r) for r in df.select(X.rent_land_size(d), X.rent_building_size(d), X.land_land_size(d)).collect()]
    assert got == [(4.5, None, 4.5), (4.5, 220.0, 4.5), (None, None, 0.0)]


def test_rooms_and_pool(spark):
    rooms = ["bed", "Rooms", "bed", "Bedrooms\n3", "bath", "2", "", "pool", "Pool"]
    df = spark.createDataFrame([(rooms, ["\npoolPool"]), (rooms[:5] + ["2.5"], ["\nwifiWifi"]), (rooms[:3], None)],
                               "r array<string>, f array<string>")
    got = [tuple(x) for x in df.select(X.bedrooms(F.col("r")), X.bathrooms(F.col("r")), X.pool(F.col("f"))).collect()]
    assert got == [(3, 2, "yes"), (3, None, "no"), (None, None, "no")]
