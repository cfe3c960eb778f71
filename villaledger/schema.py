"""Declared schemas of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql import types as T

SECTIONS = T.StructType([
    T.StructField("section_ord", T.IntegerType()),
    T.StructField("section_url", T.StringType()),
])

CAPTURES = T.StructType([
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("kind", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("final_url", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("captured_at", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
])

# The 19 listing columns, in the order a listing row is assembled.
LISTING_FIELDS = [
    T.StructField("title", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("listed", T.StringType()),
    T.StructField("last_price_usd", T.LongType()),
    T.StructField("payment_period_usd", T.StringType()),
    T.StructField("last_price_idr", T.LongType()),
    T.StructField("payment_period_idr", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("sale_type", T.StringType()),
    T.StructField("lease_years", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("property_type", T.StringType()),
    T.StructField("year_built", T.StringType()),
    T.StructField("bedrooms", T.IntegerType()),
    T.StructField("bathrooms", T.IntegerType()),
    T.StructField("land_size_are", T.DoubleType()),
    T.StructField("building_size_sqm", T.DoubleType()),
    T.StructField("pool", T.StringType()),
    T.StructField("furnished", T.StringType()),
]
LISTING_COLUMNS = [f.name for f in LISTING_FIELDS]

# Where a card was found during the crawl; this is the crawl order.
CRAWL_ORDER = ["section_ord", "page_no", "link_pos"]

RUN_LISTINGS = T.StructType(
    [T.StructField("run_ts", T.TimestampNTZType())]
    + [T.StructField(c, T.IntegerType()) for c in CRAWL_ORDER]
    + [f for f in LISTING_FIELDS if f.name in ("title", "code")]
    + [f for f in LISTING_FIELDS if f.name not in ("title", "code")]
    + [T.StructField("ingest_ts", T.TimestampNTZType())]
)

_by_name = {f.name: f for f in LISTING_FIELDS}

# The 23 history columns in sheet order.
HISTORY_FIELDS = [
    _by_name["title"],
    _by_name["code"],
    T.StructField("first_scrape_ts", T.TimestampNTZType()),
    T.StructField("last_scrape_ts", T.TimestampNTZType()),
    _by_name["listed"],
    T.StructField("original_price_usd", T.LongType()),
    _by_name["last_price_usd"],
    _by_name["payment_period_usd"],
    T.StructField("original_price_idr", T.LongType()),
    _by_name["last_price_idr"],
    _by_name["payment_period_idr"],
] + [_by_name[c] for c in (
    "location", "sale_type", "lease_years", "url", "property_type", "year_built",
    "bedrooms", "bathrooms", "land_size_are", "building_size_sqm", "pool", "furnished")]
HISTORY_COLUMNS = [f.name for f in HISTORY_FIELDS]
HISTORY = T.StructType(HISTORY_FIELDS)

# History columns that keep the value of a listing's first sighting.
PRESERVED_COLUMNS = ["first_scrape_ts", "original_price_usd", "original_price_idr"]

# Sheet headers as the exported sheet shows them, one per history column.
REPORT_HEADERS = [
    "Title", "Code", "First Scrape Date", "Last Scrape Date", "Listed",
    "Original Price (USD)", "Last Price (USD)", "Payment Period (USD)",
    "Original Price (IDR)", "Last Price (IDR)", "Payment Period (IDR)",
    "Location", "Type of Sale", "Lease Years", "URL", "Property Type",
    "Year Built", "Bedrooms", "Bathrooms", "Land Size (are)",
    "Building Size (sqm)", "Pool", "Furnished",
]

# The exported sheet: every cell is text; sheet_row keeps the sheet order.
SHEET_COLUMN_FOR = {c: c for c in HISTORY_COLUMNS}
SHEET_COLUMN_FOR.update({
    "first_scrape_ts": "first_scrape_date",
    "last_scrape_ts": "last_scrape_date",
    "sale_type": "type_of_sale",
})
SHEET_HISTORY = T.StructType(
    [T.StructField("sheet_row", T.LongType())]
    + [T.StructField(SHEET_COLUMN_FOR[c], T.StringType()) for c in HISTORY_COLUMNS]
)

LINKS = T.StructType([
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("section_ord", T.IntegerType()),
    T.StructField("section_url", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("link_pos", T.IntegerType()),
    T.StructField("url", T.StringType()),
])

FRAGMENT_NAMES = ["names", "codes", "prices", "summary", "description", "rooms", "facilities"]
FRAGMENTS = T.StructType([T.StructField(n, T.ArrayType(T.StringType())) for n in FRAGMENT_NAMES])
