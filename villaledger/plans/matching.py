"""Listings matched with each other and with page loads: by time, by overlap and by similar titles."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from villaledger.functions import fields as X
from villaledger.operators import history as H
from villaledger.operators.captures import CURRENCIES, DETAIL_KEY
from villaledger.operators.intervals import best_known_before, count_overlaps, microseconds
from villaledger.operators.keys import first_per_key
from villaledger.operators.pages import with_fragments
from villaledger.operators.similarity import similar_sets
from villaledger.plans import crawl
from villaledger.plans.common import latest_run
from villaledger.plans.history import REPLAY_HISTORY_RUNS_SQL, typed_history
from villaledger.session import materialize
from villaledger.sources.tables import read_table

LEAST_SIMILARITY = 0.6
PRICE_BITS = 40  # prices up to a trillion


def known_prices(run_listings: DataFrame, first: dt.datetime | None, last: dt.datetime | None) -> DataFrame:
    """What became known of each url's price in each currency, and when (``captured_at``).

    Of rows that arrived together, the latest run's first card counts.  No page
    was fetched before ``first`` or after ``last``: all that arrived before
    ``first`` is known to every page, so it counts as arriving together, and
    what arrived from ``last`` on is known to none.
    """
    start = H.ntz(first) - F.expr("INTERVAL 1 MICROSECOND")
    position = [(-F.col(c)).alias(c) for c in ("section_ord", "page_no", "link_pos")]

    def best(currency: str) -> Column:
        price, period = F.col(f"last_price_{currency.lower()}"), F.col(f"payment_period_{currency.lower()}")
        card = F.struct("run_ts", *position, price.alias("price"), period.alias("period"))
        return F.max(F.when(price != 0, card)).alias(currency)

    together = run_listings.where(F.col("ingest_ts") < H.ntz(last)).groupBy(
        "url", F.greatest("ingest_ts", start).alias("captured_at")).agg(*map(best, CURRENCIES))
    sides = F.explode(F.array(*(F.struct(F.lit(c).alias("currency"), F.col(c).alias("known")) for c in CURRENCIES)))
    return together.select("url", "captured_at", sides.alias("_s")).select("url", "captured_at", "_s.*").where("known is not null")


def price_known_at_capture(spark: SparkSession, root: str) -> DataFrame:
    """Each captured listing page's price text next to the last price known when it was fetched.

    A parsed row is known from its arrival on.  Of the priced rows of the page's
    url in the capture's currency, the one of the latest run counts, and within
    that run the first in crawl order; a late row of an older run replaces
    nothing.  Pages without such a row have nulls.
    """
    captures = read_table(spark, root, "captures").where(F.col("kind").eqNullSafe("detail") & F.col("currency").isin(*CURRENCIES))
    pages = with_fragments(captures.select(*DETAIL_KEY, "captured_at", "html")).select(
        *DETAIL_KEY, "captured_at", X.item(F.col("prices"), 0).alias("price_text"))
    pages = first_per_key(pages, DETAIL_KEY, ["captured_at"])

    first, last = captures.agg(F.min("captured_at"), F.max("captured_at")).first()
    known = known_prices(read_table(spark, root, "run_listings"), first, last)
    return best_known_before(pages, known, ["url", "currency"], "captured_at", "known").select(
        "run_ts", "url", "currency", "attempt", "captured_at", "price_text", F.col("known.run_ts").alias("known_run_ts"),
        F.col("known.price").alias("known_price"), F.col("known.period").alias("known_period"))


def _history(spark: SparkSession, root: str) -> DataFrame:
    """The history after every run, with the texts that listings are compared by."""
    runs = read_table(spark, root, "run_listings")
    return H.replay_runs(runs, typed_history(spark, root), latest_run(runs)).withColumns(
        {f"_{c}": F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", "")) for c in ("location", "property_type", "sale_type")})


def competing_listings(spark: SparkSession, root: str) -> DataFrame:
    """For each listing, how many similar ones in its location were on the market at the same time, and how many cheaper.

    Similar means the same property type, and both for rent or both for sale.
    Cheaper ones have the same payment period and a lower price; the count is
    null for listings without a price or period.  Lower prices are found by the
    binary digits in which they first differ, so neither count forms pairs.
    """
    market = materialize(_history(spark, root).where(
        "first_scrape_ts <= last_scrape_ts and property_type is not null and location <> 'Unknown'").select(
        "code", "location", "_location", "_property_type", F.coalesce(F.col("sale_type") == "Unknown", F.lit(False)).alias("_rental"),
        "first_scrape_ts", "last_scrape_ts", "payment_period_usd", "last_price_usd"))
    group, span = ["_location", "_property_type", "_rental"], ("first_scrape_ts", "last_scrape_ts")
    rivals = count_overlaps(market, market, group, *span, "code", "_with_itself")

    def ranges(df: DataFrame, digit: int) -> DataFrame:
        """A row for each digit of the price that is ``digit``: the range of prices that agree above it and have a 0 there."""
        bits = F.filter(F.sequence(F.lit(0), F.lit(PRICE_BITS - 1)), lambda i: F.getbit("last_price_usd", i) == digit)
        price_range = F.call_function("shiftright", F.col("last_price_usd"), F.col("_bit")) - digit
        return df.withColumn("_bit", F.explode(bits)).withColumn("_range", price_range)

    priced = market.where(f"last_price_usd > 0 and last_price_usd < {1 << PRICE_BITS} and payment_period_usd is not null")
    cheaper = count_overlaps(ranges(priced, 1), ranges(priced, 0), [*group, "payment_period_usd", "_bit", "_range"],
                             *span, "code", "cheaper")
    has_price = (F.col("last_price_usd") != 0) & F.col("payment_period_usd").isNotNull()
    return market.join(rivals, "code").join(cheaper, "code", "left").select(
        "code", "location", (F.col("_with_itself") - 1).alias("competitors"),
        F.when(has_price, F.coalesce("cheaper", F.lit(0))).alias("cheaper"))


@F.pandas_udf(T.ArrayType(T.StringType()))
def title_words(titles: pd.Series) -> pd.Series:
    """The different runs of letters and digits in each title, after NFKC and lower-casing."""
    def words(title: str | None) -> list[str]:
        return sorted(set(re.findall(r"[^\W_]+", unicodedata.normalize("NFKC", title or "").lower())))

    return titles.map(words)


def reposted_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listings that came back under a new code, with the listing that each replaces.

    The replaced one was gone before the new one came, has the same location,
    property type and sale type, and shares at least 0.6 of all words in either
    title.  The most similar one counts, then the one gone last, then the
    smallest code.  Titles of the same words are compared once.
    """
    listings = _history(spark, root).where("location <> 'Unknown'").withColumn("_words", title_words("title"))
    group = ["_location", "_property_type", "_sale_type"]
    listings = materialize(listings.where((F.size("_words") > 0) & F.col("_property_type").isNotNull() & F.col("_sale_type").isNotNull())
                           .select("code", *group, "_words", "first_scrape_ts", "last_scrape_ts", "original_price_usd", "last_price_usd"))
    wordings = similar_sets(listings.select(*group, "_words").distinct(), group, "_words", LEAST_SIMILARITY)
    gone = listings.groupBy(*group, F.col("_words").alias("_other"), F.col("last_scrape_ts").alias("first_scrape_ts")).agg(
        F.min_by(F.struct(F.col("last_scrape_ts").alias("at"), F.col("code").alias("replaces"),
                          F.col("last_price_usd").alias("price")), "code").alias("gone"))
    new = listings.drop("last_scrape_ts", "last_price_usd").where("first_scrape_ts is not null").join(wordings, [*group, "_words"])
    found = best_known_before(new, gone, [*group, "_other"], "first_scrape_ts", "gone", "year").where("gone is not null")
    best = F.struct(-F.col("similarity"), -microseconds(F.col("gone.at")), F.col("gone.replaces"))
    return found.groupBy("code").agg(F.min_by(F.struct("gone", "similarity", "first_scrape_ts", "original_price_usd"), best).alias("b")).select(
        "code", "b.gone.replaces", "b.similarity", F.col("b.gone.at").alias("gone_after"), F.col("b.first_scrape_ts").alias("back_at"),
        F.col("b.gone.price").alias("price_before"), F.col("b.original_price_usd").alias("price_after"))


# Reference SQL (DuckDB) of price_known_at_capture and competing_listings, which compare every pair of rows.
PRICE_KNOWN_AT_CAPTURE_SQL = f"""WITH {crawl._DETAIL_BODIES}, {crawl._PRICE_TEXTS},
loads AS (SELECT run_ts, url, currency, attempt, min(captured_at) AS captured_at FROM captures
  WHERE kind = 'detail' AND currency IN ('USD', 'IDR') GROUP BY ALL),
known AS (SELECT url, ingest_ts, run_ts, section_ord, page_no, link_pos, unnest([
  {{'currency': 'USD', 'price': last_price_usd, 'period': payment_period_usd}},
  {{'currency': 'IDR', 'price': last_price_idr, 'period': payment_period_idr}}]) AS p FROM run_listings),
best AS (SELECT l.run_ts, l.url, l.currency, l.attempt, k.run_ts AS known_run_ts, k.p.price AS known_price, k.p.period AS known_period,
    row_number() OVER (PARTITION BY l.run_ts, l.url, l.currency, l.attempt
                       ORDER BY k.run_ts DESC, k.section_ord, k.page_no, k.link_pos) AS rn
  FROM loads l JOIN known k ON k.url = l.url AND k.p.currency = l.currency AND k.p.price <> 0 AND k.ingest_ts < l.captured_at)
SELECT l.*, p.raw AS price_text, b.known_run_ts, b.known_price, b.known_period
FROM loads l JOIN (SELECT DISTINCT run_ts, url, currency, attempt, raw FROM priced) p USING (run_ts, url, currency, attempt)
LEFT JOIN (SELECT * FROM best WHERE rn = 1) b USING (run_ts, url, currency, attempt)"""

COMPETING_LISTINGS_SQL = f"""WITH market AS (
  SELECT code, location, lower(trim(location)) AS place, lower(trim(property_type)) AS kind,
         coalesce(sale_type = 'Unknown', false) AS rental, first_scrape_ts AS a, last_scrape_ts AS b,
         payment_period_usd AS period, last_price_usd AS price
  FROM ({REPLAY_HISTORY_RUNS_SQL}) WHERE first_scrape_ts <= last_scrape_ts AND property_type IS NOT NULL AND location <> 'Unknown')
SELECT x.code, any_value(x.location) AS location, count(y.code) AS competitors,
       CASE WHEN any_value(x.price) <> 0 AND any_value(x.period) IS NOT NULL
            THEN count(*) FILTER (WHERE y.period = x.period AND y.price > 0 AND y.price < x.price) END AS cheaper
FROM market x LEFT JOIN market y ON y.code <> x.code AND y.place = x.place AND y.kind = x.kind AND y.rental = x.rental
  AND y.a <= x.b AND y.b >= x.a
GROUP BY x.code"""
