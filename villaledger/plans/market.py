"""Market reports over ``run_listings``: prices by location, tenure mix,
exchange rates, outliers, duplicates, yields and a monthly price index.

All work on sightings (a code's first card of a run in crawl order).
"Current" means the sightings of the latest run.  Locations group by their
exact text, with null as its own group.  Medians are exact; a median of an
even count is the mean of the two middle values.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from villaledger.operators.history import ntz
from villaledger.operators.keys import latest_per_key, sightings
from villaledger.operators.stats import exact_median_of_many, exact_percentiles
from villaledger.plans.common import LATEST_RUN_SQL, SIGHTINGS_SQL, latest_run
from villaledger.sources.tables import read_table

ONE_TIME = "one time"


def _sightings(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    return sightings(read_table(spark, root, "run_listings"), columns=columns)


def _current(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Sightings of the latest run; the run filter reaches the Parquet scan."""
    rl = read_table(spark, root, "run_listings")
    last = latest_run(rl)
    return sightings(rl.filter(F.col("run_ts") == ntz(last)), columns=columns)


def _one_time_priced() -> F.Column:
    return (F.col("payment_period_usd") == ONE_TIME) & (F.col("last_price_usd") > 0)


def location_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per location and property type: count, min, median and max one-time USD price of current listings."""
    kept = _current(spark, root, ["listed", "location", "property_type", "payment_period_usd", "last_price_usd"]) \
        .filter((F.col("listed") == "Listed") & _one_time_priced())
    stats = exact_percentiles(kept, ["location", "property_type"], "last_price_usd", {"median_usd": 0.5},
                              count="listings", minimum="min_usd", maximum="max_usd")
    return stats.select("location", "property_type", "listings", "min_usd", "median_usd", "max_usd")


def _null_safe_join(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where null matches null (a null location is a group)."""
    right = b.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in b.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return a.join(right, cond).drop(*[f"_r_{k}" for k in keys])


def _monthly_latest(seen: DataFrame) -> DataFrame:
    """Each code once per calendar month, with its latest sighting of the month."""
    monthly = seen.withColumn("month", F.trunc(F.col("run_ts").cast("date"), "month"))
    return latest_per_key(monthly, ["code", "month"], ["run_ts"])


def land_price_per_are(spark: SparkSession, root: str) -> DataFrame:
    """Per month and location: median one-time USD price per are of land."""
    kept = _sightings(spark, root, ["property_type", "location", "land_size_are", "payment_period_usd", "last_price_usd"]).filter(
        (F.col("property_type") == "land") & _one_time_priced() & (F.col("land_size_are") > 0))
    m = _monthly_latest(kept.select("code", "run_ts", "location", "last_price_usd", "land_size_are")) \
        .withColumn("price_per_are", F.col("last_price_usd") / F.col("land_size_are"))
    return exact_percentiles(m, ["month", "location"], "price_per_are", {"median_price_per_are": 0.5},
                             count="listings").select("month", "location", "listings", "median_price_per_are")


def lease_price_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Per location: min, median and max USD price per lease year of current leasehold sale villas."""
    kept = _current(spark, root, ["property_type", "sale_type", "lease_years", "location", "payment_period_usd", "last_price_usd"]).filter(
        (F.col("section_ord") == 0) & (F.col("property_type") == "villa") & (F.col("sale_type") == "leasehold")
        & (F.col("lease_years") > 0) & _one_time_priced()) \
        .withColumn("per_year", F.col("last_price_usd") / F.col("lease_years"))
    stats = exact_percentiles(kept, ["location"], "per_year", {"median_per_year": 0.5}, count="listings",
                              minimum="min_per_year", maximum="max_per_year")
    return stats.select("location", "listings", "min_per_year", "median_per_year", "max_per_year")


def tenure_mix_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Per location: share of leasehold, freehold and other tenure among current sale and land listings."""
    kept = _current(spark, root, ["sale_type", "location"]).filter(F.col("section_ord").isin(0, 2))
    low = F.lower(F.col("sale_type"))
    tenure = F.when(low.isin("leasehold", "freehold"), low).otherwise(F.lit("other"))
    counts = kept.groupBy("location", tenure.alias("tenure")).agg(F.count(F.lit(1)).alias("listings"))
    total = F.sum("listings").over(Window.partitionBy("location"))
    return counts.select("location", "tenure", "listings", (F.col("listings") / total).alias("share"))


def top_price_drops(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The listings whose one-time USD price fell most, in percent, first to latest priced sighting."""
    kept = _sightings(spark, root, ["payment_period_usd", "last_price_usd"]).filter(_one_time_priced())
    per = kept.groupBy("code").agg(F.min_by("last_price_usd", "run_ts").alias("first_price_usd"),
                                   F.max_by("last_price_usd", "run_ts").alias("latest_price_usd"))
    drops = per.withColumn("drop_pct", (F.col("first_price_usd") - F.col("latest_price_usd"))
                           / F.col("first_price_usd") * 100).filter(F.col("drop_pct") > 0)
    best = drops.orderBy(F.col("drop_pct").desc(), F.col("code")).limit(top)
    return best.select(F.row_number().over(Window.orderBy(F.col("drop_pct").desc(), F.col("code"))).alias("rank"),
                       "code", "first_price_usd", "latest_price_usd", "drop_pct")


def most_expensive_per_location(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """The five most expensive current one-time-priced listings of each location."""
    kept = _current(spark, root, ["listed", "location", "property_type", "payment_period_usd", "last_price_usd"]) \
        .filter((F.col("listed") == "Listed") & _one_time_priced())
    w = Window.partitionBy("location").orderBy(F.col("last_price_usd").desc(), F.col("code"))
    ranked = kept.select("location", F.row_number().over(w).alias("rank"), "code", "property_type",
                         "last_price_usd")
    return ranked.filter(F.col("rank") <= top)


def _fx_pairs(spark: SparkSession, root: str) -> DataFrame:
    return (_sightings(spark, root, ["last_price_idr", "payment_period_idr", "payment_period_usd", "last_price_usd"])
            .filter((F.col("last_price_usd") > 0) & (F.col("last_price_idr") > 0)
                    & (F.col("payment_period_usd") == ONE_TIME) & (F.col("payment_period_idr") == ONE_TIME))
            .select("run_ts", "code", (F.col("last_price_idr") / F.col("last_price_usd")).alias("ratio")))


def _fx_rates(pairs: DataFrame) -> DataFrame:
    stats = exact_median_of_many(pairs, ["run_ts"], "ratio", median="median_rate", count="pairs",
                                 minimum="min_rate", maximum="max_rate")
    return stats.select("run_ts", "pairs", "min_rate", "median_rate", "max_rate")


def implied_fx_rate_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Per run: the IDR-per-USD rate implied by listings priced one time in both currencies."""
    return _fx_rates(_fx_pairs(spark, root))


def fx_outlier_listings(spark: SparkSession, root: str, tolerance: float = 0.2) -> DataFrame:
    """Listings whose IDR/USD ratio is more than 20% off their run's median rate."""
    pairs = _fx_pairs(spark, root)
    rates = _fx_rates(pairs).select("run_ts", "median_rate")
    dev = F.col("ratio") / F.col("median_rate") - 1
    return (pairs.join(rates, "run_ts")
                 .select("run_ts", "code", "ratio", "median_rate", dev.alias("deviation"))
                 .filter(F.abs(F.col("deviation")) > tolerance))


def price_outliers_by_location(spark: SparkSession, root: str, threshold: float = 3.5,
                               min_group: int = 5) -> DataFrame:
    """Current listings far from their (location, type) typical price by a robust z-score on log price."""
    keys = ["location", "property_type"]
    kept = (_current(spark, root, ["listed", "location", "property_type", "payment_period_usd", "last_price_usd"])
            .filter((F.col("listed") == "Listed") & _one_time_priced())
            .select("code", *keys, "last_price_usd", F.ln("last_price_usd").alias("x")))
    g = exact_percentiles(kept, keys, "x", {"_med": 0.5}, count="_size").filter(F.col("_size") >= min_group)
    with_med = _null_safe_join(kept, g, keys).withColumn("_absdev", F.abs(F.col("x") - F.col("_med")))
    mad = exact_percentiles(with_med, keys, "_absdev", {"_mad": 0.5})
    scored = _null_safe_join(with_med, mad, keys).filter(F.col("_mad") > 0) \
        .withColumn("z", (F.col("x") - F.col("_med")) / (F.lit(1.4826) * F.col("_mad")))
    return scored.filter(F.abs(F.col("z")) > threshold).select("code", *keys, "last_price_usd", "z")


@F.pandas_udf(T.StringType())
def normalize_title(titles: pd.Series) -> pd.Series:
    """NFKC, lower case, every run of white space (no-break spaces too) as one space, trimmed."""
    def one(t):
        if t is None:
            return None
        return " ".join(unicodedata.normalize("NFKC", t).lower().split())
    return titles.map(one)


SIGNATURE = ["_title", "_location", "property_type", "bedrooms", "bathrooms", "land_size_are", "building_size_sqm"]


def duplicate_listing_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of codes whose latest sightings share title, location, type, rooms and sizes."""
    latest = latest_per_key(
        _sightings(spark, root, ["title", "location", *SIGNATURE[2:]])
        .select("code", "run_ts", "title", "location", *SIGNATURE[2:]), ["code"], ["run_ts"])
    sig = latest.select("code", normalize_title("title").alias("_title"),
                        F.lower(F.trim(F.col("location"))).alias("_location"), *SIGNATURE[2:])
    complete = None
    for c in SIGNATURE:
        ok = F.col(c).isNotNull()
        complete = ok if complete is None else complete & ok
    groups = sig.filter(complete).groupBy(*SIGNATURE).agg(
        F.sort_array(F.collect_list("code")).alias("codes"), F.count(F.lit(1)).alias("n"))
    return groups.filter(F.col("n") >= 2).select(F.col("codes")[0].alias("group_id"), "codes", "n")


def rent_to_price_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Per location: median annual villa rent over median villa sale price, latest run."""
    cur = _current(spark, root, ["listed", "location", "payment_period_usd", "last_price_usd"]).filter(F.col("listed") == "Listed")
    annual = (F.when(F.col("payment_period_usd") == "month", F.col("last_price_usd") * 12)
               .when(F.col("payment_period_usd") == "year", F.col("last_price_usd")))
    rents = cur.filter((F.col("section_ord") == 1) & (F.col("last_price_usd") > 0)
                       & F.col("payment_period_usd").isin("month", "year")) \
               .select("location", annual.cast("double").alias("annual"))
    sales = cur.filter((F.col("section_ord") == 0) & _one_time_priced()) \
               .select("location", F.col("last_price_usd").cast("double").alias("price"))
    r = exact_percentiles(rents, ["location"], "annual", {"median_annual_rent": 0.5}, count="rents")
    s = exact_percentiles(sales, ["location"], "price", {"median_sale_price": 0.5}, count="sales")
    j = _null_safe_join(r, s, ["location"])
    return j.select("location", "rents", "sales", "median_annual_rent", "median_sale_price",
                    (F.col("median_annual_rent") / F.col("median_sale_price")).alias("gross_yield"))


def monthly_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Per month and property type: median one-time USD price and its index against the first month."""
    kept = _sightings(spark, root, ["property_type", "payment_period_usd", "last_price_usd"]).filter(_one_time_priced())
    m = _monthly_latest(kept.select("code", "run_ts", "property_type", "last_price_usd"))
    j = exact_percentiles(m, ["month", "property_type"], "last_price_usd", {"median_usd": 0.5}, count="listings")
    base = F.min_by("median_usd", "month").over(Window.partitionBy("property_type"))
    return j.select("month", "property_type", "listings", "median_usd",
                    (F.lit(100.0) * F.col("median_usd") / base).alias("price_index"))


# --- reference SQL (DuckDB) --------------------------------------------------------

_CURRENT = f"current AS (SELECT * FROM sightings WHERE run_ts = {LATEST_RUN_SQL})"
_PRICED = "payment_period_usd = 'one time' AND last_price_usd > 0"

LOCATION_PRICE_SUMMARY_SQL = f"""WITH {SIGHTINGS_SQL}, {_CURRENT}
SELECT location, property_type, count(*) AS listings, min(last_price_usd) AS min_usd,
       median(CAST(last_price_usd AS DOUBLE)) AS median_usd, max(last_price_usd) AS max_usd
FROM current WHERE listed = 'Listed' AND {_PRICED} GROUP BY location, property_type"""

_MONTHLY = """monthly AS (SELECT * EXCLUDE (rn_) FROM (SELECT *, CAST(date_trunc('month', run_ts) AS DATE) AS month,
  row_number() OVER (PARTITION BY code, date_trunc('month', run_ts) ORDER BY run_ts DESC) AS rn_ FROM kept)
  WHERE rn_ = 1)"""

LAND_PRICE_PER_ARE_SQL = f"""WITH {SIGHTINGS_SQL},
kept AS (SELECT * FROM sightings WHERE property_type = 'land' AND {_PRICED} AND land_size_are > 0), {_MONTHLY}
SELECT month, location, count(*) AS listings, median(last_price_usd / land_size_are) AS median_price_per_are
FROM monthly GROUP BY month, location"""

LEASE_PRICE_PER_YEAR_SQL = f"""WITH {SIGHTINGS_SQL}, {_CURRENT},
kept AS (SELECT location, CAST(last_price_usd AS DOUBLE) / lease_years AS per_year FROM current
  WHERE section_ord = 0 AND property_type = 'villa' AND sale_type = 'leasehold' AND lease_years > 0 AND {_PRICED})
SELECT location, count(*) AS listings, min(per_year) AS min_per_year, median(per_year) AS median_per_year,
       max(per_year) AS max_per_year FROM kept GROUP BY location"""

TENURE_MIX_BY_LOCATION_SQL = f"""WITH {SIGHTINGS_SQL}, {_CURRENT},
kept AS (SELECT location, CASE WHEN lower(sale_type) IN ('leasehold', 'freehold') THEN lower(sale_type)
  ELSE 'other' END AS tenure FROM current WHERE section_ord IN (0, 2)),
c AS (SELECT location, tenure, count(*) AS listings FROM kept GROUP BY location, tenure)
SELECT location, tenure, listings, listings / sum(listings) OVER (PARTITION BY location) AS share FROM c"""

TOP_PRICE_DROPS_SQL = f"""WITH {SIGHTINGS_SQL},
kept AS (SELECT * FROM sightings WHERE {_PRICED}),
per AS (SELECT code, arg_min(last_price_usd, run_ts) AS first_price_usd,
  arg_max(last_price_usd, run_ts) AS latest_price_usd FROM kept GROUP BY code),
d AS (SELECT *, CAST(first_price_usd - latest_price_usd AS DOUBLE) / first_price_usd * 100 AS drop_pct FROM per
  WHERE first_price_usd > latest_price_usd)
SELECT CAST(row_number() OVER (ORDER BY drop_pct DESC, code) AS INTEGER) AS rank, code, first_price_usd,
       latest_price_usd, drop_pct FROM d ORDER BY drop_pct DESC, code LIMIT 20"""

MOST_EXPENSIVE_PER_LOCATION_SQL = f"""WITH {SIGHTINGS_SQL}, {_CURRENT},
r AS (SELECT location, CAST(row_number() OVER (PARTITION BY location ORDER BY last_price_usd DESC, code)
  AS INTEGER) AS rank, code, property_type, last_price_usd FROM current WHERE listed = 'Listed' AND {_PRICED})
SELECT * FROM r WHERE rank <= 5"""

_FX = f"""{SIGHTINGS_SQL}, pairs AS (SELECT run_ts, code, CAST(last_price_idr AS DOUBLE) / last_price_usd AS ratio
  FROM sightings WHERE last_price_usd > 0 AND last_price_idr > 0 AND payment_period_usd = 'one time'
  AND payment_period_idr = 'one time'),
rates AS (SELECT run_ts, count(*) AS pairs, min(ratio) AS min_rate, median(ratio) AS median_rate,
  max(ratio) AS max_rate FROM pairs GROUP BY run_ts)"""

IMPLIED_FX_RATE_PER_RUN_SQL = f"WITH {_FX} SELECT * FROM rates"

FX_OUTLIER_LISTINGS_SQL = f"""WITH {_FX}
SELECT p.run_ts, p.code, p.ratio, r.median_rate, p.ratio / r.median_rate - 1 AS deviation
FROM pairs p JOIN rates r USING (run_ts) WHERE abs(p.ratio / r.median_rate - 1) > 0.2"""

PRICE_OUTLIERS_BY_LOCATION_SQL = f"""WITH {SIGHTINGS_SQL}, {_CURRENT},
kept AS (SELECT code, location, property_type, last_price_usd, ln(last_price_usd) AS x FROM current
  WHERE listed = 'Listed' AND {_PRICED}),
g AS (SELECT location, property_type, median(x) AS med FROM kept GROUP BY location, property_type
  HAVING count(*) >= 5),
d AS (SELECT k.*, g.med, abs(k.x - g.med) AS absdev FROM kept k JOIN g
  ON k.location IS NOT DISTINCT FROM g.location AND k.property_type IS NOT DISTINCT FROM g.property_type),
m AS (SELECT location, property_type, median(absdev) AS mad FROM d GROUP BY location, property_type),
z AS (SELECT d.code, d.location, d.property_type, d.last_price_usd, (d.x - d.med) / (1.4826 * m.mad) AS z
  FROM d JOIN m ON d.location IS NOT DISTINCT FROM m.location
  AND d.property_type IS NOT DISTINCT FROM m.property_type WHERE m.mad > 0)
SELECT * FROM z WHERE abs(z) > 3.5"""

RENT_TO_PRICE_RATIO_SQL = f"""WITH {SIGHTINGS_SQL}, {_CURRENT},
rents AS (SELECT location, count(*) AS rents,
  median(CASE WHEN payment_period_usd = 'month' THEN CAST(last_price_usd * 12 AS DOUBLE)
              ELSE CAST(last_price_usd AS DOUBLE) END)
  AS median_annual_rent FROM current WHERE listed = 'Listed' AND section_ord = 1 AND last_price_usd > 0
  AND payment_period_usd IN ('month', 'year') GROUP BY location),
sales AS (SELECT location, count(*) AS sales, median(CAST(last_price_usd AS DOUBLE)) AS median_sale_price
  FROM current WHERE listed = 'Listed' AND section_ord = 0 AND {_PRICED} GROUP BY location)
SELECT r.location, r.rents, s.sales, r.median_annual_rent, s.median_sale_price,
       r.median_annual_rent / s.median_sale_price AS gross_yield
FROM rents r JOIN sales s ON r.location IS NOT DISTINCT FROM s.location"""

MONTHLY_PRICE_INDEX_SQL = f"""WITH {SIGHTINGS_SQL},
kept AS (SELECT * FROM sightings WHERE {_PRICED}), {_MONTHLY},
m AS (SELECT month, property_type, count(*) AS listings, median(CAST(last_price_usd AS DOUBLE)) AS median_usd
  FROM monthly GROUP BY month, property_type)
SELECT month, property_type, listings, median_usd,
       CAST(100.0 AS DOUBLE) * median_usd / first_value(median_usd) OVER (PARTITION BY property_type ORDER BY month)
       AS price_index
FROM m"""
