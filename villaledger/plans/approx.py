"""Approximate and sampled reports over ``run_listings``.

These trade exactness for one pass with bounded memory per group: a
HyperLogLog++ sketch for distinct codes, a quantile sketch for price
percentiles, and a hash-seeded Bernoulli sample whose choice of rows does not
depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from villaledger.operators.history import ntz
from villaledger.operators.keys import latest_per_key, sightings
from villaledger.plans.common import latest_run
from villaledger.sources.tables import read_table


def approx_distinct_codes_by_location(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct codes per location over the whole span (HyperLogLog++, ~2% error)."""
    rl = read_table(spark, root, "run_listings")
    return rl.groupBy("location").agg(F.approx_count_distinct("code", rsd).cast("bigint").alias("approx_codes"))


def approx_price_quantiles_by_location(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of one-time USD prices per location and
    type, over each code's latest one-time priced sighting (rank error about n/accuracy)."""
    s = sightings(read_table(spark, root, "run_listings"),
                  columns=["location", "property_type", "payment_period_usd", "last_price_usd"]) \
        .filter((F.col("payment_period_usd") == "one time") & (F.col("last_price_usd") > 0))
    latest = latest_per_key(s.select("code", "run_ts", "location", "property_type", "last_price_usd"),
                            ["code"], ["run_ts"])
    q = F.percentile_approx("last_price_usd", [0.1, 0.5, 0.9], accuracy)
    agg = latest.groupBy("location", "property_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("location", "property_type", "n",
                      *[F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(["p10", "p50", "p90"])])


def sample_listings_for_audit(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About ``fraction`` of each section's latest-run listings, chosen by a seeded hash
    of (section, code), so a seed always picks the same rows whatever the partitioning."""
    rl = read_table(spark, root, "run_listings")
    cur = sightings(rl.filter(F.col("run_ts") == ntz(latest_run(rl))), columns=["title", "url", "last_price_usd"])
    bits = F.xxhash64(F.lit(seed), F.col("section_ord"), F.col("code")).bitwiseAND(F.lit((1 << 53) - 1))
    draw = bits / F.lit(float(1 << 53))
    return cur.filter(draw < fraction).select("section_ord", "code", "title", "url", "last_price_usd")


def approx_top_locations(spark: SparkSession, root: str, share: float = 0.05) -> DataFrame:
    """Locations holding at least ``share`` of all listing rows, with their row counts.

    Counting per location combines map-side, so the counts are exact at the
    cost of one small shuffle; the heavy-hitter threshold is then applied to
    the per-location totals.
    """
    rl = read_table(spark, root, "run_listings")
    counts = rl.groupBy("location").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.filter(F.col("approx_rows") >= rl.count() * share)
