"""What villas are worth next to similar ones, and how long listings stay on the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from villaledger.functions.text import strip_ws
from villaledger.operators.history import ntz
from villaledger.operators.keys import latest_per_key, sightings
from villaledger.plans.common import latest_run
from villaledger.plans.history import replayed_history
from villaledger.plans.lifecycle import days_on_market
from villaledger.sources.tables import read_table

COMPARABLES = 5


def comparable_villa_prices(spark: SparkSession, root: str) -> DataFrame:
    """Each listed sale villa with the codes and the median price of the ``COMPARABLES``
    most similar ones: same bedrooms, location and tenure, nearest building size.

    Villas of one kind and size are first reduced to their smallest codes, and
    each size then looks at the few sizes around it, so no villa meets all others.
    """
    rl = read_table(spark, root, "run_listings")
    size = F.col("building_size_sqm")
    seen = sightings(rl, columns=["payment_period_usd", "last_price_usd", "building_size_sqm", "bedrooms", "sale_type",
                                  "location", "listed"]).filter(
        (F.col("section_ord") == 0) & (F.col("payment_period_usd") == "one time") & (F.col("last_price_usd") > 0)
        & (size > 0) & (size < float("inf")) & F.col("bedrooms").isNotNull() & F.col("sale_type").isNotNull()
        & (F.col("location") != "Unknown"))
    kind = ["bedrooms", "place", "tenure"]
    villas = latest_per_key(seen.select(
        "code", "run_ts", "last_price_usd", "building_size_sqm", "listed", "bedrooms",
        F.lower(strip_ws("location")).alias("place"), F.lower(strip_ws("sale_type")).alias("tenure")), ["code"], ["run_ts"])

    by_code = F.row_number().over(Window.partitionBy(*kind, "building_size_sqm").orderBy("code"))
    sizes = villas.withColumn("at", by_code).filter(F.col("at") <= COMPARABLES + 1).groupBy(*kind, "building_size_sqm").agg(
        F.collect_list(F.struct(size.alias("size"), "code", F.col("last_price_usd").alias("price"))).alias("same"))
    around = Window.partitionBy(*kind).orderBy("building_size_sqm").rowsBetween(-COMPARABLES, COMPARABLES)
    sizes = sizes.withColumn("near", F.flatten(F.collect_list("same").over(around))).drop("same")

    current = villas.filter((F.col("run_ts") == ntz(latest_run(rl))) & (F.col("listed") == "Listed"))
    others = F.filter("near", lambda x: x["code"] != F.col("code"))
    nearest = F.slice(F.array_sort(F.transform(others, lambda x: F.struct(
        F.abs(x["size"] - size).alias("gap"), x["code"].alias("code"), x["price"].alias("price")))), 1, COMPARABLES)
    rows = current.join(sizes, [*kind, "building_size_sqm"]).withColumn("nearest", nearest) \
        .withColumn("prices", F.array_sort("nearest.price"))
    n = F.size("prices")
    middle = (F.get("prices", F.floor((n - 1) / 2).cast("int")) + F.get("prices", F.floor(n / 2).cast("int"))) / 2
    return rows.withColumn("comparable_usd", F.when(n > 0, middle)).select(
        "code", "last_price_usd", F.col("nearest.code").alias("comparables"), "comparable_usd",
        (F.col("last_price_usd") / F.col("comparable_usd")).alias("ratio"))


def time_on_market_survival(spark: SparkSession, root: str) -> DataFrame:
    """The share of listings still on the market after each number of days, per property
    type and tenure (Kaplan-Meier: current listings count up to their days)."""
    group = ["property_type", "sale_type"]
    kinds = replayed_history(spark, root).select(F.col("code").alias("known"), "property_type",
                                                 F.lower("sale_type").alias("sale_type"))
    days = days_on_market(spark, root).filter(F.col("days").isNotNull()).join(kinds, F.col("code") == F.col("known"), "left")
    per_day = days.groupBy(*group, "days").agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("still_listed")).alias("gone"))
    later = Window.partitionBy(*group).orderBy(F.desc("days"))
    until = Window.partitionBy(*group).orderBy("days")
    return (per_day.withColumn("at_risk", F.sum("n").over(later))
            .withColumn("share_remaining", F.product(1 - F.col("gone") / F.col("at_risk")).over(until))
            .filter(F.col("gone") > 0).select(*group, "days", "at_risk", "gone", "share_remaining"))
