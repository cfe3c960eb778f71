"""Market reports on levels: prices with all subtotals, turnover between months, and shifts of a price level."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from villaledger.operators.keys import latest_per_key, sightings
from villaledger.operators.stats import exact_percentiles
from villaledger.session import materialize
from villaledger.sources.tables import read_table

QUANTILE_K = 1600  # ranks are off by some 0.2 % of a group
SKETCH_BITS = 13  # counts are off by some 1 %
CUT_PENALTY = 1.0


def price_report_with_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Listings and median one-time USD price per month, location, property type and tenure, with every subtotal.

    Each code counts once a month, with its latest priced sighting.  The
    ``all_`` columns are true where a row covers all values of a column, so a
    null value is told from a subtotal.  Prices are gathered into quantile
    sketches once for each finest group; subtotals merge the sketches.  The
    median is a price whose rank is within 1 % of the middle.
    """
    kept = sightings(read_table(spark, root, "run_listings"),
                     columns=["location", "property_type", "sale_type", "payment_period_usd", "last_price_usd"]).where(
        "payment_period_usd = 'one time' and last_price_usd > 0")
    monthly = latest_per_key(kept.select(F.trunc("run_ts", "month").alias("month"), "code", "run_ts", "location", "property_type",
                                         F.lower("sale_type").alias("tenure"), "last_price_usd"), ["month", "code"], ["run_ts"])
    tenure = F.when(F.col("tenure").isin("leasehold", "freehold"), F.col("tenure")).otherwise("other")
    values = ["location", "property_type", "tenure"]
    finest = monthly.withColumn("tenure", tenure).groupBy("month", *values).agg(
        F.kll_sketch_agg_bigint("last_price_usd", F.lit(QUANTILE_K)).alias("prices"), F.count(F.lit(1)).alias("n"))
    covered = F.explode(F.array(*(F.struct(*(F.lit(x).alias(c) for x, c in zip(some, ("all_locations", "all_types", "all_tenures"))))
                                  for some in product((False, True), repeat=3)))).alias("of")
    groups = finest.select("*", covered).select("month", "of.*", "n", "prices", *values)
    shown = {c: F.when(~F.col(every), F.col(c)) for c, every in zip(values, ("all_locations", "all_types", "all_tenures"))}
    key = ["month", "all_locations", "location", "all_types", "property_type", "all_tenures", "tenure"]
    return groups.withColumns(shown).groupBy(*key).agg(
        F.sum("n").alias("listings"), F.kll_merge_agg_bigint("prices", F.lit(QUANTILE_K)).alias("prices")).select(
        *key, "listings", F.kll_sketch_get_quantile_bigint("prices", F.lit(0.5)).alias("median_usd"))


def monthly_stock_overlap(spark: SparkSession, root: str) -> DataFrame:
    """For each location and two of its months, about how many listings stayed, went and came.

    A month's stock is the set of codes seen in it, held as a sketch of bounded
    size.  Sketches of any two months are intersected and subtracted without
    going back to the listings.  Locations compare exactly; null is one too.
    """
    stocks = materialize(read_table(spark, root, "run_listings").select(
        "location", F.trunc("run_ts", "month").alias("month_a"), "code").where("month_a is not null")
        .groupBy("location", "month_a").agg(F.theta_sketch_agg("code", SKETCH_BITS).alias("a")))
    later = stocks.toDF("_location", "month_b", "b")
    pairs = stocks.join(later, F.col("location").eqNullSafe(F.col("_location")) & (F.col("month_a") < F.col("month_b")))
    return pairs.select("location", "month_a", "month_b",
                        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("stayed"),
                        F.theta_sketch_estimate(F.theta_difference("a", "b")).alias("gone"),
                        F.theta_sketch_estimate(F.theta_difference("b", "a")).alias("added"))


def level_cuts(x: np.ndarray, penalty: float = CUT_PENALTY) -> list[int]:
    """Where to cut a series so that the squared distances from each segment's mean, and ``penalty`` a cut, add up to least.

    Ties go to fewer cuts, then to earlier ones.
    """
    n, sums, squares = len(x), np.concatenate([[0], np.cumsum(x - x.mean())]), np.concatenate([[0], np.cumsum((x - x.mean()) ** 2)])
    best, cuts = np.zeros(n + 1), [[] for _ in range(n + 1)]
    best[0] = -penalty
    for end in range(1, n + 1):
        start = np.arange(end)
        total = best[:end] + penalty + squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - start)
        near = np.flatnonzero(total <= total.min() + 1e-9)
        options = [cuts[s] + [int(s)] if s else [] for s in near]
        cuts[end] = min(options, key=lambda c: (len(c), c))
        best[end] = total.min()
    return cuts[n]


class PriceLevelShifts:
    """Table function over (location, property_type, run_ts, median), partitioned by the first two and ordered by run_ts."""

    def __init__(self) -> None:
        self.rows = []

    def eval(self, row) -> None:
        self.rows.append((row["location"], row["property_type"], row["run_ts"], row["median"]))

    def terminate(self) -> Iterator[tuple]:
        if not self.rows:
            return
        location, property_type, _, _ = self.rows[0]
        x = np.log([r[3] for r in self.rows])
        bounds = [0, *level_cuts(x), len(x)]
        levels = [float(np.exp(x[a:b].mean())) for a, b in zip(bounds, bounds[1:])]
        for cut, before, after in zip(bounds[1:], levels, levels[1:]):
            yield location, property_type, self.rows[cut][2], before, after


def price_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """The runs at which a location's median price moved to a new level, with the levels on both sides.

    A series has one value for each run.  It is cut where that lowers the squared
    distances of log prices from their segment's mean by more than 1.
    """
    kept = sightings(read_table(spark, root, "run_listings"),
                     columns=["listed", "location", "property_type", "payment_period_usd", "last_price_usd"]).where(
        "listed = 'Listed' and payment_period_usd = 'one time' and last_price_usd > 0")
    series = exact_percentiles(kept, ["location", "property_type", "run_ts"], "last_price_usd", {"median": 0.5})
    shifts = F.udtf(PriceLevelShifts, returnType="location string, property_type string, shift_run timestamp_ntz, "
                                                 "level_before double, level_after double")
    return shifts(series.asTable().partitionBy("location", "property_type").orderBy("run_ts"))
