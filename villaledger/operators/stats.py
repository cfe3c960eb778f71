"""Exact statistics that stay safe under skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from villaledger.session import materialize

PARTS = 64


def exact_percentiles(df: DataFrame, group_cols: Sequence[str], value: str,
                      outputs: dict[str, float], count: str | None = None, minimum: str | None = None,
                      maximum: str | None = None) -> DataFrame:
    """Exact interpolated percentiles per group (a median of an even count is
    the mean of the two middle values), with the group's row count, minimum and
    maximum when asked for.

    Values are first counted per (group, value), which combines map-side, and
    everything is then taken over those weighted distinct values in one pass.
    A group holding a third of all rows therefore costs only its distinct
    values.  Null values are ignored by the percentiles and the extremes but
    counted in ``count``.
    """
    counted = df.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_n"))
    extras = []
    if count:
        extras.append(F.sum("_n").cast("bigint").alias(count))
    if minimum:
        extras.append(F.min(value).alias(minimum))
    if maximum:
        extras.append(F.max(value).alias(maximum))
    return counted.groupBy(*group_cols).agg(
        *extras,
        *[F.percentile(F.col(value), q, F.col("_n")).alias(name) for name, q in outputs.items()]
    )


def exact_median_of_many(df: DataFrame, group_cols: Sequence[str], value: str, median: str, count: str,
                         minimum: str, maximum: str) -> DataFrame:
    """The same exact median, count and extremes where nearly all values of a group differ.

    Approximate quantiles cut each group into ``PARTS`` ranges.  The sizes of
    the ranges tell which one or two hold the middle ranks, and only those are
    put in order, so no task takes all values of a group.  Groups and values
    must not be null.
    """
    group = list(group_cols)
    counted = materialize(df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n")))
    totals = counted.groupBy(*group).agg(
        F.sum("_n").alias(count), F.min(value).alias(minimum), F.max(value).alias(maximum),
        F.percentile_approx(value, [i / PARTS for i in range(1, PARTS)], 1000).alias("_cuts"))
    ranged = counted.join(totals.select(*group, "_cuts"), group).select(
        *group, value, "_n", F.size(F.filter("_cuts", lambda cut: cut < F.col(value))).alias("_part"))
    low, high = F.floor((F.col(count) - 1) / 2), F.floor(F.col(count) / 2)  # the middle ranks, from 0

    sizes = ranged.groupBy(*group, "_part").agg(F.sum("_n").alias("_size")).join(totals.select(*group, count), group)
    below = F.sum("_size").over(Window.partitionBy(*group).orderBy("_part")) - F.col("_size")
    middle = sizes.withColumn("_below", below).where((F.col("_below") <= high) & (F.col("_below") + F.col("_size") > low))
    upto = F.col("_below") + F.sum("_n").over(Window.partitionBy(*group, "_part").orderBy(value))
    found = ranged.join(middle.drop("_size"), [*group, "_part"]).withColumn("_upto", upto).groupBy(*group).agg(
        ((F.min(F.when(F.col("_upto") > low, F.col(value))) + F.min(F.when(F.col("_upto") > high, F.col(value)))) / 2)
        .alias(median))
    return totals.drop("_cuts").join(found, group)
