"""Pairs of word sets that share most of their words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from villaledger.session import materialize


def similar_sets(sets: DataFrame, group: list[str], words: str, least: float) -> DataFrame:
    """(*group, words, _other, similarity) for each two sets of a group at least ``least`` similar, both ways.

    ``sets`` has each set once for each group, none empty.  Similarity is the
    number of words in both over that in at least one.  Each set is also paired with itself.

    Sets that similar must share one of their rarest words, as many as may be
    missing and one more.  So only sets that meet in such a word are compared.
    """
    numbered = materialize(sets.select(*group, words))
    counts = numbered.select(*group, F.explode(words).alias("_word")).groupBy(*group, "_word").count()
    listed = numbered.select(*group, words, F.explode(words).alias("_word")).join(counts, [*group, "_word"]).groupBy(*group, words).agg(
        F.sort_array(F.collect_list(F.struct("count", "_word"))).alias("_sorted"))
    size = F.size(words)
    rare = F.slice("_sorted", 1, size - F.ceil(size * F.lit(least) - 1e-9).cast("int") + 1)
    keyed = materialize(listed.select(*group, words, F.explode(rare).alias("_r")).select(*group, words, F.col("_r._word").alias("_word")))
    other = keyed.select(*group, "_word", F.col(words).alias("_other"))

    def similarity(a: str, b: str) -> Column:
        both = F.size(F.array_intersect(a, b))
        return both / (F.size(a) + F.size(b) - both)

    near = (F.size(words) >= F.size("_other") * least - 1e-9) & (F.size("_other") >= F.size(words) * least - 1e-9)
    return (keyed.join(other, [*group, "_word"]).where(near & (F.col(words) <= F.col("_other"))).select(*group, words, "_other").distinct()
            .withColumn("similarity", similarity(words, "_other")).where(F.col("similarity") >= least)
            .withColumn("_way", F.explode(F.when(F.col(words) == F.col("_other"), F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))))
            .select(*group, F.when(F.col("_way") == 0, F.col(words)).otherwise(F.col("_other")).alias(words),
                    F.when(F.col("_way") == 0, F.col("_other")).otherwise(F.col(words)).alias("_other"), "similarity"))
