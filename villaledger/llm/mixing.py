"""Mixing sources to target weights by hash thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from villaledger.llm.store import stored

BUCKET_BITS, LEVELS = 12, 5  # 4096 buckets for each source, then 4096 within the boundary one, and so on
MOST_BROADCAST = 100_000  # sources, some 10 MB
HASH_BITS = BUCKET_BITS * LEVELS


def share_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """``total`` by weight, where none gets over ``most`` times its size.

    What the full ones leave is shared again by weight until none is above; if
    all are full, the rest of ``total`` is left over.
    """
    target, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if total * weights[i] / weight >= most * sizes[i]}
        for i in full or open_:
            target[i] = most * sizes[i] if i in full else total * weights[i] / weight
        if not full:
            break
        total -= sum(target[i] for i in full)
        open_ -= full
    return target


def _by_source(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """One row for each source, broadcast to the documents unless there are very many sources."""
    table = spark.createDataFrame(rows, schema)
    return F.broadcast(table) if len(rows) <= MOST_BROADCAST else table


def _thresholds(sized: DataFrame, budgets: dict[str | None, float]) -> dict[str | None, int]:
    """For each source, the hash below which documents add up nearest to its budget.

    Sizes are summed by source and hash bucket.  The bucket in which the budget
    ends is cut into buckets again, until it holds one document.
    """
    spark, found = sized.sparkSession, {source: 0 for source in budgets}
    open_ = {source: (0, budget) for source, budget in budgets.items() if budget > 0}
    for level in range(1, LEVELS + 1):
        if not open_:
            break
        rest = HASH_BITS - BUCKET_BITS * level
        state = _by_source(spark, [(s, prefix, float(left)) for s, (prefix, left) in open_.items()],
                           "at string, prefix long, left double")
        bucket = F.shiftright("hash", rest)
        sums = (sized.where("size > 0").join(state, F.col("source").eqNullSafe(F.col("at")))
                .where(F.shiftright("hash", rest + BUCKET_BITS) == F.col("prefix"))
                .groupBy("source", "left", bucket.alias("bucket"))
                .agg(F.sum("size").alias("size"), F.count("*").alias("docs")))
        below = F.sum("size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("size")
        ends = (sums.withColumn("below", below).where((F.col("below") <= F.col("left"))
                                                      & (F.col("left") < F.col("below") + F.col("size"))))
        for r in ends.collect():  # one row for each source
            left = r.left - r.below
            if r.docs == 1 or level == LEVELS:
                found[r.source] = (r.bucket + (left > r["size"] / 2)) << rest
            else:
                open_[r.source] = (r.bucket, left)
                continue
            del open_[r.source]
    return found


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """How much of each document a mix of all sources takes.

    A document's ``size`` is its number of words (null text: 0).  The mix has
    ``share`` times all words.  Sources, in the order of their code points with
    null last, share it by ``weights``, which repeat; none gets over ``most``
    times its size.  Adds ``size``, ``source_size`` and ``target`` (both of the
    source), ``copies`` and ``taken``: how often the document is taken, and its
    words as often.

    A source whose target is q times its size and a rest takes each document q
    times, and once more those whose hash lies under the source's threshold.
    Hashes come from doc_id and text, so reruns agree whatever the partitions,
    and a smaller budget takes a part of what a larger one does.  A source's
    words are off its target by at most half a document; rows that agree in id
    and text are taken together.  Every row gives one row; clashing columns are
    replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("size", "source_size", "target", "copies", "taken").withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"),
        "hash_": F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << HASH_BITS) - 1))})
    sized = stored(docs.select("source", "size", F.col("hash_").alias("hash")), "sized")
    totals = {r.source: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    sources = sorted(totals, key=lambda s: (s is None, s or ""))  # one row for each source
    sizes = [totals[s] for s in sources]
    targets = share_targets(sizes, [weights[i % len(weights)] for i in range(len(sources))], share * sum(sizes), most)

    copies = [int(t // n) if n else 0 for t, n in zip(targets, sizes)]
    under = _thresholds(sized, {s: t - c * n for s, t, c, n in zip(sources, targets, copies, sizes)})
    plan = _by_source(spark, [(s, n, float(t), c, under[s]) for s, n, t, c in zip(sources, sizes, targets, copies)],
                      "source_ string, source_size long, target double, copies_ long, under_ long")
    copies = F.col("copies_") + (F.col("hash_") < F.col("under_")).cast("long")
    return (docs.join(plan, F.col("source").eqNullSafe(F.col("source_")))
            .withColumns({"copies": copies, "taken": F.col("size") * copies})
            .drop("hash_", "source_", "copies_", "under_"))
