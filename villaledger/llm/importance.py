"""Drawing documents that resemble a target collection, by importance weights of hashed word runs."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from villaledger.llm.order import positions
from villaledger.llm.wordcounts import DIGITS, LETTERS, ROWS_AT_ONCE, byte_table

TABLE = byte_table(DIGITS + LETTERS)


def word_runs(text: bytes | None, longest: int) -> tuple[int, list[int]]:
    """The number of words in ``text``, and the CRC-32 of each run of 1 to ``longest`` words joined by a space."""
    words = (text or b"").translate(TABLE).split()
    runs = list(map(crc32, words))
    found, spaced = list(runs), [b" " + w for w in words] if longest > 1 else []
    for n in range(1, longest):  # the checksum of a run goes on from that of the run without its last word
        runs = list(map(crc32, spaced[n:], runs))
        found += runs
    return len(words), found


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many word runs of all ``text`` fall into each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                runs = Counter()
                for text in batch["text"].iloc[at:at + ROWS_AT_ONCE]:
                    runs.update(word_runs(text, longest)[1])
                np.add.at(totals, np.fromiter(runs, np.int64, len(runs)) % buckets,
                          np.fromiter(runs.values(), np.int64, len(runs)))
        used = np.flatnonzero(totals)
        yield pd.DataFrame({"bucket": used, "n": totals[used]})

    counted = docs.select(F.col("text").cast("binary")).mapInPandas(count, "bucket long, n long")
    totals = np.zeros(buckets, np.int64)
    for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row for each bucket
        totals[r.bucket] = r.n
    return totals


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, 1000 times the log of how much likelier it is in the target than in the corpus, rounded down.

    Both sides are smoothed by one count a bucket.
    """
    n, s, t = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + n) / ((a + 1.0) * (t + n))))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def importance(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features``, ``weight`` and ``score``, all long.

    Features are the runs of 1 to ``longest`` words in the whole ``text``,
    repeats included, hashed into ``buckets``.  ``weight`` adds up their
    ``gains``: how much more the text looks like those of ``target`` than like
    all ``docs``.  ``score`` adds Gumbel noise drawn from ``seed`` and doc_id, so
    taking the highest scores draws without replacement by weight, and reruns
    agree.  Null and empty texts have no features and weight 0; rows with the
    same doc_id get the same noise.  Every row gives one row; clashing columns
    are replaced.
    """
    docs = docs.drop("n_words", "n_features", "weight", "score")
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    shared = docs.sparkSession.sparkContext.broadcast(gain)  # one number for each bucket

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                n, runs = word_runs(text, longest)
                rows.append((n, len(runs), int(shared.value[np.array(runs, np.int64) % buckets].sum())))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(float(1 << 32))
    noise = F.floor(-1000 * F.log(-F.log(drawn)))
    return docs.withColumn("weighed_", weigh(F.col("text").cast("binary"))).select(
        *docs.columns, "weighed_.*", (F.col("weighed_.weight") + noise).alias("score"))


def draw(weighed: DataFrame, percent: int = 10, least_words: int = 20) -> DataFrame:
    """``weighed`` (doc_id, n_words, score, ...) with ``rank``, a long.

    Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred (rounded down) with the highest scores are drawn and ranked from 1;
    ties go to the smaller doc_id.  The others have a null rank.
    All columns are sorted along, so leave out texts that aren't needed.
    """
    fits = F.coalesce(F.col("n_words") >= least_words, F.lit(False))
    ranked = positions(weighed.drop("rank"), "rank", fits.desc(), F.desc("score"), F.asc("doc_id"))
    most = ranked.where(fits).count() * percent // 100
    return ranked.withColumn("rank", F.when(F.col("rank") <= most, F.col("rank")))
