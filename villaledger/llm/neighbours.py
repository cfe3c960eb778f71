"""Approximate nearest neighbours by cosine, over balanced posting lists."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from villaledger.llm.postings import PostingLists, unit
from villaledger.llm.store import stored

MOST_LISTS = 4096
SAMPLE = 20_000
LIST_PART, QUERY_PART = 20_000, 5_000
QUERIES_AT_ONCE = 128
RESULT = "query_id long, rank int, vec_id long, score double"


def _rows(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _best(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """For each query, the ``k`` nearest of ``vectors`` and any that tie with the last."""
    found = []
    if len(vectors) and len(queries):
        v, q = _rows(vectors["embedding"]), _rows(queries["embedding"])
        ids, nodes, units = vectors["ids"].to_numpy(), queries["node"].to_numpy(), unit(v)
        length = np.sqrt((v * v).sum(1))
        for at in range(0, len(q), QUERIES_AT_ONCE):
            near = unit(q[at:at + QUERIES_AT_ONCE]) @ units.T
            last = np.partition(near, -k, axis=1)[:, -k] if k < near.shape[1] else near.min(1)
            i, j = np.nonzero(near >= last[:, None] - 1e-12)
            a, b = q[at + i], v[j]
            score = (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * length[j])
            found.append(pd.DataFrame({"node": nodes[at + i], "ids": ids[j], "score": score}))
    return pd.concat(found) if found else pd.DataFrame(columns=["node", "ids", "score"], dtype=object)


def _search(entries: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query's node, the ``best`` k of the vectors in the lists that it opens."""
    spark, queries = entries.sparkSession, stored(queries, "opened-lists")
    # At most MOST_LISTS rows each.
    held, asking = (Counter({r.list: r["count"] for r in x.groupBy("list").count().collect()}) for x in (entries, queries))
    parts = spark.createDataFrame([(n, -(-held[n] // LIST_PART), -(-asking[n] // QUERY_PART)) for n in held & asking],
                                  "list int, rows int, columns int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    one = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    entries = entries.join(parts, "list").withColumn("row", one("rows")).withColumn("column", every("columns"))
    queries = queries.join(parts, "list").withColumn("column", one("columns")).withColumn("row", every("rows"))
    cell = ["list", "row", "column"]
    found = entries.select(*cell, "embedding", "ids").groupBy(*cell).cogroup(
        queries.select(*cell, "embedding", "node").groupBy(*cell)).applyInPandas(
        lambda v, q: _best(v, q, k), "node string, ids array<long>, score double")

    found = found.select("node", F.explode("ids").alias("vec_id"), "score").groupBy("node", "vec_id").agg(
        F.max("score").alias("score"))
    order = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("score"), "vec_id"))
    return stored(found.withColumn("at", order).where(F.col("at") <= k).groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("at", "vec_id", "score"))).alias("best")), "nearest")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, sample: int = SAMPLE) -> DataFrame:
    """The ``k`` nearest rows by cosine for each row of ``vectors`` that ``is_query`` selects.

    ``vectors`` has vec_id and embedding.  Returns query_id, rank (from 1),
    vec_id and score, the cosine of the two vectors in double precision; ties go
    to the smaller vec_id.  A row isn't its own neighbour.  Rows take no part
    whose vec_id is null or whose vector is null, zero, has a component that is
    null or not finite, or is not of the most common length.  A query with fewer
    than ``k`` other rows gets them all.  Rows with equal id and vector count
    once.  Where the lists that a search opens hold fewer than ``k`` others, it
    opens all of them.

    About ``sample`` vectors, drawn by hash, fix the centroids of balanced
    posting lists and how many of them a search opens.  All vectors are indexed:
    those near a border are in several lists.  Equal vectors are one entry with
    its k+1 smallest ids, which is all that a result can show of them.  Long
    lists, and long queues of queries for one list, are dealt to several tasks.
    """
    spark = vectors.sparkSession
    valid = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("asks")).where(
        F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0) & F.forall("embedding", lambda x: F.coalesce(
            ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))))
    size = valid.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if size is None:
        return spark.createDataFrame([], RESULT)
    node = F.md5(F.col("embedding").cast("string").cast("binary"))
    valid = stored(valid.where(F.size("embedding") == size.n).distinct().withColumn("node", node), "vectors")
    asked = valid.where("asks").select("vec_id", "node")
    queries = valid.where("asks").select("node", "embedding").dropDuplicates(["node"])

    order = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    entries = stored(valid.withColumn("at", order).where(F.col("at") <= k + 1).groupBy("node").agg(
        F.first("embedding").alias("embedding"), F.collect_set("vec_id").alias("ids")), "distinct-vectors")
    count = entries.count()
    part = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) / (1 << 30)
    drawn = entries.where(part < sample / count).select("node", "embedding").limit(2 * sample).toPandas()
    if drawn.empty:
        drawn = entries.select("node", "embedding").limit(1).toPandas()
    lists = min(MOST_LISTS, max(1, round(math.sqrt(count) / 4)))
    index = PostingLists.fit(_rows(drawn.sort_values("node")["embedding"]), lists, k)
    shared = spark.sparkContext.broadcast((index.centroids, index.edges, index.ratio, index.beam))

    @F.pandas_udf("array<int>")
    def held_by(embedding: pd.Series) -> pd.Series:
        return pd.Series(PostingLists(*shared.value).assign(unit(_rows(embedding))))

    @F.pandas_udf("array<int>")
    def opened(embedding: pd.Series) -> pd.Series:
        return pd.Series(PostingLists(*shared.value).search(unit(_rows(embedding))))

    entries = stored(entries.withColumn("list", F.explode(held_by("embedding"))), "posting-lists")
    best = _search(entries, queries.withColumn("list", F.explode(opened("embedding"))), k + 1)
    if len(index.centroids) > 1:
        few = stored(queries.join(best.where(F.size("best") > k), "node", "left_anti"), "few-found")
        if not few.isEmpty():
            everywhere = F.explode(F.sequence(F.lit(0), F.lit(len(index.centroids) - 1)))
            best = best.where(F.size("best") > k).unionByName(
                _search(entries, few.withColumn("list", everywhere), k + 1))
    others = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (asked.withColumnRenamed("vec_id", "query_id").distinct().join(best, "node")
            .select("query_id", F.posexplode(others).alias("at", "found"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "found.vec_id", "found.score"))
