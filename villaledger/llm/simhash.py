"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from villaledger.llm.bktree import spanning_links
from villaledger.llm.components import connected_components
from villaledger.llm.store import stored

SEED = 42
SHINGLES_AT_ONCE = 1 << 15
BLOCKS_LEFT = 2  # blocks that two fingerprints within the radius surely share
TREE_SIZE = 50_000


def fingerprint(text: str | None, words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z count as a-z and ASCII white space separates words.  A text with fewer
    words than a shingle is one shingle; one without words, or null, gives 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    starts = list(accumulate((len(w) + 1 for w in found), initial=0))
    width = min(words, len(found))
    ends = [s - 1 for s in starts[width:]]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), SHINGLES_AT_ONCE):
        pieces = map(line.__getitem__, map(slice, starts[at:], ends[at:at + SHINGLES_AT_ONCE]))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(ends), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, words: int, column: str = "fingerprint") -> DataFrame:
    """``docs`` with the SimHash of ``text`` as a (signed) long."""
    @F.pandas_udf(T.LongType())
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(column, prints("text"))


def _blocks(radius: int) -> list[tuple[int, list[int]]]:
    """The masks of every choice of BLOCKS_LEFT among radius + BLOCKS_LEFT blocks of bits."""
    count = radius + BLOCKS_LEFT
    edge = [64 * i // count for i in range(count + 1)]
    mask = [((1 << edge[i + 1]) - 1) ^ ((1 << edge[i]) - 1) for i in range(count)]
    return [mask[i] | mask[j] for i in range(count) for j in range(i)]


def _link_shards(radius: int):
    """Grow the BK-trees of rows sorted by shard, and search each with its own fingerprints."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []

        def search(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            shard = np.concatenate([b["shard"].to_numpy(zero_copy_only=False) for b in rows])
            prints = np.concatenate([b["print"].to_numpy(zero_copy_only=False) for b in rows]).view(np.uint64)
            start = np.ones(len(shard), bool)
            start[1:] = shard[1:] != shard[:-1]
            alone = start & np.append(start[1:], True)
            tree = np.cumsum(start & ~alone) - 1
            a, b = spanning_links(tree[~alone], prints[~alone], radius)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            last = batch["shard"].to_numpy(zero_copy_only=False)
            cut = int(np.searchsorted(last, last[-1]))  # the last shard may go on in the next batch
            if cut or (kept and kept[-1]["shard"][-1] != batch["shard"][0]):
                yield search([*kept, batch.slice(0, cut)])
                kept = []
            kept.append(batch.slice(cut))
        if kept:
            yield search(kept)
    return links


def fingerprint_links(prints: DataFrame, radius: int, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (a, b) that connect all distinct ``print`` values within ``radius`` bits.

    Two such fingerprints agree in at least two of radius + 2 blocks of bits,
    so each choice of two blocks makes shards of equal block values, and each
    shard is one BK-tree in the task that holds it.  A shard of more than
    ``tree_size`` fingerprints is dealt into several trees, one for each pair
    of its parts, so every pair still meets and no task holds the whole shard.
    """
    keys = F.array(*[F.struct(F.lit(i).alias("i"), F.col("print").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m))
                              .alias("v")) for i, m in enumerate(_blocks(radius))])
    rows = prints.select("print", F.explode(keys).alias("k")).select("print", F.xxhash64("k.i", "k.v").alias("shard"))
    sizes = stored(rows.groupBy("shard").count().where(F.col("count") > tree_size), "large-shards")
    if not sizes.isEmpty():
        parts = F.ceil(F.col("count") * 2 / tree_size).cast("long")
        own = F.pmod(F.xxhash64("print", F.lit("part")), parts)
        others = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1),
                             lambda p: F.xxhash64("shard", F.least(own, p), F.greatest(own, p)))
        rows = rows.join(sizes, "shard", "left").select(
            "print", F.explode(F.when(F.col("count").isNull(), F.array("shard")).otherwise(others)).alias("shard"))
    shards = rows.repartition("shard").sortWithinPartitions("shard")
    return shards.select("shard", "print").mapInArrow(_link_shards(radius), "a long, b long")


def _grouped(docs: DataFrame, words: int, radius: int) -> DataFrame:
    """doc_id, content (a hash of the text), print, root (the group's print) and component_id of each row."""
    prints = with_fingerprints(docs.select("doc_id", "text", F.xxhash64("text").alias("content")), words, "print")
    prints = stored(prints.drop("text"), "fingerprints")
    first = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    linked = connected_components(fingerprint_links(first.select("print"), radius))
    members = stored(linked.join(first, F.col("node") == F.col("print")).select("print", "root", "first_id"), "members")
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = first.join(members.join(smallest, "root").select("print", "root", "component_id"), "print", "left")
    groups = stored(groups.select("print", F.coalesce("root", "print").alias("root"),
                                  F.coalesce("component_id", "first_id").alias("component_id")), "groups")
    return prints.join(groups, "print")


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """Each document's SimHash ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest doc_id that links lead to, the document's
    own included.  Every row of ``docs`` gives one row, repeated rows too; rows
    without doc_id can join a component but not name it, so a component of only
    such rows has a null id.  Other columns are left out; no rows give no rows.
    """
    return _grouped(docs, words, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that of the smallest doc_id.

    Rows without doc_id stay only where their group has no other.  Repeated
    rows, equal in id and text, are one document.
    """
    kept = _grouped(docs, words, radius).groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "content")).alias("row"))
    kept = stored(kept.select(F.col("row.doc_id").alias("kept_"), F.col("row.content").alias("content_of_kept_")), "kept")
    return (docs.withColumn("content_", F.xxhash64("text"))
            .join(kept, F.col("doc_id").eqNullSafe(F.col("kept_")) & (F.col("content_") == F.col("content_of_kept_")),
                  "left_semi").dropDuplicates(["doc_id", "content_"]).drop("content_"))
