"""How the sources of each language differ in the words they use."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from villaledger.llm.order import sorted_ids
from villaledger.llm.store import stored
from villaledger.llm.wordcounts import LETTERS, byte_table, word_counts

SCALE = 1_000_000_000  # shares are whole numbers, in billionths
SMOOTHING = 5  # added to each count
SLICE_BITS = 16  # terms with the same higher bits of their id are compared in one task
BLOCK = 256
TABLE = byte_table(LETTERS)


def share(count: np.ndarray, size: int) -> np.ndarray:
    """1 + floor(SCALE * (count + SMOOTHING) / size), exactly: by long division to the base 1000."""
    whole, rest = np.divmod(count + SMOOTHING, size)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, size)
        whole = whole * 1000 + digit
    return whole + 1


def share_column(count: Column, size: Column) -> Column:
    """``share`` as a Spark expression."""
    scaled = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", scaled, size.cast("decimal(20,0)")) + 1


def gallop(few: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Where in ``many`` each of ``few`` is, or -1; both ascend.

    Steps that double find the stretch of ``many`` that a block of ``few`` can
    be in, so long stretches without a match are skipped.
    """
    found, start = np.full(len(few), -1), 0
    for at in range(0, len(few), BLOCK):
        block, step = few[at:at + BLOCK], BLOCK
        while start + step < len(many) and many[start + step] < block[-1]:
            step *= 2
        stretch = many[start:start + step + 1]
        place = np.searchsorted(stretch, block)
        match = place < len(stretch)
        match[match] = stretch[place[match]] == block[match]
        found[at:at + BLOCK][match] = start + place[match]
        start += place[-1]
    return found


def price_pair(ids_a: np.ndarray, counts_a: np.ndarray, size_a: int,
               ids_b: np.ndarray, counts_b: np.ndarray, size_b: int) -> tuple[int, int]:
    """The differences in share summed over the terms that a or b has, and the number of these terms."""
    if len(ids_a) > len(ids_b):
        return price_pair(ids_b, counts_b, size_b, ids_a, counts_a, size_a)
    at = gallop(ids_a, ids_b)
    both, only_b = at >= 0, np.ones(len(ids_b), bool)
    only_b[at[both]] = False
    shares_a, shares_b = share(counts_a, size_a), share(counts_b, size_b)
    none_a, none_b = share(np.zeros(1, np.int64), size_a), share(np.zeros(1, np.int64), size_b)
    total = (np.abs(shares_a[both] - shares_b[at[both]]).sum() + np.abs(shares_a[~both] - none_b).sum()
             + np.abs(shares_b[only_b] - none_a).sum())
    return int(total), len(ids_a) + int(only_b.sum())


def _pair_distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for each two sources of a lang, both ways."""
    terms = sorted_ids(kept.select("lang", "word").distinct(), "id", "lang", "word")
    arrays = stored(kept.join(terms, ["lang", "word"])
                    .groupBy("lang", "source", F.shiftright("id", SLICE_BITS).alias("slice"))
                    .agg(F.sort_array(F.collect_list(F.struct("id", "n"))).alias("terms"))
                    .select("lang", "source", "slice", F.col("terms.id").alias("ids"), F.col("terms.n").alias("counts")),
                    "term-arrays")
    one, other = groups.alias("one"), groups.alias("other")
    pairs = one.join(other, (F.col("one.lang") == F.col("other.lang")) & (F.col("one.source") < F.col("other.source"))).select(
        "one.lang", F.col("one.source").alias("a"), F.col("other.source").alias("b"),
        F.col("one.size").alias("size_a"), F.col("other.size").alias("size_b"), "one.n_terms")
    key = ["lang", "a", "b", "size_a", "size_b", "slice"]

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        some = left if left.num_rows else right
        lang, a, b, size_a, size_b = (some.column(c)[0].as_py() for c in key[:-1])

        def side(table: pa.Table) -> list[np.ndarray]:
            return [table.column(c).combine_chunks().flatten().to_numpy(zero_copy_only=False) if table.num_rows
                    else np.empty(0, np.int64) for c in ("ids", "counts")]

        priced, n_priced = price_pair(*side(left), size_a, *side(right), size_b)
        return pa.table({"lang": [lang], "a": [a], "b": [b], "priced": [priced], "n_priced": [n_priced]})

    def sides(name: str) -> GroupedData:
        terms_of = arrays.withColumnRenamed("source", name).join(pairs, ["lang", name]).select(*key, "ids", "counts")
        return terms_of.toDF(*terms_of.columns).groupBy(key)  # new columns, so that the two sides aren't taken for one

    priced = sides("a").cogroup(sides("b")).applyInArrow(
        compare, "lang string, a string, b string, priced long, n_priced long") \
        .groupBy("lang", "a", "b").agg(F.sum("priced").alias("priced"), F.sum("n_priced").alias("n_priced"))
    absent = F.abs(share_column(F.lit(0), F.col("size_a")) - share_column(F.lit(0), F.col("size_b")))
    value = F.when(F.col("n_terms") == 0, 0).otherwise(
        F.coalesce("priced", F.lit(0)) + (F.col("n_terms") - F.coalesce("n_priced", F.lit(0))) * absent)
    return (pairs.join(priced, ["lang", "a", "b"], "left").withColumn("value", value.cast("long"))
            .select("lang", F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                                              F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("way"),
                    "value").select("lang", "way.source", "way.item", "value"))


def source_divergence(docs: DataFrame, least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """How far the sources of each lang are apart, and which terms mark each source.

    Terms are runs of letters and characters beyond ASCII, A-Z lower-cased.
    Each lang keeps those in at least ``least_docs`` of its rows.  A group's
    share of a term is its smoothed count in billionths of all kept terms.
    Gives lang, source, part, item, value and rank (from 1 in each part, by
    falling value, then item):

    * part ``pair``: for each other source of the lang, the differences in
      share summed over all kept terms, whether one, both or none uses them;
    * part ``term``: the ``top_terms`` terms whose share is most above that in
      the lang as a whole.

    Two sources are compared in slices of their sorted term ids, so no task
    holds the terms of a whole source.  Nulls in text, lang and source count as
    empty.  Repeated rows count repeatedly.  A source without kept terms has
    even shares; a lang without kept terms has distances of 0.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = stored(word_counts(texts, TABLE, "lang", "source").withColumn("word", F.col("word").cast("string")), "source-terms")
    in_lang = Window.partitionBy("lang", "word")
    kept = stored(counts.where("word != ''").withColumns({
        "lang_docs": F.sum("docs").over(in_lang), "lang_n": F.sum("n").over(in_lang)})
        .where(F.col("lang_docs") >= least_docs).drop("docs", "lang_docs"), "kept-terms")

    vocabulary = kept.select("lang", "word", "lang_n").distinct().groupBy("lang").agg(
        F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_size"))
    groups = stored(counts.where("word = ''").select("lang", "source")
                    .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("size")), ["lang", "source"], "left")
                    .join(vocabulary, "lang", "left").select(
                        "lang", "source", F.coalesce("n_terms", F.lit(0)).alias("n_terms"),
                        (F.coalesce("size", F.lit(0)) + SMOOTHING * F.coalesce("n_terms", F.lit(0))).alias("size"),
                        (F.col("lang_size") + SMOOTHING * F.col("n_terms")).alias("lang_size")), "source-sizes")

    above = share_column(F.col("n"), F.col("size")) - share_column(F.col("lang_n"), F.col("lang_size"))
    terms = kept.join(groups, ["lang", "source"]).select("lang", "source", F.col("word").alias("item"), above.alias("value")) \
        .where("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    parts = [("pair", _pair_distances(kept, groups).withColumn("rank", F.row_number().over(order))),
             ("term", terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))]
    pair, term = (part.select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank") for name, part in parts)
    return pair.unionByName(term)
