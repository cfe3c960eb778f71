"""UDFs that turn page HTML into arrays of text.

Parsing is the only Python step of the pipeline.  The UDFs take one page at a
time: Spark hands them over in small groups, whereas an Arrow batch would hold
the bodies and texts of up to 10,000 pages in every Python worker.  Each UDF is marked
non-deterministic so that a filter on its result cannot make Spark run it
twice per row, and callers drop the ``html`` column right after it, so page
bodies are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from villaledger.functions import pages
from villaledger.schema import FRAGMENTS

_STRINGS = T.ArrayType(T.StringType())
INDEX_PAGE = T.StructType([T.StructField("page_items", _STRINGS), T.StructField("links", _STRINGS)])


detail_fragments_udf = F.udf(pages.detail_fragments, FRAGMENTS, useArrow=False).asNondeterministic()
index_page_udf = F.udf(pages.index_page, INDEX_PAGE, useArrow=False).asNondeterministic()


def container_links_udf(container: str, item: str):
    return F.udf(lambda html: pages.container_links(html, container, item), _STRINGS, useArrow=False).asNondeterministic()


def spread(df: DataFrame) -> DataFrame:
    """Give the parse enough tasks when the input arrives in few, large splits.

    A scan already split into at least as many partitions as there are
    cores is left alone, so large inputs are parsed where they are read.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores * 4)


def with_fragments(detail: DataFrame, html: str = "html") -> DataFrame:
    """Add the seven fragment arrays of each detail page and drop its HTML."""
    return spread(detail).withColumn("_f", detail_fragments_udf(F.col(html))) \
        .select(*[c for c in detail.columns if c != html], *[F.col(f"_f.{n}").alias(n) for n in FRAGMENTS.names])


def with_index_page(index: DataFrame, html: str = "html") -> DataFrame:
    """Add pagination item texts and card links of each index page and drop its HTML."""
    return spread(index).withColumn("_p", index_page_udf(F.col(html))) \
        .select(*[c for c in index.columns if c != html], F.col("_p.page_items").alias("page_items"),
                F.col("_p.links").alias("links"))


def page_count(page_items: Column) -> Column:
    """The integer in the second-to-last pagination item; null when there are
    fewer than two items or that text is not ASCII digits."""
    second_last = F.when(F.size(page_items) >= 2, F.try_element_at(page_items, F.lit(-2)))
    return F.when(second_last.rlike(r"^[0-9]+$"), second_last.try_cast("int"))
