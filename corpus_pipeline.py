"""Turns raw documents into a training mix, stage by stage.

Each stage is a function of (spark, docs, folder of the input tables).  It
works on all documents that the one before it kept, and returns the columns of
documents; the last one adds how often each document is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from villaledger.llm import language
from villaledger.llm.decontaminate import mark_contamination
from villaledger.llm.lines import drop_repeated_lines
from villaledger.llm.mixing import mix_sources
from villaledger.llm.simhash import without_near_duplicates
from villaledger.llm.store import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
LEAST_ITEM_WORDS = 5  # shorter benchmark items stand in many texts by chance


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents in which no language can be told: those without letters.

    Texts of mixed languages have low scores too, so no document goes for its score.
    """
    model = language.train(docs.where(F.col("doc_id").isNotNull() & ~language.held_out(F.col("doc_id"))))
    found = language.identify(docs.select(COLUMNS), model)
    if model is None:  # nothing is labelled, so nothing can be told apart
        return found.select(COLUMNS)
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(COLUMNS)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops long lines that at least 5 documents share from all but one of them."""
    return drop_repeated_lines(docs.select(COLUMNS)).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return without_near_duplicates(docs.select(COLUMNS), words=3, radius=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold 10 words in a row of a benchmark item, or all of a shorter one of at least 5."""
    words = F.regexp_extract_all("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"), F.lit(0))
    items = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet").where(F.size(words) >= LEAST_ITEM_WORDS)
    return mark_contamination(docs.select(COLUMNS), items).where(F.size("hits") == 0).select(COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes documents by the target weights of their sources; ``copies`` says how often."""
    return mix_sources(docs.select(COLUMNS)).where("copies > 0").select(*COLUMNS, "copies")


STAGES = [
    ("language", identify_language),
    ("repeated lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``, each stage's result stored for the next."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
