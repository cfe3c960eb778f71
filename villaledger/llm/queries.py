"""The operators applied to a folder's tables, as jobs of (spark, folder)."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from villaledger.llm import language
from villaledger.llm.decontaminate import mark_contamination
from villaledger.llm.divergence import source_divergence
from villaledger.llm.importance import draw, importance
from villaledger.llm.likelihood import text_likelihoods
from villaledger.llm.lines import drop_repeated_lines
from villaledger.llm.mixing import mix_sources
from villaledger.llm.neighbours import nearest_neighbours
from villaledger.llm.pii import pseudonymise
from villaledger.llm.simhash import near_duplicates
from villaledger.llm.tokens import count_tokens
from villaledger.llm.urls import judge_urls
from villaledger.llm.webtext import extract_main_text

URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]
TOKEN_LIMIT = 4096
KEY_SETTING = "spark.villaledger.pseudonymKey"
CACHE_SETTING = "spark.villaledger.tokenCache"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id of its near duplicates."""
    return near_duplicates(_table(spark, root, "documents"), words=3, radius=3)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each page's host, path, the rule that fits its url best, and whether it is allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = _table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents with personal values replaced by pseudonyms.

    The key comes from the setting ``spark.villaledger.pseudonymKey``; without
    it, each call draws one, and pseudonyms of different calls aren't linked.
    The key is part of the query's plan, so event logs are as secret as it is.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    return pseudonymise(_table(spark, root, "documents"), key)


def document_token_counts(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over the limit of 4096 tokens.

    The tokenizer is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names, or the given file.
    With a folder in the setting ``spark.villaledger.tokenCache``, texts counted by earlier calls are not encoded again.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return count_tokens(docs, path, spark.conf.get(CACHE_SETTING, None)).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def repeated_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document has and loses as repeated ones, and a digest of what stays."""
    docs = drop_repeated_lines(_table(spark, root, "documents").select("doc_id", "text"), min_chars=40, min_docs=5)
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest vectors by cosine for each one whose id is a multiple of 50."""
    return nearest_neighbours(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, by a model that two thirds of the labelled ones train."""
    docs = _table(spark, root, "documents")
    model = language.train(docs.where(F.col("doc_id").isNotNull() & ~language.held_out(F.col("doc_id"))))
    return language.identify(docs.select("doc_id", "text", language.held_out(F.col("doc_id")).alias("held_out")), model) \
        .select("doc_id", "held_out", "lang_pred", "score")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and which items."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    items = F.array_join(F.array_sort("items"), ",")
    return mark_contamination(docs, _table(spark, root, "benchmark"), width=10).select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources by target weights takes of each document."""
    docs = _table(spark, root, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, weights=(3, 1, 2), share=1.5, most=2).select(
        "doc_id", "size", "source_size", "target", "taken")


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each page."""
    return extract_main_text(_table(spark, root, "pages")).select("page_id", "url", "text", "n_chars")


def target_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much each document resembles the benchmark texts, and a tenth of all drawn by that."""
    weighed = importance(_table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "benchmark"),
                         longest=1, buckets=10_000, seed=2024)
    return draw(weighed.drop("text"), percent=10, least_words=20).select(
        "doc_id", "n_features", "weight", "score", "rank")


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that mark each source."""
    return source_divergence(_table(spark, root, "documents"), least_docs=30, top_terms=50)


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is by a language model that four fifths of them train."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    docs = _table(spark, root, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return text_likelihoods(docs, ~F.col("held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
