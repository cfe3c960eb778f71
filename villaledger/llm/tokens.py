"""Token counts of whole texts, with a cache of counts by content."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from villaledger.llm.store import finished_folders, new_folder, stored

TEXTS_AT_ONCE = 64
CACHE_SCHEMA = "digest binary, n_tokens long"


def load_counter(name: str, data: bytes) -> Callable[[list[str]], list[int]]:
    """A function from texts to token counts, for a tokenizer file's name and content.

    No begin, end or other special tokens are added, and nothing is cut off or padded.
    """
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=data)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(data.decode("utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_folder: str | None = None) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole ``text``.

    ``tokenizer_path`` is a tokenizers .json or sentencepiece .model file that
    the driver can read; the executors get its content.  Counts are kept in
    ``cache_folder`` by digests of the text and of the tokenizer file, and only
    texts that are not there are encoded, each once however many documents have
    it.  One call at a time may add to a cache; without a folder the cache ends
    with the call.  A null text counts as an empty one.  Every row gives one
    row; clashing columns are replaced.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        data = file.read()
    tokenizer = spark.sparkContext.broadcast((tokenizer_path, data))  # one vocabulary, a few MB
    cache = f"{cache_folder or new_folder(spark, 'token-counts')}/{hashlib.sha256(data).hexdigest()}"

    content = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.drop("n_bytes", "n_tokens").withColumn("digest_", F.unhex(F.sha2(content, 256)))
    texts = docs.select(F.col("digest_").alias("digest"), content.alias("content"), "doc_id")
    known = [f"{cache}/{name}" for name in finished_folders(spark, cache)]
    if known:
        # One document stands for each missing text, so hot texts do not meet in one task.
        missing = texts.groupBy("digest").agg(F.min("doc_id").alias("first_id")).join(
            spark.read.schema(CACHE_SCHEMA).parquet(*known), "digest", "left_anti")
        missing = stored(missing.withColumnRenamed("digest", "missing"), "uncounted")
        texts = texts.join(missing, (F.col("digest") == F.col("missing"))
                           & F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")

    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = load_counter(*tokenizer.value)
        for batch in batches:
            yield pd.Series([n for at in range(0, len(batch), TEXTS_AT_ONCE)
                             for n in count(batch.iloc[at:at + TEXTS_AT_ONCE].tolist())], dtype="int64")

    counter = F.pandas_udf(counts, T.LongType())
    fresh = texts.groupBy("digest").agg(F.first("content").alias("content"))
    added = f"{cache}/{len(known):06d}-{uuid.uuid4().hex}"  # a failed write leaves a folder that is never read
    fresh.select("digest", counter("content").alias("n_tokens")).write.parquet(added)
    counted = spark.read.schema(CACHE_SCHEMA).parquet(*known, added)
    counted = counted.select(F.col("digest").alias("counted_"), "n_tokens")
    return (docs.withColumn("n_bytes", F.octet_length(content).cast("long"))
            .join(counted, F.col("digest_") == F.col("counted_")).drop("digest_", "counted_"))
