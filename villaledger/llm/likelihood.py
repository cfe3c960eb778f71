"""How likely texts are, by word frequencies and by a language model trained on the corpus itself."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from villaledger.llm.logbilinear import LogBilinear, Scorer, contexts
from villaledger.llm.store import stored
from villaledger.llm.wordcounts import LOWER, ROWS_AT_ONCE, word_counts

END = b""  # closes each text; no word is empty
CLASSES = 2046  # words that the model tells apart, besides the end and all other words
LOOKUP = 250_000  # words whose counts tasks hold; the counts of the others are joined
ROUNDS = 3
STRETCH = 1 << 16  # tokens scored at once
WEIGHTS_A_ROW = 1024


def _with_arrays(batch: pa.RecordBatch, dropped: int, arrays: dict[str, pa.Array]) -> pa.RecordBatch:
    """``batch`` without its last ``dropped`` columns and with ``arrays``."""
    kept = batch.num_columns - dropped
    return pa.RecordBatch.from_arrays([*batch.columns[:kept], *arrays.values()], names=[*batch.schema.names[:kept], *arrays])


def _frequent(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """At most ``most`` of the words, the most frequent first.

    Words with nearly the same count are taken together or not at all, so no task has to sort them.
    """
    size, taken, least = F.floor(8 * F.log2("n")), 0, None
    for r in sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True):  # some hundred rows at most
        taken += r["count"]
        if taken > most:
            break
        least = r["size"]
    if least is None:
        return []
    found = counts.where(size >= least).select("word", "n").toArrow()
    return sorted(zip(found.column("word").to_pylist(), found.column("n").to_pylist()), key=lambda x: (-x[1], x[0]))


def _encode(docs: DataFrame, lookup: Broadcast, n_classes: int) -> DataFrame:
    """``docs`` with each text's tokens as classes, and sums over the words whose counts tasks hold.

    ``known_`` counts those seen in training, ``logs_`` adds log10(count + 0.5)
    and ``other_logs_`` the same for those in the class of other words.
    ``rest_`` has the words whose counts are still to be found.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = lookup.value
        index = dict(zip(words, range(len(words))))
        logs, seen = np.append(np.log10(counts + 0.5), 0), np.append(counts > 0, False)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                tokens, starts = [], [0]
                for text in batch.column(batch.num_columns - 1).to_pylist():
                    tokens += (text or b"").translate(LOWER).split()
                    tokens.append(END)
                    starts.append(len(tokens))
                found = np.fromiter(map(index.get, tokens, repeat(-1)), np.int64, len(tokens))
                other = (found < 0) | (found >= n_classes)
                missing = np.flatnonzero(found < 0)
                offsets = pa.array(starts, pa.int32())
                sums = (np.add.reduceat(values, starts[:-1]) for values in (
                    seen[found].astype(np.int64), other.astype(np.int64), logs[found], np.where(other, logs[found], 0)))
                yield _with_arrays(batch, 1, dict(zip(("known_", "others_", "logs_", "other_logs_"), map(pa.array, sums))) | {
                    "tokens_": pa.ListArray.from_arrays(offsets, pa.array(np.where(other, n_classes, found), pa.int16())),
                    "rest_": pa.ListArray.from_arrays(pa.array(np.searchsorted(missing, starts), pa.int32()),
                                                      pa.array([tokens[i] for i in missing], pa.binary()))})

    others = docs.drop("text")
    schema = T.StructType([*others.schema, *T.StructType.fromDDL(
        "known_ long, others_ long, logs_ double, other_logs_ double, tokens_ array<short>, rest_ array<binary>")])
    return docs.select(*others.columns, F.col("text").cast("binary")).mapInArrow(encode, schema)


def _train(tokens: DataFrame, counts: np.ndarray, rounds: int = ROUNDS) -> LogBilinear:
    """A model of ``tokens_``, learned where the texts are.

    In each round every task learns from its part of the texts, starting with
    the same weights; their means, by tokens read, start the next round.  Each
    text is read in one round.
    """
    model = LogBilinear(counts)
    for number in range(rounds):
        shared = tokens.sparkSession.sparkContext.broadcast((counts, model.weights()))

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, n = LogBilinear(shared.value[0]), 0
            own.set_weights(shared.value[1])
            own.start_learning(number)
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                    ids = batch.column(0).slice(at, ROWS_AT_ONCE).flatten().to_numpy().astype(np.int64)
                    own.learn(ids, *contexts(ids, 0))
                    n += len(ids)
            flat = own.weights()
            rows = [flat[at:at + WEIGHTS_A_ROW] for at in range(0, len(flat), WEIGHTS_A_ROW)] if n else []
            yield pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()), pa.array(rows, pa.list_(pa.float32())),
                                              pa.array([float(n)] * len(rows), pa.float64())], names=["row", "weights", "n"])

        part = tokens.where(F.pmod(F.xxhash64("tokens_"), F.lit(rounds)) == number).select("tokens_")
        learned = part.mapInArrow(learn, "row int, weights array<float>, n double").groupBy("row").agg(
            vector_to_array(Summarizer.mean(array_to_vector("weights"), F.col("n"))).alias("weights"))
        rows = sorted(learned.collect())  # the size of one model
        if rows:
            model.set_weights(np.concatenate([r.weights for r in rows]))
    return model


def _score(encoded: DataFrame, counts: np.ndarray, model: LogBilinear) -> DataFrame:
    """``encoded`` with ``tokens_`` replaced by their number and ``model_``, the log10 probability of their classes."""
    shared = encoded.sparkSession.sparkContext.broadcast((counts, model.weights()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = LogBilinear(shared.value[0])
        own.set_weights(shared.value[1])
        scorer = Scorer(own)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                column = batch.column(batch.num_columns - 1)
                ids, sizes = column.flatten().to_numpy().astype(np.int64), column.value_lengths().to_numpy()
                last, second = contexts(ids, 0)
                found = np.concatenate([scorer.log_probabilities(*(x[i:i + STRETCH] for x in (ids, last, second)))
                                        for i in range(0, len(ids), STRETCH)])
                sums = np.add.reduceat(found.astype(np.float64), np.cumsum(sizes) - sizes) / np.log(10)
                yield _with_arrays(batch, 1, {"n_tokens": pa.array(sizes, pa.int64()), "model_": pa.array(sums)})

    others = encoded.drop("tokens_", "rest_")
    schema = T.StructType([*others.schema, *T.StructType.fromDDL("n_tokens long, model_ double")])
    return encoded.select(*others.columns, "tokens_").mapInArrow(score, schema)


def text_likelihoods(docs: DataFrame, training: Column) -> DataFrame:
    """The other columns of ``docs`` with the log10 likelihood of each whole ``text``, learned from the ``training`` rows.

    Tokens are the words between white space, A-Z lower-cased, and an end after
    them.  Adds ``n_tokens``, ``n_known`` (those seen in training),
    ``train_tokens`` (all tokens of training), ``base_score`` and ``score``.

    ``base_score`` takes each token by its frequency in training, with 0.5 added
    to each count and to one unseen word.  ``score`` takes the next token's
    class by a log-bilinear model of the two before it, and words that are not
    among the ``CLASSES`` most frequent by their frequency among such words.  So
    both share out the same probability over the same words.

    All training texts are counted and learned from.  Null and empty texts are an
    end alone.  Every row gives one row, also repeated ones; clashing columns
    are replaced.  Without training rows every word is an unseen one.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")
    learn = F.coalesce(training, F.lit(False))
    counts = stored(word_counts(docs.where(learn).select("text"), LOWER).select("word", "n"), "token-counts")
    total, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = counts.where(F.col("word") == F.lit(END)).collect()
    common = _frequent(counts.where(F.col("word") != F.lit(END)), LOOKUP)
    words = [END, *(word for word, _ in common)]
    of_word = np.array([ends[0].n if ends else 0, *(n for _, n in common)], np.int64)

    classes = of_word[:CLASSES + 1]
    other_total, other_distinct = total - int(classes.sum()), n_distinct - int((classes > 0).sum())
    encoded = stored(_encode(docs.withColumns({"learn_": learn, "row_": F.monotonically_increasing_id()}),
                             spark.sparkContext.broadcast((words, of_word)), len(classes)), "tokens")
    class_counts = np.append(classes, other_total)
    model = _train(encoded.where("learn_"), class_counts)

    n = F.coalesce("n", F.lit(0))
    rest = encoded.select("row_", F.explode("rest_").alias("word")).join(counts, "word", "left").groupBy("row_").agg(
        F.sum(F.log10(n + 0.5)).alias("rest_logs_"), F.count("n").alias("rest_known_"))
    rest_logs = F.coalesce("rest_logs_", F.lit(0.0))
    base = F.col("logs_") + rest_logs - F.col("n_tokens") * float(np.log10(total + 0.5 * (n_distinct + 1)))
    within = F.col("other_logs_") + rest_logs - F.col("others_") * float(np.log10(other_total + 0.5 * (other_distinct + 1)))
    return _score(encoded, class_counts, model).join(rest, "row_", "left").select(
        *(c for c in docs.columns if c != "text"), "n_tokens",
        (F.col("known_") + F.coalesce("rest_known_", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"), (F.col("model_") + within).alias("score"))
