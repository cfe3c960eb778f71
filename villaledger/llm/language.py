"""Language of texts, from a recurrent network over the bytes of their words."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from villaledger.llm.bytegru import ByteTagger

UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")
PIECE = 48  # bytes that the network reads at once; longer words are read in pieces
MEMORY = 200_000  # words whose results a task keeps
TEXTS_AT_ONCE = 256


@dataclass
class LanguageModel:
    labels: list[str]
    tagger: ByteTagger


def _by_length(pieces: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(indices, bytes as an array) for each length of ``pieces``."""
    groups = defaultdict(list)
    for i, piece in enumerate(pieces):
        groups[len(piece)].append(i)
    for length, index in groups.items():
        yield np.array(index), np.frombuffer(b"".join(pieces[i] for i in index), np.uint8).reshape(-1, length)


def training_words(labelled: DataFrame, most_docs: int = 1000, most_words: int = 15_000) -> DataFrame:
    """(lang, word) of a sample of ``labelled`` (text, lang).

    For each lang about ``most_docs`` different texts are drawn by hash, or all
    if it has fewer, and about ``most_words`` words out of them.  So a rare lang
    is in the sample of a table of any size, and copies of a text count once.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")

    def drawn(df: DataFrame, most: int, size: Column, *by: str) -> DataFrame:
        shares = [F.lit(x) for lang, n in df.groupBy("lang").agg(size).collect() for x in (lang, most / max(1, n))]
        part = F.pmod(F.xxhash64(*by), F.lit(1 << 30)) / (1 << 30)
        return df.where(part < F.create_map(*shares)[F.col("lang")]) if shares else df

    texts = drawn(labelled, most_docs, F.approx_count_distinct(F.xxhash64("text")), "text").distinct()
    letters = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    words = texts.select("lang", F.xxhash64("text").alias("of"), F.posexplode(letters).alias("at", "word"))
    return drawn(words, most_words, F.count("*"), "of", "at").select("lang", "word")


def train(labelled: DataFrame, passes: int = 4) -> LanguageModel | None:
    """A model from ``labelled`` (text, lang), or None if no row has a word and a lang.

    It learns from ``training_words``, so the driver holds a bounded sample for
    each lang; each word carries its text's lang, and langs with fewer words weigh more.
    """
    words = training_words(labelled).toPandas()
    if words.empty:
        return None
    words = words.sort_values(["lang", "word"])  # the same sample gives the same model
    labels, label = np.unique(words["lang"].to_numpy(str), return_inverse=True)
    importance = (len(label) / len(labels) / np.bincount(label))[label]
    tagger = ByteTagger(len(labels))
    pieces = [w.encode()[:PIECE] for w in words["word"]]
    tagger.fit([(data, label[i], importance[i]) for i, data in _by_length(pieces)], passes)
    return LanguageModel(labels.tolist(), tagger)


class _Reader:
    """Pools position probabilities over texts; each word is read once while it is remembered."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.sums = np.empty((0, len(self.model.labels) + 1))

    def read(self, words: list[str]) -> np.ndarray:
        """For each word, the label scores summed over its bytes, and the bytes."""
        pieces, owner = [], []
        for i, word in enumerate(words):
            data = "".join(filter(str.isalpha, word)).encode()  # number signs such as fractions aren't letters
            for at in range(0, len(data), PIECE):
                pieces.append(data[at:at + PIECE])
                owner.append(i)
        sums, owner = np.zeros((len(words), len(self.model.labels) + 1)), np.array(owner)
        for index, data in _by_length(pieces):
            for part in range(0, len(data), 8192):
                some = data[part:part + 8192]
                scores = self.model.tagger.predict(some).sum(1)
                np.add.at(sums, owner[index[part:part + 8192]], np.hstack([scores, np.full((len(some), 1), some.shape[1])]))
        return sums

    def pool(self, texts: list[str | None]) -> np.ndarray:
        """Label probabilities of each text; all zero without letters."""
        if len(self.number) > MEMORY:
            self.forget()
        known, ids, ends = len(self.number), [], []
        for text in texts:
            if text:
                ids += [self.number.setdefault(w, len(self.number)) for w in WORD.findall(text.lower())]
            ends.append(len(ids))
        if len(self.number) > known:
            self.sums = np.vstack([self.sums, self.read(list(self.number)[known:])])
        out, start = np.zeros((len(texts), len(self.model.labels))), 0
        for i, end in enumerate(ends):
            total = self.sums[ids[start:end]].sum(0)
            if total[-1]:
                out[i] = total[:-1] / total[-1]
            start = end
        return out


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and its ``score`` (0 to 1) for each whole ``text``.

    The network labels every byte of every word.  A text's score for a language
    is the mean of its bytes' probabilities, so in a mixed text the language of
    most of it wins.
    A text that is null or has no letters, or any text without a model, gets
    ``und`` and 0.  Every row gives one row; clashing columns are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    # Plain data, some 100 kB: workers get this package's code with the function.
    shared = docs.sparkSession.sparkContext.broadcast((model.labels, model.tagger.weights))

    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labels, weights = shared.value
        reader = _Reader(LanguageModel(labels, ByteTagger.of(weights)))
        names = np.array([*labels, UNKNOWN], dtype=object)
        for batch in batches:
            scores = np.vstack([np.zeros((0, len(names) - 1)), *(
                reader.pool(batch.iloc[at:at + TEXTS_AT_ONCE].tolist()) for at in range(0, len(batch), TEXTS_AT_ONCE))])
            best = scores.max(1)
            yield pd.DataFrame({"lang_pred": names[np.where(best > 0, scores.argmax(1), len(names) - 1)], "score": best})

    guessed = F.pandas_udf(guess, "lang_pred string, score double")
    return docs.withColumn("guess_", guessed("text")).select(
        *docs.columns, "guess_.lang_pred", "guess_.score")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of all, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))
