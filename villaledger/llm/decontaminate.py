"""Benchmark passages in training documents."""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from villaledger.llm.store import stored

MOST_WINDOWS = 250_000  # in one broadcast, about 100 MB in a task
TEXTS_AT_ONCE = 128
FACTOR = 0x9E3779B97F4A7C15
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# The bytes of a text with A-Z as a-z, and everything but words as blanks.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b) in string.digits + string.ascii_lowercase else 32
             for b in range(256))


def folded_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


def _rolling(ids: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each ``width`` consecutive ids."""
    n = len(ids) - width + 1
    out = np.zeros(max(n, 0), np.uint64)
    for j in range(width if n > 0 else 0):
        out = out * np.uint64(FACTOR) + ids[j:j + n].astype(np.uint64)
    return out


def window_set(rows: list[tuple[list[bytes], str | None]]) -> tuple[dict, dict]:
    """Benchmark windows (words, item) as a hash set of word numbers.

    Returns the number of each benchmark word, from 1, and for each window
    width the windows' sorted hashes, their word numbers and their items.
    """
    vocabulary: dict[bytes, int] = {}
    groups: dict[int, dict[tuple, list]] = defaultdict(lambda: defaultdict(list))
    for words, item in rows:
        ids = tuple(vocabulary.setdefault(w, len(vocabulary) + 1) for w in words)
        groups[len(ids)][ids] += [item] if item is not None else []
    widths = {}
    for width, windows in groups.items():
        ids = np.array(list(windows), np.int64)
        hashes = np.concatenate([_rolling(row, width) for row in ids])
        order = np.argsort(hashes, kind="stable")
        items = list(windows.values())
        widths[width] = hashes[order], ids[order], [items[i] for i in order]
    return vocabulary, widths


def find_windows(windows: tuple[dict, dict], texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, list[str]]]:
    """For each text, its number of words, the positions of hit words and the items found."""
    vocabulary, widths = windows
    words, starts = [], [0]
    for text in texts:
        words += folded_words(text)
        words.append(b"")  # unknown, so no window crosses it
        starts.append(len(words))
    ids = np.fromiter(map(vocabulary.get, words, repeat(0)), np.int64, len(words))
    others = np.concatenate([[0], np.cumsum(ids == 0)])
    edges, found = np.zeros(len(words) + 1, np.int64), defaultdict(set)
    for width, (known, known_ids, items) in widths.items():
        at = np.flatnonzero(others[width:] == others[:-width])  # only benchmark words from here on
        hashes = _rolling(ids, width)[at]
        low, high = np.searchsorted(known, hashes), np.searchsorted(known, hashes, "right")
        for i in np.flatnonzero(high > low):
            for k in range(low[i], high[i]):
                if (known_ids[k] == ids[at[i]:at[i] + width]).all():
                    edges[at[i]] += 1
                    edges[at[i] + width] -= 1
                    found[int(np.searchsorted(starts, at[i], "right")) - 1].update(items[k])
    hit = np.cumsum(edges) > 0
    for i, (start, end) in enumerate(zip(starts, starts[1:])):
        yield end - start - 1, np.flatnonzero(hit[start:end]), sorted(found.get(i, ()))


def without_words(text: str, hits: np.ndarray) -> str:
    """``text`` without its hit words and what stands between neighbouring ones."""
    spans, kept, last, before = [m.span() for m in WORD.finditer(text)], [], 0, -2
    for i in hits.tolist():
        if i != before + 1:
            kept.append(text[last:spans[i][0]])
        last, before = spans[i][1], i
    return "".join(kept) + text[last:]


def benchmark_windows(items: DataFrame, width: int) -> DataFrame:
    """Distinct (words, item) of every ``width`` consecutive words; a shorter text is one window."""
    @F.pandas_udf("array<binary>")
    def windows(texts: pd.Series) -> pd.Series:
        split = [folded_words(t) for t in texts]
        return pd.Series([[b" ".join(w[i:i + width]) for i in range(max(1, len(w) - width + 1))] if w else []
                          for w in split])

    return items.select(F.explode(windows("text")).alias("words"), F.col("item_id").cast("string").alias("item")).distinct()


def mark_contamination(docs: DataFrame, items: DataFrame, width: int = 10, most_windows: int = MOST_WINDOWS,
                       cut: bool = False) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` (positions of words inside benchmark windows) and ``items``.

    ``items`` has item_id and text.  Words are runs of digits, a-z (A-Z count
    as such) and characters beyond ASCII; a window is ``width`` consecutive
    words of an item, or all words of a shorter one.  With ``cut``, ``text``
    loses the hit words.  Null texts have no words; an item without id marks
    words but isn't listed.  Every row gives one row; clashing columns are
    replaced.

    The windows are broadcast as a hash set of about ``most_windows`` at most.  A
    larger benchmark is split by hash and the documents are scanned once for
    each part, with the marks stored in between, so memory doesn't grow with it.
    """
    spark = docs.sparkSession
    windows = stored(benchmark_windows(items, width), "benchmark-windows")
    parts = max(1, math.ceil(windows.count() / most_windows))
    part = F.pmod(F.xxhash64("words", "item"), F.lit(parts))
    docs = docs.drop("n_words", "hits", "items").withColumns({
        "hits": F.array().cast("array<int>"), "items": F.array().cast("array<string>")})

    def scan(docs: DataFrame, number: int) -> DataFrame:
        rows = [(bytes(r.words).split(), r.item) for r in windows.where(part == number).toLocalIterator()]
        shared = spark.sparkContext.broadcast(window_set(rows))

        @F.pandas_udf("n_words long, hits array<int>, items array<string>")
        def marks(texts: pd.Series) -> pd.DataFrame:
            found = [x for at in range(0, len(texts), TEXTS_AT_ONCE)
                     for x in find_windows(shared.value, texts.iloc[at:at + TEXTS_AT_ONCE].tolist())]
            return pd.DataFrame(found, columns=["n_words", "hits", "items"])

        return docs.withColumn("marks_", marks("text")).withColumns({
            "n_words": F.col("marks_.n_words"), "hits": F.array_union("hits", "marks_.hits"),
            "items": F.array_union("items", "marks_.items")}).drop("marks_")

    for number in range(parts):
        docs = scan(docs, number)
        if number < parts - 1:
            docs = stored(docs, "marked")
    if cut:
        @F.pandas_udf("string")
        def shortened(texts: pd.Series, hits: pd.Series) -> pd.Series:
            return pd.Series([t if t is None or not len(h) else without_words(t, np.sort(h)) for t, h in zip(texts, hits)])

        docs = docs.withColumn("text", shortened("text", "hits"))
    return docs
