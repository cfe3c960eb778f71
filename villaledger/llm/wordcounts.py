"""Words of UTF-8 texts as bytes, and how often groups of documents use them."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIGITS = b"0123456789"
LETTERS = b"abcdefghijklmnopqrstuvwxyz"
MOST_HELD = 300_000  # words that a task counts before it passes them on
ROWS_AT_ONCE = 256


def byte_table(kept: bytes) -> bytes:
    """A table for ``bytes.translate``: lower-cases A-Z and blanks every other ASCII byte that isn't in ``kept``.

    Bytes of characters beyond ASCII stay, so ``bytes.split`` then gives the words.
    """
    return bytes(b if b > 127 or b in kept else 32 for b in bytes(range(256)).lower())


LOWER = bytes(range(256)).lower()  # for words between white space


def word_counts(docs: DataFrame, table: bytes, *by: str) -> DataFrame:
    """(*by, word, n, docs): how often each word stands in each group's ``text``, and in how many rows.

    An empty word closes each text, so its counts are the group's rows.  The groups' columns are strings.  A task adds up what it can hold,
    so common words and large groups reach the shuffle as a few rows a task.
    """
    names = [*by, "word", "n", "docs"]

    def flush(held: dict[tuple, tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for group, (n, rows) in held.items():
            words = list(n)
            same = [pa.array([value] * len(words), pa.string()) for value in group]
            yield pa.RecordBatch.from_arrays([*same, pa.array(words, pa.binary()), pa.array(n.values(), pa.int64()),
                                              pa.array([rows[w] for w in words], pa.int64())], names=names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                *groups, texts = (c.to_pylist() for c in batch.slice(at, ROWS_AT_ONCE).columns)
                for i, text in enumerate(texts):
                    words = (text or b"").translate(table).split()
                    words.append(b"")
                    n, rows = held[tuple(g[i] for g in groups)]
                    n.update(words)
                    rows.update(set(words))
                if sum(len(n) for n, _ in held.values()) > MOST_HELD:
                    yield from flush(held)
                    held.clear()
        yield from flush(held)

    schema = ", ".join([*(f"`{c}` string" for c in by), "word binary", "n long", "docs long"])
    return (docs.select(*by, F.col("text").cast("binary")).mapInArrow(count, schema)
            .groupBy(*by, "word").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
