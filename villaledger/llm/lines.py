"""Removal of lines that many documents share, with levelled runs of line keys."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from villaledger.llm.store import finished_folders, new_folder, stored

BLANKS = " \t\n\x0b\x0c\r"
FAN_IN = 4
RUN_SCHEMA = "key binary, n_docs long, last_doc long"


def line_key(line: Column, min_chars: int) -> Column:
    """16 bytes for a line's trimmed, A-Z lower-cased text; null below ``min_chars`` characters."""
    text = F.btrim(line, F.lit(BLANKS))
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) >= min_chars, F.unhex(F.md5(folded)))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _is_in(key: Column, ordered: Column) -> Column:
    """Whether ``key`` is in the sorted array ``ordered``, found by halving steps; null may stand for no."""
    steps = F.transform(F.sequence(F.floor(F.log2(F.size(ordered))).cast("int"), F.lit(0)),
                        lambda i: F.pow(F.lit(2), i).cast("int"))

    def search(key: Column) -> Column:
        at = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
            F.get(ordered, at + step - 1) <= key, at + step).otherwise(at))
        return F.get(ordered, at - 1) == key

    return F.transform(F.array(key), search)[0]  # the key is computed once, not at each step


class LineRuns:
    """What earlier batches hold: sorted runs of (line key, documents, largest doc_id).

    The run of batch n lies in folder ``n-n-id``, where the id is a digest of the
    batch: adding the same rows again, as a retry does, changes nothing.  Whenever ``FAN_IN`` runs of one
    level are there, they are merged into one of the next, ``first-last``,
    which takes their place; so a key is rewritten once a level, and readers
    meet few runs.  Replaced folders stay until their owner removes them: a
    reader that began before the merge can still finish, and their names tell
    which batches were added.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _folders(self) -> dict[tuple[int, int], str]:
        """The finished folder of each batch range."""
        names = filter(re.compile(r"\d+-\d+(-\w+)?").fullmatch, finished_folders(self.spark, self.folder))
        return {tuple(map(int, n.split("-")[:2])): n for n in names}

    def live(self) -> list[tuple[int, int]]:
        """Batch ranges of the runs that no wider run replaces, oldest first."""
        spans = list(self._folders())
        return sorted(s for s in spans if not any(o != s and o[0] <= s[0] and s[1] <= o[1] for o in spans))

    def read(self, spans: list[tuple[int, int]]) -> DataFrame:
        if not spans:
            return self.spark.createDataFrame([], RUN_SCHEMA)
        folders = self._folders()
        return self.spark.read.schema(RUN_SCHEMA).parquet(*[f"{self.folder}/{folders[span]}" for span in spans])

    def merged(self, spans: list[tuple[int, int]] | None = None) -> DataFrame:
        """One row for each key over the given runs, or over all live ones."""
        spans = self.live() if spans is None else spans
        rows = self.read(spans)
        return rows if len(spans) < 2 else rows.groupBy("key").agg(
            F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def _write(self, run: DataFrame, name: str) -> None:
        run.sortWithinPartitions("key").write.mode("overwrite").parquet(f"{self.folder}/{name}")

    def add(self, keys: DataFrame) -> None:
        """Add a batch's distinct (doc_id, key) rows as a run; no document may be in two different batches."""
        digest = keys.agg(F.count("*"), F.bit_xor(F.xxhash64("doc_id", "key")), F.bit_xor(F.xxhash64("key", "doc_id"))).first()
        id_ = "".join(f"{(x or 0) & (1 << 64) - 1:016x}" for x in digest)
        if digest[0] and any(name.endswith(f"-{id_}") for name in self._folders().values()):
            return
        batch = max((b for _, b in self.live()), default=-1) + 1
        self._write(keys.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc")),
                    f"{batch}-{batch}-{id_}")
        while True:
            live = self.live()
            width = live[-1][1] - live[-1][0] + 1
            level = [s for s in live if s[1] - s[0] + 1 == width]
            if len(level) < FAN_IN:
                return
            self._write(self.merged(level), f"{level[0][0]}-{level[-1][1]}")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4,
                        runs_folder: str | None = None) -> DataFrame:
    """``docs`` without the long lines that at least ``min_docs`` documents share.

    Such a line stays in the largest doc_id that has it, each time it stands
    there.  Lines are compared without blanks at their ends and with A-Z as
    a-z; lines of under ``min_chars`` characters always stay.  ``text`` gets
    the lines that stay, and ``n_lines`` and ``n_dropped`` are added (replacing
    columns so named).  A null text is one empty line.  Rows with one doc_id
    are one document, and so are all rows without any, which comes before the
    others.  Every row gives one row.

    The documents' keys enter the runs in ``batches`` parts, dealt by doc_id,
    each sorted and added by itself.  Then the documents' keys are merged with
    the runs, and those that many documents hold are dropped from all but the
    last.  With ``runs_folder`` the runs outlive the call, and lines of
    documents seen in earlier calls count too; the same documents may come again.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped")
    keyed = docs.select("doc_id", F.explode(F.array_distinct(F.transform(
        _lines(F.col("text")), lambda x: line_key(x, min_chars)))).alias("key")).where("key is not null")
    keys = stored(keyed.distinct().withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches))), "line-keys")

    runs = LineRuns(spark, runs_folder or new_folder(spark, "line-runs"))
    for batch in range(batches):
        runs.add(keys.where(F.col("batch") == batch).drop("batch"))
    shared = stored(runs.merged().where(F.col("n_docs") >= min_docs), "shared-lines")

    gone = keys.join(shared, "key").where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
    gone = stored(gone.groupBy("doc_id").agg(F.sort_array(F.collect_list("key")).alias("gone_"))
                  .withColumnRenamed("doc_id", "gone_from_"), "dropped-lines")
    lines = _lines(F.col("text"))
    stay = F.when(F.col("gone_").isNull(), lines).otherwise(F.filter(
        lines, lambda x: ~F.coalesce(_is_in(line_key(x, min_chars), F.col("gone_")), F.lit(False))))
    # Merged whatever the sizes: a list of documents grows with the corpus, so it is never broadcast.
    return (docs.join(gone.hint("merge"), F.col("doc_id").eqNullSafe(F.col("gone_from_")), "left")
            .withColumns({"n_lines": F.size(lines).cast("long"), "stay_": stay})
            .withColumns({"text": F.array_join("stay_", "\n"),
                          "n_dropped": F.col("n_lines") - F.size("stay_")})
            .drop("gone_", "gone_from_", "stay_"))
