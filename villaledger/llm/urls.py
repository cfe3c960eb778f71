"""URL rules applied through a blocked Bloom filter and an exact join."""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from villaledger.llm.store import stored

BITS_PER_RULE = 16
MOST_BLOCKS = 1 << 20  # 8 bytes each; a longer list only lets more misses through to the join
PROBES = 4


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://`` (A-Z lower-cased) and the path up to ``?`` or ``#``.

    Both are empty for a null url or one without ``://``.
    """
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    rest = F.regexp_extract(rest, r"(?s)\A[^?#]*", 0)
    slash = F.instr(rest, "/")
    host = F.when(slash > 0, rest.substr(F.lit(1), slash - 1)).otherwise(rest)
    path = F.when(slash > 0, rest.substr(slash, F.length(rest))).otherwise("")
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def _mask(h: Column) -> Column:
    """A word with up to PROBES bits set, by a key's hash."""
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"),
                            F.shiftright(h, 6 * i + 8).bitwiseAND(F.lit(63)).cast("int")) for i in range(PROBES)]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that fits best and its ``verdict``.

    ``rules`` has host, path and verdict.  A rule fits its host and all
    subdomains where the url's path starts with the rule's; the longest rule
    wins, then the longer host, then the smaller verdict.  Urls that no rule
    fits get a null rule and the ``default`` verdict.  Rules with a null are
    ignored.  Every page gives one row, repeated pages too; clashing columns of
    ``pages`` are replaced.

    Each distinct url is cut to the shapes that listed rules have (so many host
    labels, so many path characters).  The cuts pass a blocked Bloom filter:
    one 64-bit word for each block, all of a key's bits in one word.  Possible
    hits are joined with the rules themselves, which removes false positives.
    """
    rules = rules.where("host is not null and path is not null and verdict is not null").select(
        F.concat("host", "path").alias("rule"), F.col("host").alias("rule_host"), _labels(F.col("host")).alias("labels"),
        F.length("path").alias("chars"), F.col("verdict").alias("found"))
    # One row for each shape: so many labels by so many characters, whatever the list's length.
    shapes = [(r.labels, r.chars) for r in rules.select("labels", "chars").distinct().collect()]
    host, path = host_and_path(F.col("url"))
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    if not shapes:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    blocks = min(MOST_BLOCKS, max(1, math.ceil(rules.count() * BITS_PER_RULE / 64)))
    block = lambda h: F.pmod(h, F.lit(blocks))
    key = F.xxhash64("rule")
    bloom = rules.groupBy(block(key).alias("block")).agg(F.bit_or(_mask(key)).alias("word"))

    shape = F.array(*[F.struct(F.lit(n).alias("labels"), F.lit(c).alias("chars")) for n, c in shapes])
    cuts = (pages.select("host", "path").distinct()
            .withColumn("labels", _labels(F.col("host"))).withColumn("s", F.explode(shape))
            .where((F.col("s.labels") <= F.col("labels")) & (F.col("s.chars") <= F.length("path")))
            .withColumn("cut_host", F.call_function("substring_index", "host", F.lit("."), -F.col("s.labels")))
            .withColumn("cut", F.concat("cut_host", F.col("path").substr(F.lit(1), F.col("s.chars")))))
    cut = F.xxhash64("cut")
    possible = (cuts.withColumn("block", block(cut)).join(F.broadcast(bloom), "block")
                .where(F.col("word").bitwiseAND(_mask(cut)) == _mask(cut)))
    fits = possible.join(rules, (F.col("cut") == F.col("rule")) & (F.col("cut_host") == F.col("rule_host")))
    best = fits.groupBy("host", "path").agg(F.min(F.struct(
        -F.length("rule"), -F.length("rule_host"), "found", "rule")).alias("best"))
    best = stored(best.select("host", "path", "best.rule", F.col("best.found").alias("verdict")), "url-verdicts")
    # Verdicts grow with the pages, so they are merged, never broadcast.
    return (pages.join(best.hint("merge"), ["host", "path"], "left")
            .withColumn("verdict", F.coalesce("verdict", F.lit(default))))
