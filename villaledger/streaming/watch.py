"""Streaming jobs that keep state until a time has passed: missing listings, currency pairs and crawl sessions.

Each takes a folder that receives Parquet files in order of arrival and an output
folder that also holds the checkpoint and the state.  The results are files
that a batch adds whole or not at all, so a restart neither loses nor repeats
a row.  Rows that wait for later input wait until it shows that their time is
over.  Pass ``input_complete`` once no more files will arrive, to decide those.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from villaledger import schema
from villaledger.functions import fields as X
from villaledger.operators.captures import CURRENCIES, DETAIL_KEY
from villaledger.operators.intervals import microseconds
from villaledger.operators.pages import detail_fragments_udf
from villaledger.schema import CRAWL_ORDER
from villaledger.streaming.common import exists, file_stream

SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
LATEST = dt.datetime(2250, 1, 1)


@contextmanager
def _settings(spark: SparkSession) -> Iterator[None]:
    # Each batch opens and saves every partition's state, however little it holds: one for each core is enough.
    settings = SETTINGS | {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _timed(spark: SparkSession, source: str, out: str, table, time: str, max_files: int) -> DataFrame:
    """The files in ``source`` and those in ``out``/end as one stream with ``event_time`` from ``time``.

    At the end of the input, ``_run`` writes rows there whose time is after all others, so everything before is decided.
    """
    end = f"{out}/end"
    if not exists(spark, end):
        spark.createDataFrame([], table).write.parquet(end)
    rows = file_stream(spark, source, table, max_files).unionByName(file_stream(spark, end, table, max_files))
    return rows.withColumn("event_time", F.timestamp_micros(microseconds(time)))


def _run(spark: SparkSession, result: DataFrame, out: str, name: str, table, last_rows: list[dict], input_complete: bool) -> DataFrame:
    """Writes everything that is decided to ``out``/``name`` and reads all of it."""
    def catch_up() -> None:
        with _settings(spark):
            result.writeStream.format("parquet").option("path", f"{out}/{name}").option(
                "checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start().awaitTermination()

    catch_up()
    if input_complete:
        rows = [tuple(row.get(c) for c in table.names) for row in last_rows]
        spark.createDataFrame(rows, table).coalesce(1).write.mode("append").parquet(f"{out}/end")
        catch_up()
    return spark.read.schema(result.schema).parquet(f"{out}/{name}")


# --- listings not seen for some days ------------------------------------------------------

def stream_missing_listing_alerts(spark: SparkSession, source: str, out: str, days: int = 14, max_late_days: int = 10,
                                  max_files: int = 7, input_complete: bool = False) -> DataFrame:
    """An alert for each time a listing hasn't been seen for ``days`` days after a run that had it.

    Rows that arrive more than ``max_late_days`` after their run are dropped, so
    once that time has passed too, the alert is final.  It holds the listing's
    first card of the run that last had it.
    """
    last_rows = [{"code": "", "run_ts": LATEST, "ingest_ts": LATEST}]
    rows = _timed(spark, source, out, schema.RUN_LISTINGS, "run_ts", max_files)
    on_time = F.coalesce(F.col("ingest_ts") <= F.col("run_ts") + F.expr(f"INTERVAL {max_late_days} DAYS"), F.lit(True))
    # A listing's sightings without a longer break are one session; its last one is followed by the alert.
    gap = f"{days * 86_400} seconds 1 microsecond"
    position = [F.coalesce(c, F.lit(2**31 - 1)).alias(c) for c in CRAWL_ORDER]  # cards without a position come last
    card = F.struct((-microseconds("run_ts")).alias("newest"), "run_ts", *position, "title", "location", "last_price_usd")
    ended = rows.where(on_time).withWatermark("event_time", f"{max_late_days} days").groupBy(
        "code", F.session_window("event_time", gap)).agg(F.min(card).alias("last"))
    result = ended.select("code", F.col("last.run_ts").alias("last_run"),
                          (F.col("last.run_ts") + F.expr(f"INTERVAL {days} DAYS")).alias("alert_at"),
                          "last.title", "last.location", "last.last_price_usd")
    found = _run(spark, result, out, "alerts", schema.RUN_LISTINGS, last_rows, input_complete)
    # A crawler that stopped has missed every listing: only runs up to the latest one count.
    latest = spark.read.schema(schema.RUN_LISTINGS).option("recursiveFileLookup", "true").parquet(source).where(on_time).agg(
        F.max("run_ts")).first()[0]
    return found.where(F.col("alert_at") <= F.lit(latest))


# --- renderings of one page load ------------------------------------------------------------

def stream_pair_currencies(spark: SparkSession, source: str, out: str, wait: dt.timedelta = dt.timedelta(hours=2),
                           max_files: int = 7, input_complete: bool = False) -> DataFrame:
    """The USD and IDR renderings of each page load side by side, and those whose partner doesn't come within ``wait``.

    Repeated deliveries count once.  Pages are parsed as they arrive, so the state
    that waits for a partner holds price texts and no page bodies.
    """
    last_rows = [{"run_ts": LATEST, "kind": "detail", "url": c, "currency": c, "attempt": 0, "captured_at": LATEST, "html": ""}
                 for c in CURRENCIES]

    def side(currency: str) -> DataFrame:
        name = currency.lower()
        loads = _timed(spark, source, out, schema.CAPTURES, "captured_at", max_files).withWatermark("event_time", "0 seconds").where(
            (F.col("kind") == "detail") & (F.col("currency") == currency))
        text = X.item(detail_fragments_udf("html")["prices"], 0)
        return loads.select(*DETAIL_KEY, "captured_at", "event_time", text.alias("price_text")).dropDuplicates(
            [*DETAIL_KEY, "event_time"]).select(
            *(F.col(c).alias(f"{name}_{c}") for c in ("run_ts", "url", "attempt", "captured_at", "event_time", "price_text")))

    usd, idr = map(side, CURRENCIES)
    near = F.expr(f"INTERVAL {int(wait.total_seconds())} SECONDS")
    same = [F.col(f"usd_{c}") == F.col(f"idr_{c}") for c in ("run_ts", "url", "attempt")]
    pairs = usd.join(idr, [*same, F.col("idr_event_time") >= F.col("usd_event_time") - near,
                           F.col("idr_event_time") <= F.col("usd_event_time") + near], "full_outer")
    found = F.when(F.col("idr_url").isNull(), "usd").when(F.col("usd_url").isNull(), "idr").otherwise("both")
    result = pairs.select(*(F.coalesce(f"usd_{c}", f"idr_{c}").alias(c) for c in ("run_ts", "url", "attempt")), found.alias("found"),
                          "usd_captured_at", "usd_price_text", "idr_captured_at", "idr_price_text")
    return _run(spark, result, out, "pairs", schema.CAPTURES, last_rows, input_complete)


# --- when the crawler worked -----------------------------------------------------------------

def stream_crawl_sessions(spark: SparkSession, source: str, out: str, pause: dt.timedelta = dt.timedelta(minutes=30),
                          max_files: int = 7, input_complete: bool = False) -> DataFrame:
    """Each run's crawl sessions: stretches of page loads without a longer break than ``pause``.

    Gives the first and last load, the number of loads, of different urls (told
    apart by 64-bit hashes) and of retries.  Repeated deliveries count once.
    """
    last_rows = [{"run_ts": LATEST, "kind": "index", "url": "", "attempt": 0, "captured_at": LATEST}]
    loads = _timed(spark, source, out, schema.CAPTURES, "captured_at", max_files).select(
        "run_ts", "kind", "url", "currency", "attempt", "captured_at", "event_time").withWatermark("event_time", "0 seconds").dropDuplicates(
        ["run_ts", "kind", "url", "currency", "attempt", "event_time"])
    gap = f"{int(pause.total_seconds())} seconds 1 microsecond"  # a break of exactly the pause ends no session
    result = loads.groupBy("run_ts", F.session_window("event_time", gap).alias("session")).agg(
        F.min("captured_at").alias("session_start"), F.max("captured_at").alias("session_end"), F.count(F.lit(1)).alias("captures"),
        F.size(F.collect_set(F.xxhash64("url"))).cast("long").alias("urls"), F.count_if(F.col("attempt") > 1).alias("retries")) \
        .drop("session")
    return _run(spark, result, out, "sessions", schema.CAPTURES, last_rows, input_complete)
