"""Checks and repairs of the published history: late arrivals, the chain of
versions, backups, and why listings left the market."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from villaledger.operators import assemble as A
from villaledger.operators import history as H
from villaledger.operators.keys import first_per_key
from villaledger.plans import crawl, refresh
from villaledger.plans.common import job_dir, latest_run
from villaledger.plans.history import typed_history
from villaledger.schema import HISTORY_COLUMNS
from villaledger.session import materialize
from villaledger.sinks import storage
from villaledger.sources.tables import read_table

LATE_HOURS = 24


def backfill_late_listings(spark: SparkSession, root: str) -> DataFrame:
    """Codes whose history row changes when listings that came ``LATE_HOURS`` or more
    after their run are merged too, with the values before and after.  Publishes
    the corrected history as a new version."""
    rl = read_table(spark, root, "run_listings")
    late = F.coalesce(F.col("ingest_ts") >= F.col("run_ts") + F.expr(f"INTERVAL {LATE_HOURS} HOURS"), F.lit(False))
    on_time, last, sheet = rl.filter(~late), latest_run(rl), typed_history(spark, root)
    before = H.replay_runs(on_time, sheet, latest_run(on_time))
    after = H.replay_runs(rl, sheet, last)
    if last is not None:
        after = storage.publish_history(spark, after, job_dir(spark, root, "history"), last)
    old = before.select(F.col("code").alias("old_code"), F.struct(*HISTORY_COLUMNS).alias("old"))
    both = after.select("code", F.struct(*HISTORY_COLUMNS).alias("new")).join(old, F.col("code") == F.col("old_code"), "left")
    shown = ["first_scrape_ts", "last_scrape_ts", "original_price_usd", "last_price_usd", "listed"]
    return both.filter(F.col("old_code").isNull() | ~F.col("old").eqNullSafe(F.col("new"))).select(
        "code", *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in shown for side in ("old", "new")])


def history_versions_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Every version that a chain of refreshes publishes, with its numbers of rows and
    of listed and unlisted codes.  The chain starts with the history of
    run_listings in a new store and refreshes each captured run in time order;
    runs that a refresh refuses publish nothing."""
    store = job_dir(spark, root, f"version-audit-{uuid.uuid4().hex}")
    rl, captures = read_table(spark, root, "run_listings"), read_table(spark, root, "captures")
    last = latest_run(rl)
    if last is not None:
        storage.publish_history(spark, H.replay_runs(rl, typed_history(spark, root), last), f"{store}/history", last)
    for row in captures.select("run_ts").distinct().orderBy("run_ts").collect():  # one row a day
        try:
            refresh.refresh_history_from_captures(spark, root, row.run_ts, store)
        except (refresh.UnreadableRunError, H.EmptyRunError):
            continue
    counts = spark.createDataFrame([], "run_ts timestamp_ntz, rows bigint, listed_codes bigint, unlisted_codes bigint")
    for run_ts, path in storage.list_versions(spark, f"{store}/history"):
        counts = counts.unionByName(storage.read_history_version(spark, path).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("listed") == "Listed").alias("listed_codes"),
            F.count_if(F.col("listed") == "Unlisted").alias("unlisted_codes")).withColumn("run_ts", H.ntz(run_ts)))
    return counts


def restore_history_backup(spark: SparkSession, root: str, day: dt.date | str | None = None) -> DataFrame:
    """Publish the backup of ``day`` (default: the second-latest day with a run) as the live history.

    The history as it stood on that day is archived first if it never was; an
    existing backup is never written to.  The next refresh starts from the
    restored history and merges the runs after it.  Fails, changing nothing, if
    there is no backup of that day.
    """
    rl = read_table(spark, root, "run_listings")
    days = [r.day for r in rl.select(F.to_date("run_ts").alias("day")).distinct().orderBy("day").collect() if r.day]
    chosen = dt.date.fromisoformat(str(day)) if day else (days[-2] if len(days) > 1 else None)
    archive, upto = job_dir(spark, root, "archive"), rl.filter(F.to_date("run_ts") <= F.lit(chosen))
    last = latest_run(upto)
    if chosen in days and not storage.has_backup(spark, archive, chosen):
        storage.backup_history(spark, H.replay_runs(upto, typed_history(spark, root), last), archive, chosen)
    return storage.restore_backup(spark, archive, chosen, job_dir(spark, root, "history"), last)


def explain_unlisted_codes(spark: SparkSession, root: str) -> DataFrame:
    """Why each listing that a captured run turned Unlisted did so: its page redirected,
    its url now has another code, its page was rejected, or it is absent."""
    captures, sections = read_table(spark, root, "captures"), read_table(spark, root, "sections")
    built, problems = crawl.build_all(captures, sections)
    built = built.join(problems.select("run_ts").distinct(), "run_ts", "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
    listings = A.listings_of(built)
    runs = [r.run_ts for r in listings.select("run_ts").distinct().orderBy("run_ts").collect()]  # one row a day
    history = refresh.baseline_history(spark, root, listings.limit(0))
    found = spark.createDataFrame([], "run_ts timestamp_ntz, code string, url string, last_seen timestamp_ntz, "
                                      "reason string, reject_reason string")
    for run_ts in runs:
        history = materialize(history)
        now = listings.filter(F.col("run_ts") == H.ntz(run_ts))
        after = materialize(H.merge_history(now, H.with_seq(history), run_ts, order=refresh.ORDER))
        gone = history.filter(F.col("listed") == "Listed").select("code", "url", F.col("last_scrape_ts").alias("last_seen")) \
            .join(after.filter(F.col("listed") == "Unlisted").select("code"), "code", "left_semi")
        rejected = first_per_key(
            built.filter((F.col("run_ts") == H.ntz(run_ts)) & F.col("listing").isNull())
            .select("url", *refresh.ORDER, "reject_reason"), ["url"], refresh.ORDER).select("url", F.col("reject_reason").alias("why"))
        same_code = now.select("code", F.lit(True).alias("has_code")).distinct()
        same_url = now.select("url", F.lit(True).alias("has_url")).distinct()
        reason = (F.when(F.col("has_code"), "redirected").when(F.col("has_url"), "recoded")
                  .when(F.col("why").isNotNull(), "rejected").otherwise("absent"))
        found = found.unionByName(gone.join(same_code, "code", "left").join(same_url, "url", "left").join(rejected, "url", "left")
                                  .withColumn("reason", reason).select(
            H.ntz(run_ts).alias("run_ts"), "code", "url", "last_seen", "reason",
            F.when(F.col("reason") == "rejected", F.col("why")).alias("reject_reason")))
        history = after
    return found
