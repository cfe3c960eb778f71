"""Versioned history storage and dated backups.

A history version is a complete Parquet folder ``<root>/run=<yyyyMMddHHmmss>``
named by the run that produced it.  Spark's file committer writes
``_SUCCESS`` last, and readers only take folders that have it, so a reader
sees the old or the new version, never a mix.  Publishing a run again writes a
new folder ``run=<yyyyMMddHHmmss>.<n>``, and readers take the highest complete
n; a rerun that fails leaves the version before it as it was.  A restored backup
takes the name of the run it goes back to, and later versions get the marker
``_SUPERSEDED``: they stay on disk but are no longer read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "run="
SUPERSEDED = "_SUPERSEDED"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def version_name(run_ts: dt.datetime) -> str:
    return f"{VERSION_PREFIX}{run_ts:%Y%m%d%H%M%S}"


def list_versions(spark: SparkSession, root: str) -> list[tuple[dt.datetime, str]]:
    """The newest complete version of each run under ``root`` as (run time, path), oldest first."""
    p, fs = _hadoop_path(spark, root)
    if not fs.exists(p):
        return []
    found: dict[dt.datetime, tuple[int, str]] = {}
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(VERSION_PREFIX)):
            continue
        path = status.getPath().toString()
        complete, superseded = (fs.exists(_hadoop_path(spark, f"{path}/{marker}")[0]) for marker in ("_SUCCESS", SUPERSEDED))
        if not complete or superseded:
            continue
        time, _, attempt = name[len(VERSION_PREFIX):].partition(".")
        try:
            stamp, number = dt.datetime.strptime(time, "%Y%m%d%H%M%S"), int(attempt or 0)
        except ValueError:
            continue
        found[stamp] = max(found.get(stamp, (-1, "")), (number, path))
    return sorted((stamp, path) for stamp, (_, path) in found.items())


def _next_folder(spark: SparkSession, root: str, run_ts: dt.datetime) -> str:
    """A folder for ``run_ts`` that no earlier attempt, complete or not, has used."""
    folder, n = f"{root.rstrip('/')}/{version_name(run_ts)}", 0
    while True:
        target = f"{folder}.{n}" if n else folder
        p, fs = _hadoop_path(spark, target)
        if not fs.exists(p):
            return target
        n += 1


def latest_version_before(spark: SparkSession, root: str, run_ts: dt.datetime) -> str | None:
    older = [path for stamp, path in list_versions(spark, root) if stamp < run_ts]
    return older[-1] if older else None


def publish_history(spark: SparkSession, history: DataFrame, root: str, run_ts: dt.datetime) -> DataFrame:
    """Write ``history`` as the complete version of ``run_ts`` and return it read back."""
    target = _next_folder(spark, root, run_ts)
    history.write.parquet(target)
    return spark.read.parquet(target)


def publish_versions(spark: SparkSession, histories: DataFrame, root: str, version_col: str,
                     versions: list[dt.datetime]) -> list[str]:
    """Publish several complete versions in one job: one per run time in
    ``versions``, the rows of each carrying it in ``version_col``.  The write
    commits all folders at once; each folder's success marker is added after
    the commit, so a reader never sees a version before all of it is there."""
    partition = VERSION_PREFIX.rstrip("=")
    stamped = histories.withColumn(partition, F.date_format(F.col(version_col), "yyyyMMddHHmmss")) \
                       .drop(version_col)
    stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(root)
    paths = []
    for run_ts in sorted(versions):
        folder = f"{root.rstrip('/')}/{version_name(run_ts)}"
        marker, fs = _hadoop_path(spark, f"{folder}/_SUCCESS")
        if not fs.exists(marker):
            fs.create(marker, True).close()
        paths.append(folder)
    return paths


def read_history_version(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def backup_history(spark: SparkSession, history: DataFrame, archive: str, backup_date: dt.date) -> DataFrame:
    """Write ``history`` into the archive partition ``backup_date``.

    Dynamic partition overwrite replaces only that date's partition, so a
    second backup on one day leaves a single copy and other days untouched.
    """
    (history.withColumn("backup_date", F.lit(backup_date.isoformat()).cast("date"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("backup_date")
            .parquet(archive))
    return (spark.read.parquet(archive)
                 .filter(F.col("backup_date") == F.lit(backup_date.isoformat()).cast("date")))


def read_history(spark: SparkSession, root: str, before: dt.datetime | None = None) -> DataFrame | None:
    """The newest complete history version under ``root`` (older than ``before``
    when given), or None when there is none yet (a first run)."""
    versions = list_versions(spark, root)
    if before is not None:
        versions = [v for v in versions if v[0] < before]
    return spark.read.parquet(versions[-1][1]) if versions else None


def has_backup(spark: SparkSession, archive: str, backup_date: dt.date | None) -> bool:
    p, fs = _hadoop_path(spark, f"{archive}/backup_date={backup_date}")
    return backup_date is not None and fs.exists(p)


def restore_backup(spark: SparkSession, archive: str, backup_date: dt.date | None, root: str,
                   run_ts: dt.datetime | None) -> DataFrame:
    """Publish the backup of ``backup_date`` as the live history and return it.

    It becomes the version of ``run_ts``, the last run merged into it, and
    supersedes all later versions; their runs can then be merged again.  The
    newest one is marked last, so a reader sees the old or the restored
    history.  Raises LookupError, changing nothing, if there is no such backup.
    """
    if run_ts is None or not has_backup(spark, archive, backup_date):
        raise LookupError(f"no backup of {backup_date}")
    later = [path for stamp, path in list_versions(spark, root) if stamp > run_ts]
    restored = publish_history(spark, spark.read.parquet(f"{archive}/backup_date={backup_date}"), root, run_ts)
    for path in later:
        marker, fs = _hadoop_path(spark, f"{path}/{SUPERSEDED}")
        fs.create(marker, True).close()
    return restored
