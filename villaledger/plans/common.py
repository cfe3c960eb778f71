"""Small helpers shared by the jobs."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from villaledger.session import work_dir


def scalar(df: DataFrame, expr) -> object:
    """One aggregate value brought to the driver (a single row, never data)."""
    return df.agg(expr.alias("v")).first()["v"]


def earliest_run(run_listings: DataFrame) -> dt.datetime | None:
    return scalar(run_listings, F.min("run_ts"))


def latest_run(run_listings: DataFrame) -> dt.datetime | None:
    return scalar(run_listings, F.max("run_ts"))


def job_dir(spark: SparkSession, root: str, job: str) -> str:
    """Output folder of a job for one input folder, under the shared work folder."""
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/villaledger/{tag}/{job}"


def parse_ts(value: dt.datetime | str | None) -> dt.datetime | None:
    if value is None or isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


# Reference SQL (DuckDB) shared by the per-job reference queries: a code's
# first card of each run in crawl order.
SIGHTINGS_SQL = """sightings AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_ts, code ORDER BY section_ord, page_no, link_pos) AS rn_
    FROM run_listings) WHERE rn_ = 1)"""

LATEST_RUN_SQL = "(SELECT max(run_ts) FROM run_listings)"
