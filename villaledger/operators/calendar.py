"""The run calendar: the distinct runs in time order, numbered from 0.

Runs are one per day, so the calendar holds a few hundred rows a year; it is
joined to sightings as a small side, which adaptive execution broadcasts
after measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def run_calendar(run_listings: DataFrame) -> DataFrame:
    runs = run_listings.select("run_ts").distinct()
    return runs.withColumn("run_idx", F.row_number().over(Window.orderBy("run_ts")) - 1)
