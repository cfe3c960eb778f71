"""Positions of rows in the order of a whole table, without one task that holds them all."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from villaledger.llm.store import stored

TASK_BITS = 33  # monotonically_increasing_id counts a task's rows in the bits below


def sorted_ids(df: DataFrame, id_name: str, *order: Column | str) -> DataFrame:
    """``df`` stored with an id for each row that ascends in the given order."""
    return stored(df.orderBy(*order).withColumn(id_name, F.monotonically_increasing_id()), "sorted")


def positions(df: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """``df`` with each row's position in the given order, from 1, as a long.

    The table is sorted by ranges and each task numbers its own rows; only the
    number of rows of each task comes to the driver.
    """
    rows, task = sorted_ids(df, "at_", *order), F.shiftright("at_", TASK_BITS)
    counts = sorted((r.task, r["count"]) for r in rows.groupBy(task.alias("task")).count().collect())
    before = accumulate((n for _, n in counts), initial=0)
    starts = df.sparkSession.createDataFrame([(t, b) for (t, _), b in zip(counts, before)], "task_ long, before_ long")
    within = F.col("at_").bitwiseAND(F.lit((1 << TASK_BITS) - 1))
    return (rows.join(F.broadcast(starts), task == F.col("task_"))
            .withColumn(name, F.col("before_") + within + 1).drop("at_", "task_", "before_"))
