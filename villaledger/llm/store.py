"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from villaledger.session import work_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that no earlier run has used, under the shared work folder."""
    return f"{work_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, as Parquet that every executor can read.

    The tables that follow start from these files, so a lost executor costs
    only its running tasks.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` whose writing was completed."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(root):
        return []
    names = [x.getPath().getName() for x in files.listStatus(root) if x.isDirectory()]
    return sorted(n for n in names if files.exists(hadoop.Path(f"{path}/{n}/_SUCCESS")))
