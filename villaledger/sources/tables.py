"""Read the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from villaledger import schema

DECLARED: dict[str, T.StructType] = {
    "sections": schema.SECTIONS,
    "captures": schema.CAPTURES,
    "run_listings": schema.RUN_LISTINGS,
    "sheet_history": schema.SHEET_HISTORY,
    "pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; known tables use their declared schema."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(root, name))


def read_captures(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Captured pages in Parquet or JSON lines, always with the declared schema
    (no inference, so a malformed file cannot change column types)."""
    reader = spark.read.schema(schema.CAPTURES)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    raise ValueError(f"unsupported capture format: {fmt}")
