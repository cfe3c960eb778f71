"""Keep-first and de-duplication operators.

Both the history upsert and the per-run sighting keep the first row per key.  It is written as a grouped ``min`` over a
struct whose leading fields are the ordering columns.  That aggregate is
combined map-side before the shuffle, so a hot key (the promoted listing sits
on every index page) never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from villaledger.schema import CRAWL_ORDER


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple.

    Nulls in an ordering column sort first.  Ties on ``order`` resolve on the
    remaining columns, so the result is deterministic.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(
        *[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
        F.struct(*[F.col(c) for c in rest]).alias("_row"),
    )
    return (df.groupBy(*keys)
              .agg(F.min(packed).alias("_first"))
              .select(*[F.col(k) for k in keys], *[F.col(f"_first._row.{c}").alias(c) for c in rest])
              .select(*df.columns))


def sightings(run_listings: DataFrame, order: Sequence[str] = tuple(CRAWL_ORDER),
              columns: Sequence[str] | None = None) -> DataFrame:
    """One row per (run_ts, code): the code's first card of the run in crawl order.

    ``columns`` names the listing columns the caller needs; they are selected
    before keep-first so the Parquet scan reads only them (a struct built for
    the aggregate would otherwise keep every column alive).  Exact duplicate
    rows need no separate pass: copies share their crawl position.
    """
    if columns is not None:
        keep = list(dict.fromkeys(["run_ts", "code", *order, *columns]))
        run_listings = run_listings.select(*keep)
    return first_per_key(run_listings, ["run_ts", "code"], list(order))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` tuple."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                      F.struct(*[F.col(c) for c in rest]).alias("_row"))
    return (df.groupBy(*keys)
              .agg(F.max(packed).alias("_last"))
              .select(*[F.col(k) for k in keys], *[F.col(f"_last._row.{c}").alias(c) for c in rest])
              .select(*df.columns))
