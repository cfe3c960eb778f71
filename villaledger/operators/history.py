"""The history merge: one row per listing code, kept across runs.

Rules of a merge of run R into a previous history:

* a code only in R gets its row, first and last seen R, original prices equal
  to its last prices;
* a code in both gets R's row (nulls included), last seen R, and keeps the
  history's first-seen time and original prices, each null one filled from R;
* a code only in the history keeps its row, with ``listed = 'Unlisted'``.

Within R a repeated code keeps its first card in crawl order; within the
history, its first row by ``seq``.  No code is ever deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from villaledger.operators.keys import first_per_key
from villaledger.schema import CRAWL_ORDER, HISTORY_COLUMNS, LISTING_COLUMNS

UNLISTED = "Unlisted"


class EmptyRunError(ValueError):
    """A run with no listings would unlist every known code, so it is refused."""


def ntz(value: dt.datetime | str | None) -> Column:
    """A timestamp-without-time-zone literal, independent of the session time zone; None gives a null."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def init_history(run_rows: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """History of a first run: every row kept (no de-duplication), both dates R,
    original prices equal to last prices."""
    r = ntz(run_ts)
    return run_rows.select(
        *[(r if c in ("first_scrape_ts", "last_scrape_ts")
           else F.col("last_price_usd") if c == "original_price_usd"
           else F.col("last_price_idr") if c == "original_price_idr"
           else F.col(c)).alias(c) for c in HISTORY_COLUMNS])


def carry_forward(run_rows: DataFrame, prev: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """Stamp a run's rows with last seen R and bring first-seen time and
    original prices over from the first history row of each code, filling
    gaps (or a missing match) from the run row.  One row per run row."""
    r = ntz(run_ts)
    carried = (first_per_key(prev.select("code", "seq", "first_scrape_ts", "original_price_usd",
                                         "original_price_idr"), ["code"], ["seq"])
               .select("code",
                       F.col("first_scrape_ts").alias("_prev_first"),
                       F.col("original_price_usd").alias("_prev_usd"),
                       F.col("original_price_idr").alias("_prev_idr")))
    joined = run_rows.join(carried, "code", "left")
    extra = [c for c in run_rows.columns if c not in LISTING_COLUMNS and c not in HISTORY_COLUMNS]
    return joined.select(
        *[F.col(c) for c in extra],
        *[(F.coalesce(F.col("_prev_first"), r) if c == "first_scrape_ts"
           else r if c == "last_scrape_ts"
           else F.coalesce(F.col("_prev_usd"), F.col("last_price_usd")) if c == "original_price_usd"
           else F.coalesce(F.col("_prev_idr"), F.col("last_price_idr")) if c == "original_price_idr"
           else F.col(c)).alias(c) for c in HISTORY_COLUMNS])


def upsert_first(new_rows: DataFrame, prev: DataFrame) -> DataFrame:
    """New rows ahead of old rows, first row per code: new rows in crawl
    order, then history rows by ``seq``.  Columns are taken as they are."""
    cand_new = new_rows.select(*HISTORY_COLUMNS, F.lit(0).alias("_old"),
                               *[F.col(c).alias(f"_{c}") for c in CRAWL_ORDER],
                               F.lit(None).cast("bigint").alias("_seq"))
    cand_old = prev.select(*HISTORY_COLUMNS, F.lit(1).alias("_old"),
                           *[F.lit(None).cast("int").alias(f"_{c}") for c in CRAWL_ORDER],
                           F.col("seq").alias("_seq"))
    order = ["_old", *[f"_{c}" for c in CRAWL_ORDER], "_seq"]
    return first_per_key(cand_new.unionByName(cand_old), ["code"], order).select(*HISTORY_COLUMNS)


def mark_unlisted(history: DataFrame, run_codes: DataFrame) -> DataFrame:
    """``listed = 'Unlisted'`` for every history code absent from the run's
    codes; every other column, and ``listed`` of present codes, unchanged."""
    present = run_codes.select("code").filter(F.col("code").isNotNull()).distinct() \
                       .withColumn("_present", F.lit(True))
    return (history.join(present, "code", "left")
                   .withColumn("listed", F.when(F.col("_present"), F.col("listed")).otherwise(F.lit(UNLISTED)))
                   .select(*history.columns))


def merge_history(run_rows: DataFrame, prev: DataFrame, run_ts: dt.datetime | str,
                  check_empty: bool = True, order: list[str] = CRAWL_ORDER) -> DataFrame:
    """The whole merge of one run into a previous history, in one outer join.

    ``run_rows`` carries the listing columns and the crawl-order columns;
    ``prev`` carries the history columns and ``seq``.  Each side first keeps
    its first row per code, so both join sides are unique on ``code`` and a
    hot code costs one row.  Raises EmptyRunError for a run without rows.
    """
    if check_empty and run_rows.isEmpty():
        raise EmptyRunError(f"run {run_ts} has no listings; refusing to unlist the whole history")
    r = ntz(run_ts)
    new = first_per_key(run_rows.select(*order, *LISTING_COLUMNS), ["code"], order)
    old = first_per_key(prev.select(*HISTORY_COLUMNS, "seq"), ["code"], ["seq"])
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in LISTING_COLUMNS], F.lit(True).alias("_in_new"))
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in HISTORY_COLUMNS])
    j = n.join(o, F.col("n_code") == F.col("o_code"), "full_outer")
    in_new = F.coalesce(F.col("_in_new"), F.lit(False))

    def pick(c: str) -> Column:
        if c == "code":
            return F.coalesce(F.col("n_code"), F.col("o_code"))
        if c == "first_scrape_ts":
            return F.when(in_new, F.coalesce(F.col("o_first_scrape_ts"), r)).otherwise(F.col("o_first_scrape_ts"))
        if c == "last_scrape_ts":
            return F.when(in_new, r).otherwise(F.col("o_last_scrape_ts"))
        if c == "listed":
            return F.when(in_new, F.col("n_listed")).otherwise(F.lit(UNLISTED))
        if c == "original_price_usd":
            return F.when(in_new, F.coalesce(F.col("o_original_price_usd"), F.col("n_last_price_usd"))) \
                    .otherwise(F.col("o_original_price_usd"))
        if c == "original_price_idr":
            return F.when(in_new, F.coalesce(F.col("o_original_price_idr"), F.col("n_last_price_idr"))) \
                    .otherwise(F.col("o_original_price_idr"))
        return F.when(in_new, F.col(f"n_{c}")).otherwise(F.col(f"o_{c}"))

    return j.select(*[pick(c).alias(c) for c in HISTORY_COLUMNS])


def with_seq(history: DataFrame) -> DataFrame:
    """A merged history has one row per code, so any fixed order works as ``seq``."""
    return history.withColumn("seq", F.lit(0).cast("bigint"))


def replay_runs(run_listings: DataFrame, prev: DataFrame, last_run: dt.datetime | str | Column | None,
                order: list[str] = CRAWL_ORDER, by: list[str] = ()) -> DataFrame:
    """Merge every run of ``run_listings`` into ``prev`` in time order, in closed form.

    Merging runs one at a time is a fold, but its result has a direct
    description, which is what this computes with aggregations per code
    and one outer join:

    * first seen: the history's value when not null, else the code's first run;
    * original prices: the history's when not null, else the first non-null
      price among the code's sightings in run order;
    * last seen: the code's latest run (else the history's);
    * listed: the latest sighting's when that is the last run, else Unlisted;
    * other columns: the latest sighting's, nulls included (else the history's).

    ``last_run`` is the latest run_ts of ``run_listings`` (None for no runs,
    which returns ``prev``'s first row per code unchanged); ``order`` is the
    crawl order that picks a code's first card within a run.  ``by`` names
    columns present on both inputs that split the replay into independent
    histories (for example one per published version); ``last_run`` may then
    be a column of ``run_listings``' rows.
    """
    by = list(by)
    old = first_per_key(prev.select(*by, *HISTORY_COLUMNS, "seq"), [*by, "code"], ["seq"])
    if last_run is None:
        return old.select(*by, *HISTORY_COLUMNS)
    extra = [last_run.alias("_last_of")] if isinstance(last_run, Column) else []
    # Whole rows are shuffled once, one for each code and task: the first card of the latest run.
    rows = run_listings.select(*by, "run_ts", *order, *LISTING_COLUMNS, *extra)
    newest = -F.timestamp_diff("MICROSECOND", ntz("1970-01-01 00:00:00"), F.col("run_ts"))
    latest = first_per_key(rows, [*by, "code"], [newest, *order])
    # First dates and prices come from every run, but need few columns.
    prices = first_per_key(run_listings.select(*by, "run_ts", "code", *order, "last_price_usd", "last_price_idr"),
                           [*by, "run_ts", "code"], list(order))
    firsts = prices.groupBy(*[F.col(b).alias(f"f_{b}") for b in by], F.col("code").alias("f_code")).agg(
        F.min("run_ts").alias("_first_run"),
        *[F.min_by(price, F.when(F.col(price).isNotNull(), F.col("run_ts"))).alias(name)
          for price, name in (("last_price_usd", "_first_usd"), ("last_price_idr", "_first_idr"))])
    same = F.col("code").eqNullSafe(F.col("f_code"))
    for b in by:
        same = same & F.col(b).eqNullSafe(F.col(f"f_{b}"))
    n = latest.join(firsts, same).select(
        *[F.col(b).alias(f"n_{b}") for b in by], "_first_run", "_first_usd", "_first_idr",
        F.col("run_ts").alias("_last_run"), *[F.col(c).alias(f"n_{c}") for c in LISTING_COLUMNS],
        *(["_last_of"] if extra else []), F.lit(True).alias("_in_new"))
    o = old.select(*[F.col(b).alias(f"o_{b}") for b in by], *[F.col(c).alias(f"o_{c}") for c in HISTORY_COLUMNS])
    cond = F.col("n_code") == F.col("o_code")
    for b in by:
        cond = cond & (F.col(f"n_{b}") == F.col(f"o_{b}"))
    j = n.join(o, cond, "full_outer")
    in_new = F.coalesce(F.col("_in_new"), F.lit(False))
    last = F.col("_last_of") if extra else ntz(last_run)
    on_last = in_new & (F.col("_last_run") == last)

    def pick(c: str) -> Column:
        if c == "code":
            return F.coalesce(F.col("n_code"), F.col("o_code"))
        if c == "first_scrape_ts":
            return F.when(in_new, F.coalesce(F.col("o_first_scrape_ts"), F.col("_first_run"))) \
                    .otherwise(F.col("o_first_scrape_ts"))
        if c == "last_scrape_ts":
            return F.when(in_new, F.col("_last_run")).otherwise(F.col("o_last_scrape_ts"))
        if c == "listed":
            return F.when(on_last, F.col("n_listed")).otherwise(F.lit(UNLISTED))
        if c == "original_price_usd":
            return F.when(in_new, F.coalesce(F.col("o_original_price_usd"), F.col("_first_usd"))) \
                    .otherwise(F.col("o_original_price_usd"))
        if c == "original_price_idr":
            return F.when(in_new, F.coalesce(F.col("o_original_price_idr"), F.col("_first_idr"))) \
                    .otherwise(F.col("o_original_price_idr"))
        return F.when(in_new, F.col(f"n_{c}")).otherwise(F.col(f"o_{c}"))

    return j.select(*[F.coalesce(F.col(f"n_{b}"), F.col(f"o_{b}")).alias(b) for b in by],
                    *[pick(c).alias(c) for c in HISTORY_COLUMNS])


def replay_each(run_listings: DataFrame, prev: DataFrame, runs: list[dt.datetime],
                order: list[str] = CRAWL_ORDER) -> DataFrame:
    """The complete history after each of ``runs``, merged into ``prev`` in time order.

    ``version`` tells whose run's history a row belongs to.  Every sighting is
    shuffled once, to the other ones of its code; the versions it stands in,
    from its own run up to the code's next one, are only told apart after that.
    """
    cards = first_per_key(run_listings.select("run_ts", *order, *LISTING_COLUMNS), ["run_ts", "code"], order)
    same_as = {"first_scrape_ts": "run_ts", "last_scrape_ts": "run_ts",
               "original_price_usd": "last_price_usd", "original_price_idr": "last_price_idr"}
    new = cards.select("run_ts", *[F.col(same_as.get(c, c)).alias(c) for c in HISTORY_COLUMNS])
    old = first_per_key(prev.select(*HISTORY_COLUMNS, "seq"), ["code"], ["seq"]) \
        .select(ntz(None).alias("run_ts"), *HISTORY_COLUMNS)
    # A row without a code is no earlier state of another one.
    states = old.unionByName(new).withColumn("_apart", F.col("code").isNull() & F.col("run_ts").isNull())
    tasks = 2 * run_listings.sparkSession.sparkContext.defaultParallelism
    by_run = Window.partitionBy("code", "_apart").orderBy("run_ts")  # the row of prev has no run and comes first
    so_far = by_run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = ("first_scrape_ts", "original_price_usd", "original_price_idr")
    spans = states.repartition(tasks, "code").select(
        "run_ts", F.lead("run_ts").over(by_run).alias("_next"),
        *[(F.first(c, ignorenulls=True).over(so_far) if c in kept else F.col(c)).alias(c) for c in HISTORY_COLUMNS])
    stands = F.filter(F.array(*[ntz(r) for r in runs]), lambda v: (F.col("run_ts").isNull() | (v >= F.col("run_ts")))
                      & (F.col("_next").isNull() | (v < F.col("_next"))))
    listed = F.when(F.col("run_ts") == F.col("version"), F.col("listed")).otherwise(F.lit(UNLISTED))
    return spans.withColumn("version", F.explode(stands)).withColumn("listed", listed).select("version", *HISTORY_COLUMNS)


def order_history(history: DataFrame) -> DataFrame:
    """Sheet order: newest first-seen first, ties by code."""
    return history.orderBy(F.col("first_scrape_ts").desc_nulls_last(), F.col("code"))
