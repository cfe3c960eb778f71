"""Listing lifecycle jobs over ``run_listings``: repeats, conflicts, quality,
versions, presence episodes, turnover and time on market.

A *sighting* is a code's first card of a run in crawl order (one row per
run_ts and code); most jobs work on sightings, a few on all cards.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from villaledger.functions.text import strip_ws
from villaledger.operators.calendar import run_calendar
from villaledger.operators.history import ntz
from villaledger.operators.keys import first_per_key, sightings
from villaledger.plans.common import LATEST_RUN_SQL, SIGHTINGS_SQL, latest_run, parse_ts
from villaledger.schema import CRAWL_ORDER
from villaledger.sources import sheet as S
from villaledger.sources.tables import read_table

CARD_KEY = ["run_ts", *CRAWL_ORDER]


def _run_listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_listings")


def _distinct_cards(rl: DataFrame, cols: list[str]) -> DataFrame:
    """Exact duplicate cards once, keeping only ``cols``.  Copies share their
    run and crawl position, so distinct over those plus ``cols`` is exact."""
    return rl.select(*dict.fromkeys(CARD_KEY + cols)).distinct()


def repeated_links_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Codes shown more than once in a run, with where they first appear."""
    cards = _distinct_cards(_run_listings(spark, root), ["code"])
    first = F.min(F.struct(*CRAWL_ORDER))
    return (cards.groupBy("run_ts", "code")
                 .agg(F.count(F.lit(1)).alias("occurrences"),
                      F.size(F.collect_set("section_ord")).cast("bigint").alias("sections"),
                      first.alias("_first"))
                 .filter(F.col("occurrences") >= 2)
                 .select("run_ts", "code", "occurrences", "sections",
                         F.col("_first.section_ord").alias("first_section"),
                         F.col("_first.page_no").alias("first_page"),
                         F.col("_first.link_pos").alias("first_pos")))


def _distinct_with_null(c: str) -> Column:
    """Different values, null as one.  A set for each group: counting several columns
    by ``count_distinct`` would copy every card once for each of them."""
    return F.size(F.collect_set(c)).cast("bigint") + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))


def code_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Codes whose cards in one run disagree on title, url or property type."""
    cards = _distinct_cards(_run_listings(spark, root), ["code", "title", "url", "property_type"])
    agg = cards.groupBy("run_ts", "code").agg(
        F.count(F.lit(1)).alias("rows"),
        _distinct_with_null("title").alias("distinct_titles"),
        _distinct_with_null("url").alias("distinct_urls"),
        _distinct_with_null("property_type").alias("distinct_types"))
    return agg.filter((F.col("distinct_titles") > 1) | (F.col("distinct_urls") > 1) | (F.col("distinct_types") > 1))


# The parser's missing-value sentinel of each profiled field.
SENTINELS = {
    "location": "Unknown", "sale_type": "Unknown", "year_built": "Unknown", "furnished": "Unknown",
    "last_price_usd": 0, "last_price_idr": 0, "land_size_are": 0.0,
}


def sentinel_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per run, property type and field: rows, nulls and missing-value sentinels."""
    # Cards are told apart with a bit for each null or sentinel, so their texts are neither held nor shuffled.
    found = [found for f, sentinel in SENTINELS.items() for found in (F.col(f).isNull(), F.col(f) == F.lit(sentinel))]
    bits = reduce(lambda x, y: x.bitwiseOR(y), (F.when(is_so, 1 << i).otherwise(0) for i, is_so in enumerate(found)))
    cards = _distinct_cards(_run_listings(spark, root).withColumn("_found", bits), ["property_type", "_found"])
    count = lambda i: F.sum(F.getbit("_found", F.lit(i))).cast("bigint")
    per_group = cards.groupBy("run_ts", "property_type").agg(
        F.count(F.lit(1)).alias("rows"), *(count(i).alias(f"_{i}") for i in range(len(found))))
    entries = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"_{2 * i}").alias("nulls"), F.col(f"_{2 * i + 1}").alias("sentinels"))
                        for i, f in enumerate(SENTINELS)])
    return per_group.select("run_ts", "property_type", "rows", F.inline(entries)) \
                    .select("run_ts", "property_type", "field", "rows", "nulls", "sentinels")


def history_scd2_versions(spark: SparkSession, root: str) -> DataFrame:
    """One row per listing per stretch of sightings with unchanged prices, period and status."""
    tracked = ["last_price_usd", "last_price_idr", "payment_period_usd", "listed"]
    s = sightings(_run_listings(spark, root), columns=tracked).select("code", "run_ts", *tracked)
    w = Window.partitionBy("code").orderBy("run_ts")
    tracked = ["last_price_usd", "last_price_idr", "payment_period_usd", "listed"]
    changed = None
    for c in tracked:
        d = ~F.col(c).eqNullSafe(F.lag(c).over(w))
        changed = d if changed is None else changed | d
    first = F.row_number().over(w) == 1
    marked = s.withColumn("_start", F.when(first | changed, 1).otherwise(0))
    versioned = marked.withColumn("_version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    per = versioned.groupBy("code", "_version").agg(
        F.min("run_ts").alias("valid_from"), F.max("run_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("sightings"),
        F.min_by(F.struct(*tracked), F.col("run_ts")).alias("_v"))
    return per.select(
        "code", "valid_from",
        F.lead("valid_from").over(Window.partitionBy("code").orderBy("valid_from")).alias("valid_to"),
        "last_seen", "sightings", *[F.col(f"_v.{c}").alias(c) for c in tracked])


def listing_state_as_of(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Each listing's latest known state at instant ``as_of`` (default: the latest run)."""
    rl = _run_listings(spark, root)
    t = parse_ts(as_of) or latest_run(rl)
    upto = rl.filter(F.col("run_ts") <= ntz(t))
    last_run = latest_run(upto)
    cols = ["listed", "last_price_usd", "last_price_idr", "location", "property_type"]
    s = sightings(upto.select("run_ts", *CRAWL_ORDER, "code", *cols))
    latest = s.groupBy("code").agg(F.max(F.struct("run_ts", *cols)).alias("_l"))
    on_market = (F.col("_l.run_ts") == ntz(last_run)) & (F.col("_l.listed") == "Listed") if last_run else F.lit(False)
    return latest.select("code", F.col("_l.run_ts").alias("as_of_run"), *[F.col(f"_l.{c}").alias(c) for c in cols],
                         F.coalesce(on_market, F.lit(False)).alias("on_market"))


def price_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a listing's USD price between consecutive priced sightings."""
    return price_changes(sightings(_run_listings(spark, root), columns=["last_price_usd"]))


def price_changes(seen: DataFrame) -> DataFrame:
    priced = seen.filter(F.col("last_price_usd") > 0).select("code", "run_ts", "last_price_usd")
    w = Window.partitionBy("code").orderBy("run_ts")
    paired = priced.select("code", "run_ts", F.col("last_price_usd").alias("new_price_usd"),
                           F.lag("run_ts").over(w).alias("prev_run_ts"),
                           F.lag("last_price_usd").over(w).alias("old_price_usd"))
    return (paired.filter(F.col("prev_run_ts").isNotNull() & (F.col("new_price_usd") != F.col("old_price_usd")))
                  .select("code", "run_ts", "prev_run_ts", "old_price_usd", "new_price_usd",
                          ((F.col("new_price_usd") - F.col("old_price_usd")) / F.col("old_price_usd") * 100)
                          .alias("pct_change")))


def _episodes(rl: DataFrame) -> DataFrame:
    """Per code, maximal stretches of sightings in consecutive calendar runs,
    with the calendar index and price at both ends."""
    cal = run_calendar(rl)
    s = sightings(rl.select("run_ts", *CRAWL_ORDER, "code", "listed", "last_price_usd")).join(cal, "run_ts")
    w = Window.partitionBy("code").orderBy("run_idx")
    island = s.withColumn("_island", F.col("run_idx") - F.row_number().over(w))
    ep = island.groupBy("code", "_island").agg(
        F.min("run_ts").alias("start_run"), F.max("run_ts").alias("end_run"),
        F.min("run_idx").alias("start_idx"), F.max("run_idx").alias("end_idx"),
        F.count(F.lit(1)).alias("runs"),
        F.sum(F.when(F.col("listed") == "Unlisted", 1).otherwise(0)).cast("bigint").alias("unlisted_runs"),
        F.min_by("last_price_usd", "run_idx").alias("start_price"),
        F.max_by("last_price_usd", "run_idx").alias("end_price"))
    return ep.withColumn("episode_no", F.row_number().over(Window.partitionBy("code").orderBy("start_idx")).cast("int"))


def listing_presence_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's on-market episodes, separated by at least one run without it."""
    return _episodes(_run_listings(spark, root)).select(
        "code", "episode_no", "start_run", "end_run", "runs", "unlisted_runs")


def relisted_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listings that left and came back: the gap and the price on both sides of it."""
    ep = _episodes(_run_listings(spark, root))
    w = Window.partitionBy("code").orderBy("episode_no")
    pairs = ep.select("code", "start_run", "start_idx", "start_price",
                      F.lag("end_run").over(w).alias("gone_after"),
                      F.lag("end_idx").over(w).alias("_prev_end_idx"),
                      F.lag("end_price").over(w).alias("price_before"))
    return (pairs.filter(F.col("gone_after").isNotNull())
                 .select("code", F.col("start_run").alias("back_at"), "gone_after",
                         (F.col("start_idx") - F.col("_prev_end_idx") - 1).cast("bigint").alias("gap_runs"),
                         "price_before", F.col("start_price").alias("price_after")))


def days_on_market(spark: SparkSession, root: str) -> DataFrame:
    """Per code, first to last sighting (sheet dates included), runs seen, still listed."""
    rl = _run_listings(spark, root)
    last = latest_run(rl)
    s = sightings(rl.select("run_ts", *CRAWL_ORDER, "code", "listed"))
    listed_now = (F.col("run_ts") == ntz(last)) & (F.col("listed") == "Listed") if last else F.lit(False)
    per = s.groupBy("code").agg(F.min("run_ts").alias("_first"), F.max("run_ts").alias("_last"),
                                F.count(F.lit(1)).alias("runs_seen"),
                                F.max(F.coalesce(listed_now, F.lit(False))).alias("still_listed"))
    sheet = first_per_key(S.typed_sheet(read_table(spark, root, "sheet_history"))
                          .select("code", "seq", "first_scrape_ts", "last_scrape_ts"), ["code"], ["seq"])
    j = per.join(sheet, "code", "full_outer")
    first_seen = F.least("_first", "first_scrape_ts")
    last_seen = F.greatest("_last", "last_scrape_ts")
    return j.select("code", first_seen.alias("first_seen"), last_seen.alias("last_seen"),
                    F.floor(F.timestamp_diff("SECOND", first_seen, last_seen) / 86400).cast("int").alias("days"),
                    F.coalesce("runs_seen", F.lit(0)).cast("bigint").alias("runs_seen"),
                    F.coalesce("still_listed", F.lit(False)).alias("still_listed"))


def run_turnover_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per run: listings new, returning, continuing and gone against the previous run.

    One window pass over each code's sightings finds its previous and next
    run; each sighting then counts toward its own run and, when the code is
    missing from the next run, toward that run's ``gone``.  A single grouped
    count produces every column.
    """
    rl = _run_listings(spark, root)
    cal = run_calendar(rl)
    s = sightings(rl.select("run_ts", *CRAWL_ORDER, "code", "listed")).join(cal, "run_ts")
    sheet_codes = (read_table(spark, root, "sheet_history")
                   .select(strip_ws("code").alias("code"))
                   .filter(F.col("code").isNotNull() & (F.col("code") != "")).distinct()
                   .withColumn("_in_sheet", F.lit(True)))
    w = Window.partitionBy("code").orderBy("run_idx")
    marked = (s.join(sheet_codes, "code", "left")
               .select("code", "run_idx", "listed",
                       F.lag("run_idx").over(w).alias("_prev_idx"),
                       F.lead("run_idx").over(w).alias("_next_idx"),
                       F.coalesce("_in_sheet", F.lit(False)).alias("_in_sheet")))
    known = F.col("_prev_idx").isNotNull() | F.col("_in_sheet")
    continuing = F.coalesce(F.col("_prev_idx") == F.col("run_idx") - 1, F.lit(False))
    leaves = F.col("_next_idx").isNull() | (F.col("_next_idx") != F.col("run_idx") + 1)

    def flag(c) -> F.Column:
        return F.when(c, 1).otherwise(0)

    own = F.struct(F.col("run_idx").alias("idx"), F.lit(1).alias("listings"), flag(~known).alias("new_codes"),
                   flag(known & ~continuing).alias("returning"), flag(continuing).alias("continuing"),
                   F.lit(0).alias("gone"), flag(F.col("listed") == "Unlisted").alias("unlisted"))
    next_run = F.struct((F.col("run_idx") + 1).alias("idx"), *[F.lit(0).alias(c) for c in
                        ("listings", "new_codes", "returning", "continuing")],
                        F.lit(1).alias("gone"), F.lit(0).alias("unlisted"))
    parts = marked.select(F.explode(F.when(leaves, F.array(own, next_run)).otherwise(F.array(own))).alias("p"))
    counts = ["listings", "new_codes", "returning", "continuing", "gone", "unlisted"]
    per_run = parts.groupBy(F.col("p.idx").alias("run_idx")).agg(
        *[F.sum(f"p.{c}").cast("bigint").alias(c) for c in counts])
    return per_run.join(cal, "run_idx").filter(F.col("run_idx") > 0).select("run_ts", *counts)


# --- reference SQL (DuckDB) --------------------------------------------------------

_CARDS = "cards AS (SELECT DISTINCT * FROM run_listings)"

REPEATED_LINKS_PER_RUN_SQL = f"""WITH {_CARDS}
SELECT run_ts, code, count(*) AS occurrences, count(DISTINCT section_ord) AS sections,
       arg_min(section_ord, (section_ord, page_no, link_pos)) AS first_section,
       arg_min(page_no, (section_ord, page_no, link_pos)) AS first_page,
       arg_min(link_pos, (section_ord, page_no, link_pos)) AS first_pos
FROM cards GROUP BY run_ts, code HAVING count(*) >= 2"""

CODE_CONFLICTS_SQL = f"""WITH {_CARDS}, g AS (
  SELECT run_ts, code, count(*) AS rows,
         count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) AS distinct_titles,
         count(DISTINCT url) + max(CASE WHEN url IS NULL THEN 1 ELSE 0 END) AS distinct_urls,
         count(DISTINCT property_type) + max(CASE WHEN property_type IS NULL THEN 1 ELSE 0 END) AS distinct_types
  FROM cards GROUP BY run_ts, code)
SELECT * FROM g WHERE distinct_titles > 1 OR distinct_urls > 1 OR distinct_types > 1"""


def _sentinel_sql() -> str:
    parts = []
    for f, sentinel in SENTINELS.items():
        lit = f"'{sentinel}'" if isinstance(sentinel, str) else repr(sentinel)
        parts.append(f"SELECT run_ts, property_type, '{f}' AS field, count(*) AS rows, "
                     f"count(*) FILTER (WHERE {f} IS NULL) AS nulls, count(*) FILTER (WHERE {f} = {lit}) AS sentinels "
                     f"FROM cards GROUP BY run_ts, property_type")
    return f"WITH {_CARDS} " + " UNION ALL ".join(parts)


SENTINEL_VALUE_PROFILE_SQL = _sentinel_sql()

HISTORY_SCD2_VERSIONS_SQL = f"""WITH {SIGHTINGS_SQL},
marked AS (SELECT code, run_ts, last_price_usd, last_price_idr, payment_period_usd, listed,
  CASE WHEN lag(run_ts) OVER w IS NULL
         OR lag(last_price_usd) OVER w IS DISTINCT FROM last_price_usd
         OR lag(last_price_idr) OVER w IS DISTINCT FROM last_price_idr
         OR lag(payment_period_usd) OVER w IS DISTINCT FROM payment_period_usd
         OR lag(listed) OVER w IS DISTINCT FROM listed THEN 1 ELSE 0 END AS start_
  FROM sightings WINDOW w AS (PARTITION BY code ORDER BY run_ts)),
numbered AS (SELECT *, sum(start_) OVER (PARTITION BY code ORDER BY run_ts) AS version_ FROM marked),
versions AS (SELECT code, version_, min(run_ts) AS valid_from, max(run_ts) AS last_seen, count(*) AS sightings,
  arg_min_null(last_price_usd, run_ts) AS last_price_usd, arg_min_null(last_price_idr, run_ts) AS last_price_idr,
  arg_min_null(payment_period_usd, run_ts) AS payment_period_usd, arg_min_null(listed, run_ts) AS listed
  FROM numbered GROUP BY code, version_)
SELECT code, valid_from, lead(valid_from) OVER (PARTITION BY code ORDER BY valid_from) AS valid_to, last_seen,
       sightings, last_price_usd, last_price_idr, payment_period_usd, listed FROM versions"""

LISTING_STATE_AS_OF_SQL = f"""WITH {SIGHTINGS_SQL},
latest AS (SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY run_ts DESC) AS rn_
  FROM sightings WHERE run_ts <= {LATEST_RUN_SQL}) WHERE rn_ = 1)
SELECT code, run_ts AS as_of_run, listed, last_price_usd, last_price_idr, location, property_type,
       coalesce(run_ts = {LATEST_RUN_SQL} AND listed = 'Listed', false) AS on_market FROM latest"""

PRICE_CHANGE_EVENTS_SQL = f"""WITH {SIGHTINGS_SQL},
priced AS (SELECT code, run_ts, last_price_usd FROM sightings WHERE last_price_usd > 0),
paired AS (SELECT code, run_ts, last_price_usd AS new_price_usd,
  lag(run_ts) OVER (PARTITION BY code ORDER BY run_ts) AS prev_run_ts,
  lag(last_price_usd) OVER (PARTITION BY code ORDER BY run_ts) AS old_price_usd FROM priced)
SELECT code, run_ts, prev_run_ts, old_price_usd, new_price_usd,
       CAST(new_price_usd - old_price_usd AS DOUBLE) / old_price_usd * 100 AS pct_change
FROM paired WHERE prev_run_ts IS NOT NULL AND new_price_usd <> old_price_usd"""

_EPISODES = f"""{SIGHTINGS_SQL},
cal AS (SELECT run_ts, row_number() OVER (ORDER BY run_ts) - 1 AS run_idx FROM (SELECT DISTINCT run_ts FROM run_listings)),
s AS (SELECT x.*, c.run_idx FROM sightings x JOIN cal c USING (run_ts)),
isl AS (SELECT *, run_idx - row_number() OVER (PARTITION BY code ORDER BY run_idx) AS island_ FROM s),
ep AS (SELECT code, island_, min(run_ts) AS start_run, max(run_ts) AS end_run, min(run_idx) AS start_idx,
  max(run_idx) AS end_idx, count(*) AS runs, count(*) FILTER (WHERE listed = 'Unlisted') AS unlisted_runs,
  arg_min_null(last_price_usd, run_idx) AS start_price, arg_max_null(last_price_usd, run_idx) AS end_price
  FROM isl GROUP BY code, island_),
episodes AS (SELECT *, CAST(row_number() OVER (PARTITION BY code ORDER BY start_idx) AS INTEGER) AS episode_no FROM ep)"""

LISTING_PRESENCE_EPISODES_SQL = f"""WITH {_EPISODES}
SELECT code, episode_no, start_run, end_run, runs, unlisted_runs FROM episodes"""

RELISTED_LISTINGS_SQL = f"""WITH {_EPISODES},
pairs AS (SELECT code, start_run, start_idx, start_price,
  lag(end_run) OVER (PARTITION BY code ORDER BY episode_no) AS gone_after,
  lag(end_idx) OVER (PARTITION BY code ORDER BY episode_no) AS prev_end_idx,
  lag(end_price) OVER (PARTITION BY code ORDER BY episode_no) AS price_before FROM episodes)
SELECT code, start_run AS back_at, gone_after, start_idx - prev_end_idx - 1 AS gap_runs, price_before,
       start_price AS price_after FROM pairs WHERE gone_after IS NOT NULL"""

DAYS_ON_MARKET_SQL = f"""WITH {S.TYPED_SHEET_SQL}, {SIGHTINGS_SQL},
sheet AS (SELECT * FROM (SELECT code, first_scrape_ts, last_scrape_ts,
  row_number() OVER (PARTITION BY code ORDER BY seq) AS rn_ FROM typed_sheet) WHERE rn_ = 1),
per AS (SELECT code, min(run_ts) AS f, max(run_ts) AS l, count(*) AS runs_seen,
  bool_or(run_ts = {LATEST_RUN_SQL} AND listed = 'Listed') AS still_listed FROM sightings GROUP BY code),
j AS (SELECT coalesce(p.code, s.code) AS code,
  CASE WHEN p.f IS NULL THEN s.first_scrape_ts WHEN s.first_scrape_ts IS NULL THEN p.f
       ELSE least(p.f, s.first_scrape_ts) END AS first_seen,
  CASE WHEN p.l IS NULL THEN s.last_scrape_ts WHEN s.last_scrape_ts IS NULL THEN p.l
       ELSE greatest(p.l, s.last_scrape_ts) END AS last_seen,
  coalesce(p.runs_seen, 0) AS runs_seen, coalesce(p.still_listed, false) AS still_listed
  FROM per p FULL OUTER JOIN sheet s ON p.code = s.code)
SELECT code, first_seen, last_seen, CAST(floor(date_diff('second', first_seen, last_seen) / 86400) AS INTEGER) AS days,
       runs_seen, still_listed FROM j"""

RUN_TURNOVER_COUNTS_SQL = f"""WITH {SIGHTINGS_SQL},
cal AS (SELECT run_ts, row_number() OVER (ORDER BY run_ts) - 1 AS run_idx FROM (SELECT DISTINCT run_ts FROM run_listings)),
sheet_codes AS (SELECT DISTINCT trim(code) AS code FROM sheet_history WHERE code IS NOT NULL AND trim(code) <> ''),
s AS (SELECT x.code, x.listed, c.run_idx, sc.code IS NOT NULL AS in_sheet FROM sightings x JOIN cal c USING (run_ts)
  LEFT JOIN sheet_codes sc ON sc.code = x.code),
m AS (SELECT *, lag(run_idx) OVER (PARTITION BY code ORDER BY run_idx) AS prev_idx,
  lead(run_idx) OVER (PARTITION BY code ORDER BY run_idx) AS next_idx FROM s),
per AS (SELECT run_idx, count(*) AS listings,
  count(*) FILTER (WHERE prev_idx IS NULL AND NOT in_sheet) AS new_codes,
  count(*) FILTER (WHERE (prev_idx IS NOT NULL OR in_sheet) AND coalesce(prev_idx <> run_idx - 1, true)) AS returning,
  count(*) FILTER (WHERE prev_idx = run_idx - 1) AS continuing,
  count(*) FILTER (WHERE listed = 'Unlisted') AS unlisted FROM m GROUP BY run_idx),
gone AS (SELECT run_idx + 1 AS run_idx, count(*) AS gone FROM m WHERE next_idx IS NULL OR next_idx <> run_idx + 1
  GROUP BY run_idx + 1)
SELECT c.run_ts, p.listings, p.new_codes, p.returning, p.continuing, coalesce(g.gone, 0) AS gone, p.unlisted
FROM per p JOIN cal c USING (run_idx) LEFT JOIN gone g USING (run_idx) WHERE p.run_idx > 0"""
