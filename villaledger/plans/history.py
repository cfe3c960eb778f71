"""History jobs: type the sheet, merge runs into it, replay, back it up.

Every job reads ``sheet_history`` (the exported history, all text) and/or
``run_listings`` (parsed cards of earlier runs) from a data folder.  A run
parameter defaults to the earliest run of ``run_listings``, the first run
after the sheet was exported.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from villaledger.operators import history as H
from villaledger.operators.keys import first_per_key
from villaledger.plans.common import LATEST_RUN_SQL, SIGHTINGS_SQL, earliest_run, job_dir, latest_run, parse_ts
from villaledger.schema import CRAWL_ORDER, HISTORY_COLUMNS
from villaledger.session import materialize
from villaledger.sinks import storage
from villaledger.sources import sheet as S
from villaledger.sources.tables import read_table


def _run_rows(run_listings: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Rows of one run, exact duplicate rows once."""
    return run_listings.filter(F.col("run_ts") == H.ntz(run_ts)).dropDuplicates()


def typed_history(spark: SparkSession, root: str) -> DataFrame:
    return S.typed_sheet(read_table(spark, root, "sheet_history"))


def load_sheet_history(spark: SparkSession, root: str) -> DataFrame:
    """Type the exported sheet into the history schema plus ``seq``.

    Rows without a code and cells that hold unparseable text are written to
    quarantine folders next to the job's output; the typed rows are returned.
    """
    sheet = read_table(spark, root, "sheet_history")
    out = job_dir(spark, root, "sheet_quarantine")
    S.blank_code_rows(sheet).write.mode("overwrite").parquet(f"{out}/blank_code_rows")
    S.unparsed_cells(sheet).write.mode("overwrite").parquet(f"{out}/unparsed_cells")
    return S.typed_sheet(sheet)


def sheet_cell_errors(spark: SparkSession, root: str) -> DataFrame:
    """Every sheet cell that typing turns into null, and every blank code."""
    return S.cell_problems(read_table(spark, root, "sheet_history"))


def init_history(spark: SparkSession, root: str) -> DataFrame:
    """A history started from the earliest run alone (no previous history)."""
    rl = read_table(spark, root, "run_listings")
    r = earliest_run(rl)
    return H.init_history(_run_rows(rl, r), r)


def carry_forward_originals(spark: SparkSession, root: str, run_ts: dt.datetime | str | None = None) -> DataFrame:
    """One run's rows stamped with the run time, first-seen time and original
    prices brought over from the typed sheet (filled from the run where missing)."""
    rl = read_table(spark, root, "run_listings")
    r = parse_ts(run_ts) or earliest_run(rl)
    rows = _run_rows(rl, r)
    return H.carry_forward(rows.drop("ingest_ts"), typed_history(spark, root), r) \
            .select("run_ts", *CRAWL_ORDER, *HISTORY_COLUMNS)


def upsert_first_per_code(spark: SparkSession, root: str, run_ts: dt.datetime | str | None = None) -> DataFrame:
    """The run's carried-forward rows ahead of the sheet's rows, first per code."""
    rl = read_table(spark, root, "run_listings")
    r = parse_ts(run_ts) or earliest_run(rl)
    prev = typed_history(spark, root)
    new = H.carry_forward(_run_rows(rl, r).drop("ingest_ts"), prev, r)
    return H.upsert_first(new, prev)


def mark_unlisted(spark: SparkSession, root: str, run_ts: dt.datetime | str | None = None) -> DataFrame:
    """The sheet's first row per code, Unlisted where the code is absent from the run."""
    rl = read_table(spark, root, "run_listings")
    r = parse_ts(run_ts) or earliest_run(rl)
    hist = first_per_key(typed_history(spark, root), ["code"], ["seq"]).select(*HISTORY_COLUMNS)
    return H.mark_unlisted(hist, rl.filter(F.col("run_ts") == H.ntz(r)))


def merge_run_into_history(spark: SparkSession, root: str, run_ts: dt.datetime | str | None = None) -> DataFrame:
    """Merge one run into the typed sheet; fails on an empty run."""
    rl = read_table(spark, root, "run_listings")
    r = parse_ts(run_ts) or earliest_run(rl)
    if r is None:
        raise H.EmptyRunError("run_listings holds no runs")
    return H.merge_history(_run_rows(rl, r), typed_history(spark, root), r)


def replayed_history(spark: SparkSession, root: str, before: dt.datetime | None = None) -> DataFrame:
    """The sheet with every run of run_listings merged in time order (runs
    before ``before`` only, when given).  Not published."""
    rl = read_table(spark, root, "run_listings")
    if before is not None:
        rl = rl.filter(F.col("run_ts") < H.ntz(before))
    return H.replay_runs(rl, typed_history(spark, root), latest_run(rl))


def replay_history_runs(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the history from the sheet and every run, and publish it as a new version.
    Without runs the typed sheet is returned and nothing published."""
    rl = read_table(spark, root, "run_listings")
    last = latest_run(rl)
    hist = H.replay_runs(rl, typed_history(spark, root), last)
    return hist if last is None else storage.publish_history(spark, hist, job_dir(spark, root, "history"), last)


def backup_history(spark: SparkSession, root: str, backup_date: dt.date | str | None = None) -> DataFrame:
    """Copy the current history into the archive partition of ``backup_date``
    (default: the date of the latest run), replacing that date's earlier copy."""
    rl = read_table(spark, root, "run_listings")
    last = latest_run(rl)
    day = dt.date.fromisoformat(str(backup_date)) if backup_date else (last.date() if last else dt.date.today())
    hist = H.replay_runs(rl, typed_history(spark, root), last)
    return storage.backup_history(spark, hist, job_dir(spark, root, "archive"), day)


def history_version_diff(spark: SparkSession, root: str, run_ts: dt.datetime | str | None = None) -> DataFrame:
    """Codes whose history row changes when run R (default: the latest) is
    merged into the history of the runs before it, with the kind of change."""
    rl = read_table(spark, root, "run_listings")
    r = parse_ts(run_ts) or latest_run(rl)
    before = rl.filter(F.col("run_ts") < H.ntz(r))
    # The earlier history is both the merge's input and the diff's left side: computed once.
    a = materialize(H.replay_runs(before, typed_history(spark, root), latest_run(before)))
    b = H.merge_history(_run_rows(rl, r), H.with_seq(a), r)
    return diff_histories(a, b)


def diff_histories(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row per code whose row differs between histories a and b (null equals null)."""
    ao = a.select(*[F.col(c).alias(f"a_{c}") for c in HISTORY_COLUMNS], F.lit(True).alias("_in_a"))
    bo = b.select(*[F.col(c).alias(f"b_{c}") for c in HISTORY_COLUMNS])
    j = bo.join(ao, F.col("b_code") == F.col("a_code"), "left")
    differs = None
    for c in HISTORY_COLUMNS:
        d = ~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
        differs = d if differs is None else (differs | d)
    in_a = F.coalesce(F.col("_in_a"), F.lit(False))
    change = (F.when(~in_a, F.lit("added"))
               .when(~F.col("a_last_price_usd").eqNullSafe(F.col("b_last_price_usd"))
                     | ~F.col("a_last_price_idr").eqNullSafe(F.col("b_last_price_idr")), F.lit("price"))
               .when((F.col("a_listed") == "Unlisted") & (F.col("b_listed") == "Listed"), F.lit("relisted"))
               .when((F.col("a_listed") == "Listed") & (F.col("b_listed") == "Unlisted"), F.lit("unlisted"))
               .otherwise(F.lit("updated")))
    return (j.filter(~in_a | differs)
             .select(F.col("b_code").alias("code"), change.alias("change"),
                     F.col("a_last_price_usd").alias("old_price_usd"),
                     F.col("b_last_price_usd").alias("new_price_usd"),
                     F.col("a_listed").alias("old_listed"), F.col("b_listed").alias("new_listed")))


# --- reference SQL (DuckDB) --------------------------------------------------------
# The same jobs as set-based SQL over the tables, for tests.  R is the earliest
# run of run_listings, the default run of the one-run jobs.

_EARLIEST_RUN = "(SELECT min(run_ts) FROM run_listings)"
_LISTING = ("title, code, listed, last_price_usd, payment_period_usd, last_price_idr, payment_period_idr, location, "
            "sale_type, lease_years, url, property_type, year_built, bedrooms, bathrooms, land_size_are, "
            "building_size_sqm, pool, furnished")
_HISTORY = ", ".join(HISTORY_COLUMNS)
_FIRST_SHEET_ROW = ("first_sheet AS (SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER "
                    "(PARTITION BY code ORDER BY seq) AS rn_ FROM typed_sheet) WHERE rn_ = 1)")
_RUN_ROWS = f"run_rows AS (SELECT DISTINCT * FROM run_listings WHERE run_ts = {_EARLIEST_RUN})"

INIT_HISTORY_SQL = f"""WITH {_RUN_ROWS}
SELECT title, code, run_ts AS first_scrape_ts, run_ts AS last_scrape_ts, listed,
       last_price_usd AS original_price_usd, last_price_usd, payment_period_usd,
       last_price_idr AS original_price_idr, last_price_idr, payment_period_idr, location, sale_type, lease_years,
       url, property_type, year_built, bedrooms, bathrooms, land_size_are, building_size_sqm, pool, furnished
FROM run_rows"""

CARRY_FORWARD_ORIGINALS_SQL = f"""WITH {S.TYPED_SHEET_SQL}, {_FIRST_SHEET_ROW}, {_RUN_ROWS}
SELECT n.run_ts, n.section_ord, n.page_no, n.link_pos, n.title, n.code,
       coalesce(p.first_scrape_ts, n.run_ts) AS first_scrape_ts, n.run_ts AS last_scrape_ts, n.listed,
       coalesce(p.original_price_usd, n.last_price_usd) AS original_price_usd, n.last_price_usd,
       n.payment_period_usd, coalesce(p.original_price_idr, n.last_price_idr) AS original_price_idr,
       n.last_price_idr, n.payment_period_idr, n.location, n.sale_type, n.lease_years, n.url, n.property_type,
       n.year_built, n.bedrooms, n.bathrooms, n.land_size_are, n.building_size_sqm, n.pool, n.furnished
FROM run_rows n LEFT JOIN first_sheet p ON n.code = p.code"""

UPSERT_FIRST_PER_CODE_SQL = f"""WITH carried AS ({CARRY_FORWARD_ORIGINALS_SQL}),
{S.TYPED_SHEET_SQL},
candidates AS (
  SELECT {_HISTORY}, 0 AS old_, section_ord, page_no, link_pos, NULL::BIGINT AS seq FROM carried
  UNION ALL
  SELECT {_HISTORY}, 1 AS old_, NULL, NULL, NULL, seq FROM typed_sheet)
SELECT {_HISTORY} FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY old_, section_ord, page_no,
  link_pos, seq) AS rn_ FROM candidates) WHERE rn_ = 1"""

MARK_UNLISTED_SQL = f"""WITH {S.TYPED_SHEET_SQL}, {_FIRST_SHEET_ROW},
run_codes AS (SELECT DISTINCT code FROM run_listings WHERE run_ts = {_EARLIEST_RUN} AND code IS NOT NULL)
SELECT {", ".join("CASE WHEN r.code IS NULL THEN 'Unlisted' ELSE h.listed END AS listed" if c == "listed"
                  else "h." + c for c in HISTORY_COLUMNS)}
FROM first_sheet h LEFT JOIN run_codes r ON h.code = r.code"""


def _merge_select(r: str, new: str, old: str) -> str:
    cols = []
    for c in HISTORY_COLUMNS:
        if c == "code":
            cols.append(f"coalesce({new}.code, {old}.code) AS code")
        elif c == "first_scrape_ts":
            cols.append(f"CASE WHEN {new}.code IS NOT NULL THEN coalesce({old}.first_scrape_ts, {r}) "
                        f"ELSE {old}.first_scrape_ts END AS first_scrape_ts")
        elif c == "last_scrape_ts":
            cols.append(f"CASE WHEN {new}.code IS NOT NULL THEN {r} ELSE {old}.last_scrape_ts END AS last_scrape_ts")
        elif c == "listed":
            cols.append(f"CASE WHEN {new}.code IS NOT NULL THEN {new}.listed ELSE 'Unlisted' END AS listed")
        elif c in ("original_price_usd", "original_price_idr"):
            last = c.replace("original", "last")
            cols.append(f"CASE WHEN {new}.code IS NOT NULL THEN coalesce({old}.{c}, {new}.{last}) "
                        f"ELSE {old}.{c} END AS {c}")
        else:
            cols.append(f"CASE WHEN {new}.code IS NOT NULL THEN {new}.{c} ELSE {old}.{c} END AS {c}")
    return ", ".join(cols)


MERGE_RUN_INTO_HISTORY_SQL = f"""WITH {S.TYPED_SHEET_SQL}, {_FIRST_SHEET_ROW},
new AS (SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY section_ord, page_no,
  link_pos) AS rn_ FROM run_listings WHERE run_ts = {_EARLIEST_RUN}) WHERE rn_ = 1)
SELECT {_merge_select(_EARLIEST_RUN, "n", "o")}
FROM new n FULL OUTER JOIN first_sheet o ON n.code = o.code"""


def _replay_sql() -> str:
    cols = []
    for c in HISTORY_COLUMNS:
        if c == "code":
            cols.append("coalesce(n.code, o.code) AS code")
        elif c == "first_scrape_ts":
            cols.append("CASE WHEN n.code IS NOT NULL THEN coalesce(o.first_scrape_ts, n.first_run) "
                        "ELSE o.first_scrape_ts END AS first_scrape_ts")
        elif c == "last_scrape_ts":
            cols.append("CASE WHEN n.code IS NOT NULL THEN n.last_run ELSE o.last_scrape_ts END AS last_scrape_ts")
        elif c == "listed":
            cols.append(f"CASE WHEN n.code IS NOT NULL AND n.last_run = {LATEST_RUN_SQL} THEN n.listed "
                        "ELSE 'Unlisted' END AS listed")
        elif c in ("original_price_usd", "original_price_idr"):
            first = c.replace("original_price", "first")
            cols.append(f"CASE WHEN n.code IS NOT NULL THEN coalesce(o.{c}, n.{first}) ELSE o.{c} END AS {c}")
        else:
            cols.append(f"CASE WHEN n.code IS NOT NULL THEN n.{c} ELSE o.{c} END AS {c}")
    return f"""WITH {S.TYPED_SHEET_SQL}, {_FIRST_SHEET_ROW}, {SIGHTINGS_SQL},
per_code AS (SELECT code, min(run_ts) AS first_run, max(run_ts) AS last_run,
  arg_min(last_price_usd, run_ts) FILTER (WHERE last_price_usd IS NOT NULL) AS first_usd,
  arg_min(last_price_idr, run_ts) FILTER (WHERE last_price_idr IS NOT NULL) AS first_idr
  FROM sightings GROUP BY code),
latest AS (SELECT s.* FROM sightings s JOIN per_code p ON s.code = p.code AND s.run_ts = p.last_run),
n AS (SELECT p.*, l.* EXCLUDE (code, run_ts) FROM per_code p JOIN latest l ON p.code = l.code)
SELECT {", ".join(cols)} FROM n FULL OUTER JOIN first_sheet o ON n.code = o.code"""


REPLAY_HISTORY_RUNS_SQL = _replay_sql()
BACKUP_HISTORY_SQL = (f"SELECT *, CAST({LATEST_RUN_SQL} AS DATE) AS backup_date "
                      f"FROM ({REPLAY_HISTORY_RUNS_SQL})")


def export_history_report(spark: SparkSession, root: str) -> DataFrame:
    """The replayed history as the sheet shows it: 23 columns under their display
    headers in sheet order (newest first seen first), dates as text and every
    null as ``Unlisted``.  Written as CSV with a header row; returned as read back."""
    from villaledger.sinks import report

    rl = read_table(spark, root, "run_listings")
    hist = H.replay_runs(rl, typed_history(spark, root), latest_run(rl))
    out = job_dir(spark, root, "report")
    report.export_report(hist, out)
    return spark.read.options(**report.CSV_READ_OPTIONS).schema(report.REPORT_SCHEMA).csv(out)


def _version_diff_sql() -> str:
    r = LATEST_RUN_SQL
    before = REPLAY_HISTORY_RUNS_SQL.replace("FROM run_listings", "FROM before_runs")
    differs = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in HISTORY_COLUMNS)
    return f"""WITH before_runs AS (SELECT * FROM run_listings WHERE run_ts < {r}),
a AS ({before}),
new AS (SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY section_ord, page_no,
  link_pos) AS rn_ FROM run_listings WHERE run_ts = {r}) WHERE rn_ = 1),
b AS (SELECT {_merge_select(r, "n", "o")} FROM new n FULL OUTER JOIN a o ON n.code = o.code)
SELECT b.code,
       CASE WHEN a.code IS NULL THEN 'added'
            WHEN a.last_price_usd IS DISTINCT FROM b.last_price_usd
              OR a.last_price_idr IS DISTINCT FROM b.last_price_idr THEN 'price'
            WHEN a.listed = 'Unlisted' AND b.listed = 'Listed' THEN 'relisted'
            WHEN a.listed = 'Listed' AND b.listed = 'Unlisted' THEN 'unlisted'
            ELSE 'updated' END AS change,
       a.last_price_usd AS old_price_usd, b.last_price_usd AS new_price_usd, a.listed AS old_listed,
       b.listed AS new_listed
FROM b LEFT JOIN a ON a.code = b.code
WHERE a.code IS NULL OR {differs}"""


# Reference SQL (DuckDB) of history_version_diff with R = the latest run.
HISTORY_VERSION_DIFF_SQL = _version_diff_sql()


def _export_report_sql() -> str:
    from villaledger.schema import REPORT_HEADERS

    cells = []
    for c, header in zip(HISTORY_COLUMNS, REPORT_HEADERS):
        text = f"strftime({c}, '%Y-%m-%d %H:%M:%S')" if c.endswith("_ts") else f"CAST({c} AS VARCHAR)"
        cells.append(f'coalesce({text}, \'Unlisted\') AS "{header}"')
    return f"SELECT {', '.join(cells)} FROM ({REPLAY_HISTORY_RUNS_SQL})"


# Reference SQL (DuckDB) of export_history_report: the replayed history as sheet text.
EXPORT_HISTORY_REPORT_SQL = _export_report_sql()
