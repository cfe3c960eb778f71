"""Crawl jobs over captured pages: link discovery, fragments, listings, rejects
and capture-quality reports.

Inputs are ``sections`` (the three section index URLs, in crawl order) and
``captures`` (every page load of the newest runs).  Index pages give the
page count of each section and the listing links in crawl order; detail
pages, loaded once per currency, give the listing fields.
"""

from __future__ import annotations


from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from villaledger.functions import fields as X
from villaledger.operators import assemble as A
from villaledger.operators import captures as C
from villaledger.operators.keys import first_per_key
from villaledger.operators.pages import container_links_udf, page_count, spread, with_fragments, with_index_page
from villaledger.plans.common import job_dir
from villaledger.session import materialize
from villaledger.sources.tables import read_table

LATE_AFTER_SECONDS = 7200


# --- shared building blocks ------------------------------------------------------

def index_pages(captures: DataFrame) -> DataFrame:
    """Parsed index captures, one per (run_ts, url): the lowest attempt.

    Materialised once: pagination and card links feed several branches."""
    idx = captures.filter(F.col("kind") == "index").select("run_ts", "url", "attempt", "captured_at", "html")
    return materialize(first_per_key(with_index_page(idx), ["run_ts", "url"], ["attempt", "captured_at"]))


def run_sections(captures: DataFrame, sections: DataFrame) -> DataFrame:
    """Every section in every run: the product is the list that is wanted."""
    return captures.select("run_ts").distinct().crossJoin(sections.select("section_ord", "section_url"))


def last_pages(captures: DataFrame, sections: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Per run and section: has_capture (of the bare section URL) and last_page."""
    pages = index_pages(captures) if pages is None else pages
    bare = pages.select("run_ts", F.col("url").alias("section_url"), F.lit(True).alias("has_capture"),
                        page_count(F.col("page_items")).alias("last_page"))
    return run_sections(captures, sections).join(bare, ["run_ts", "section_url"], "left") \
        .select("run_ts", "section_ord", "section_url", F.coalesce("has_capture", F.lit(False)).alias("has_capture"),
                "last_page")


def page_plan(lp: DataFrame, pages: DataFrame) -> DataFrame:
    """Index pages 1 .. last_page-1 of every run and section, and whether each was captured."""
    numbers = F.when(F.col("last_page") >= 2, F.sequence(F.lit(1), F.col("last_page") - 1))
    plan = lp.select("run_ts", "section_ord", "section_url", F.explode(numbers).alias("page_no")) \
             .withColumn("page_url", F.concat(F.col("section_url"), F.lit("?page="), F.col("page_no").cast("string")))
    seen = pages.select("run_ts", F.col("url").alias("page_url"), F.lit(True).alias("has_capture"))
    return plan.join(seen, ["run_ts", "page_url"], "left") \
               .withColumn("has_capture", F.coalesce("has_capture", F.lit(False)))


def discover_links(captures: DataFrame, sections: DataFrame,
                   pages: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(links, problems).  A run-section whose pagination is unreadable, or with
    an index page missing, yields no links and one problem row per cause."""
    pages = index_pages(captures) if pages is None else pages
    lp = last_pages(captures, sections, pages)
    plan = page_plan(lp, pages)
    unreadable = lp.filter(F.col("last_page").isNull()).select(
        "run_ts", "section_ord", F.lit(None).cast("int").alias("page_no"),
        F.when(F.col("has_capture"), F.lit("unreadable_pagination")).otherwise(F.lit("missing_section_capture"))
        .alias("problem"))
    missing = plan.filter(~F.col("has_capture")).select("run_ts", "section_ord", "page_no",
                                                        F.lit("missing_index_page").alias("problem"))
    problems = unreadable.unionByName(missing)
    bad = problems.select("run_ts", "section_ord").distinct()
    good_plan = plan.join(bad, ["run_ts", "section_ord"], "left_anti")
    linked = good_plan.join(pages.select("run_ts", F.col("url").alias("page_url"), "links"), ["run_ts", "page_url"])
    links = linked.select("run_ts", "section_ord", "section_url", "page_no",
                          F.posexplode("links").alias("link_pos", "url")) \
                  .withColumn("link_pos", F.col("link_pos").cast("int"))
    return links, problems


def parsed_details(captures: DataFrame, currency: str | None = None) -> DataFrame:
    """Fragments of every detail capture, one row per (run_ts, url, currency, attempt);
    with ``currency``, pages of other renderings are not parsed.

    Pages are parsed where they are read and the HTML dropped before the
    repeat-collapsing shuffle, so page bodies never cross the network.
    """
    wanted = F.col("kind") == "detail"
    if currency is not None:
        wanted = wanted & (F.col("currency") == currency)
    detail = captures.filter(wanted) \
                     .select(*C.DETAIL_KEY, "final_url", "captured_at", "html")
    parsed = with_fragments(detail)
    return first_per_key(parsed, C.DETAIL_KEY, ["captured_at", "final_url"]).drop("captured_at")


def detail_fragments(captures: DataFrame) -> DataFrame:
    """The parsed details, stored for plans that read them more than once."""
    return materialize(parsed_details(captures))


def build_all(captures: DataFrame, sections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(built rows: one per link row and branch with listing or reject, link problems)."""
    links, problems = discover_links(captures, sections)
    links, problems = materialize(links), materialize(problems)
    pairs = C.pair_renderings(detail_fragments(captures))
    return A.build(links, pairs), problems


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "captures"), read_table(spark, root, "sections")


def _links_in_branch(links: DataFrame, branch: str) -> DataFrame:
    return A.route(links).filter(F.col("branch") == branch).select("run_ts", "url").distinct()


def write_by_run(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the whole table at ``path``, partitioned by run, and read it back
    with the same columns and types.  Runs that gave no rows this time leave none behind."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("run_ts").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


# --- jobs ---------------------------------------------------------------------------

def ingest_captures(spark: SparkSession, root: str) -> DataFrame:
    """Validate raw captures, quarantine invalid rows with a reason, collapse repeated
    deliveries and write the result partitioned by run."""
    raw = read_table(spark, root, "captures")
    valid, invalid = C.split_valid(raw)
    out = job_dir(spark, root, "ingest")
    invalid.write.mode("overwrite").parquet(f"{out}/quarantine")
    return write_by_run(C.dedupe_captures(valid).select(*raw.columns), f"{out}/captures")


def section_last_pages(spark: SparkSession, root: str) -> DataFrame:
    """Page count of each section per run, from its bare index capture's pagination bar."""
    captures, sections = _inputs(spark, root)
    return last_pages(captures, sections).filter(F.col("has_capture")) \
        .select("run_ts", "section_ord", "last_page")


def index_page_plan(spark: SparkSession, root: str) -> DataFrame:
    """Index page URLs the crawl reads (the last page never is) and whether each was captured."""
    captures, sections = _inputs(spark, root)
    pages = index_pages(captures)
    return page_plan(last_pages(captures, sections, pages), pages) \
        .select("run_ts", "section_ord", "page_no", "page_url", "has_capture")


def discover_listing_links(spark: SparkSession, root: str) -> DataFrame:
    """Every listing link of every run and section in crawl order.  Writes the
    links table and a report of run-sections that could not be read."""
    captures, sections = _inputs(spark, root)
    links, problems = discover_links(captures, sections)
    out = job_dir(spark, root, "links")
    problems.write.mode("overwrite").parquet(f"{out}/problems")
    return write_by_run(links.select("run_ts", "section_ord", "section_url", "page_no", "link_pos", "url"),
                        f"{out}/links")


def extract_detail_fragments(spark: SparkSession, root: str) -> DataFrame:
    """Each detail capture reduced to the seven ordered lists of element text."""
    captures, _ = _inputs(spark, root)
    return parsed_details(captures)


def extract_links_from_pages(spark: SparkSession, root: str, container: str = "nav", item: str = "li") -> DataFrame:
    """First link of each ``item`` element inside a ``container`` element of the shared web pages."""
    pages = read_table(spark, root, "pages").select("page_id", "html")
    found = spread(pages).select("page_id", container_links_udf(container, item)(F.col("html")).alias("hrefs"))
    return found.select("page_id", F.posexplode("hrefs").alias("item_pos", "href")) \
                .withColumn("item_pos", F.col("item_pos").cast("int"))


def flag_redirected_captures(spark: SparkSession, root: str) -> DataFrame:
    """Each detail capture marked Listed, or Unlisted when its load was redirected."""
    captures, _ = _inputs(spark, root)
    loads = C.detail_loads(captures)
    return loads.select("run_ts", "url", "attempt", "currency", "final_url",
                        C.listed_flag(F.col("url"), F.col("final_url")).alias("listed"))


def pair_currency_renderings(spark: SparkSession, root: str) -> DataFrame:
    """Each attempt's USD and IDR renderings side by side, with raw price texts."""
    captures, _ = _inputs(spark, root)
    pairs = C.pair_renderings(detail_fragments(captures))
    return pairs.select("run_ts", "url", "attempt", "has_usd", "has_idr",
                        F.when(F.col("has_idr"), C.listed_flag(F.col("url"), F.col("idr_final_url"))).alias("listed"),
                        X.item(F.col("usd_prices"), 0).alias("usd_price_text"),
                        X.item(F.col("prices"), 0).alias("idr_price_text"))


def first_good_attempt(spark: SparkSession, root: str) -> DataFrame:
    """Per link and run: the earliest attempt (at most 21) whose two renderings are complete."""
    captures, _ = _inputs(spark, root)
    frags = parsed_details(captures)
    ok = C.complete_enough(F.col("names"), F.col("codes"), F.col("summary"))
    per_attempt = frags.groupBy("run_ts", "url", "attempt").agg(
        F.sum(F.when(ok & F.col("currency").isin(*C.CURRENCIES), 1).otherwise(0)).alias("_ok"),
        F.count_distinct("currency").alias("_n"))
    good = (F.col("attempt") <= C.MAX_ATTEMPTS) & (F.col("_ok") == 2)
    return per_attempt.groupBy("run_ts", "url").agg(
        F.min(F.when(good, F.col("attempt"))).alias("good_attempt"),
        F.count(F.lit(1)).cast("int").alias("attempts_seen"))


def _price_rows(spark: SparkSession, root: str, branch: str, rule, need_elements: bool) -> DataFrame:
    captures, sections = _inputs(spark, root)
    links, _ = discover_links(captures, sections)
    pairs = C.pair_renderings(detail_fragments(captures)).filter(F.col("has_usd") & F.col("has_idr"))
    rows = pairs.join(_links_in_branch(links, branch), ["run_ts", "url"], "left_semi")
    raw_usd, raw_idr = X.item(F.col("usd_prices"), 0), X.item(F.col("prices"), 0)
    if need_elements:
        rows = rows.filter(raw_usd.isNotNull() & raw_idr.isNotNull())
    usd, idr = rule(raw_usd), rule(raw_idr)
    return rows.select("run_ts", "url", "attempt", raw_usd.alias("raw_usd"), raw_idr.alias("raw_idr"),
                       usd["price"].alias("last_price_usd"), usd["period"].alias("payment_period_usd"),
                       idr["price"].alias("last_price_idr"), idr["period"].alias("payment_period_idr"))


def parse_sale_prices(spark: SparkSession, root: str) -> DataFrame:
    """Sale villa price texts in both currencies as (amount, 'one time') or (0, 'on request')."""
    return _price_rows(spark, root, "sale", X.sale_price, need_elements=False)


def parse_rent_prices(spark: SparkSession, root: str) -> DataFrame:
    """Rental villa price texts in both currencies as amount and payment period."""
    return _price_rows(spark, root, "rent", X.rent_price, need_elements=True)


def parse_land_prices(spark: SparkSession, root: str) -> DataFrame:
    """Land price texts in both currencies, from their first line."""
    return _price_rows(spark, root, "land", X.land_price, need_elements=True)


def _idr_fragments(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    captures, sections = _inputs(spark, root)
    frags = parsed_details(captures, currency="IDR")
    return frags, captures, sections


def normalize_furnishing(spark: SparkSession, root: str) -> DataFrame:
    """Raw furnishing text of sale villa pages and its canonical value."""
    frags, captures, sections = _idr_fragments(spark, root)
    links, _ = discover_links(captures, sections)
    rows = frags.join(_links_in_branch(links, "sale"), ["run_ts", "url"], "left_semi")
    raw = X.raw_furnishing(F.col("description"))
    return rows.select("run_ts", "url", "attempt", raw.alias("raw_furnishing"),
                       X.normalize_furnishing(raw).alias("furnished"))


def parse_location_tenure(spark: SparkSession, root: str) -> DataFrame:
    """Location, sale type and lease years from the two summary blocks of each page."""
    frags, _, _ = _idr_fragments(spark, root)
    s = F.col("summary")
    rows = frags.filter(F.coalesce(F.size(s), F.lit(0)) >= 2)
    ok = X.tenure_ok(s)
    return rows.select("run_ts", "url", "attempt", X.location(s).alias("location"),
                       X.sale_type(s).alias("sale_type"),
                       F.when(ok, X.lease_years(s)).alias("lease_years"), ok.alias("tenure_ok"))


def parse_rooms_and_pool(spark: SparkSession, root: str) -> DataFrame:
    """Bedroom and bathroom counts and the pool flag of each page."""
    frags, _, _ = _idr_fragments(spark, root)
    beds, baths = X.bedrooms(F.col("rooms")), X.bathrooms(F.col("rooms"))
    return frags.select("run_ts", "url", "attempt", beds.alias("bedrooms"), baths.alias("bathrooms"),
                        (beds.isNotNull() & baths.isNotNull()).alias("rooms_ok"),
                        X.pool(F.col("facilities")).alias("pool"))


def parse_sizes_and_year(spark: SparkSession, root: str) -> DataFrame:
    """Year built, land size and building size per page and branch."""
    frags, captures, sections = _idr_fragments(spark, root)
    links, _ = discover_links(captures, sections)
    branches = A.route(links).select("run_ts", "url", "branch").distinct()
    rows = frags.join(branches, ["run_ts", "url"])
    d = F.col("description")
    sale, rent = F.col("branch") == "sale", F.col("branch") == "rent"
    land_size = F.when(sale, X.sale_land_size(d)).when(rent, X.rent_land_size(d)).otherwise(X.land_land_size(d))
    building = F.when(sale, X.sale_building_size(d)).when(rent, X.rent_building_size(d)).otherwise(F.lit(0.0))
    year = F.when(sale & X.item(d, 5).isNotNull(), X.sale_year_built(d)).otherwise(F.lit(X.UNKNOWN))
    return rows.select("run_ts", "url", "attempt", "branch", year.alias("year_built"),
                       land_size.alias("land_size_are"), building.alias("building_size_sqm"),
                       (land_size.isNotNull() & building.isNotNull()).alias("sizes_ok"))


def write_run_outputs(built: DataFrame, problems: DataFrame, out: str) -> DataFrame:
    """Write link problems, rejects and listings of built rows as the tables in
    ``out``, replacing those of an earlier call, and return the listings."""
    built = built.persist(StorageLevel.MEMORY_AND_DISK)
    problems.write.mode("overwrite").parquet(f"{out}/link_problems")
    write_by_run(A.rejects_of(built), f"{out}/rejects")
    listings = write_by_run(A.listings_of(built), f"{out}/listings")
    built.unpersist()
    return listings


LISTING_OUTPUT = ["run_ts", "section_ord", "page_no", "link_pos", "title", "code", "listed", "last_price_usd",
                  "payment_period_usd", "last_price_idr", "payment_period_idr", "location", "sale_type",
                  "lease_years", "url", "property_type", "year_built", "bedrooms", "bathrooms", "land_size_are",
                  "building_size_sqm", "pool", "furnished"]


def build_run_listings(spark: SparkSession, root: str) -> DataFrame:
    """Typed listings of every run's captures, one per card and branch.  Writes
    the listings and the rejects, partitioned by run."""
    captures, sections = _inputs(spark, root)
    built, problems = build_all(captures, sections)
    return write_run_outputs(built, problems, job_dir(spark, root, "build")).select(*LISTING_OUTPUT)


def listing_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every card and branch that yields no listing, with the first rule it fails."""
    captures, sections = _inputs(spark, root)
    built, _ = build_all(captures, sections)
    return A.rejects_of(built)


def reject_reason_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per run, section and reason: rejected cards and their share of the section's cards."""
    captures, sections = _inputs(spark, root)
    links, problems = discover_links(captures, sections)
    pairs = C.pair_renderings(detail_fragments(captures))
    rejects = A.rejects_of(A.build(links, pairs))
    per = rejects.groupBy("run_ts", "section_ord", "reject_reason").agg(F.count(F.lit(1)).alias("rejects"))
    totals = links.groupBy("run_ts", "section_ord").agg(F.count(F.lit(1)).alias("links"))
    return per.join(totals, ["run_ts", "section_ord"]).withColumn("share", F.col("rejects") / F.col("links")) \
              .select("run_ts", "section_ord", "reject_reason", "rejects", "links", "share")


def retry_attempt_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per run: how many links first had complete pages at each attempt (null: never)."""
    return first_good_attempt(spark, root).groupBy("run_ts", "good_attempt") \
        .agg(F.count(F.lit(1)).alias("links"))


def redirect_rates_by_section(spark: SparkSession, root: str) -> DataFrame:
    """Per run and section: the share of linked listings whose IDR load was redirected."""
    captures, sections = _inputs(spark, root)
    links, _ = discover_links(captures, sections)
    distinct_links = links.select("run_ts", "section_ord", "url").distinct()
    idr = C.detail_loads(captures).filter(F.col("currency") == "IDR")
    first_idr = first_per_key(idr.select("run_ts", "url", "attempt", "final_url"), ["run_ts", "url"], ["attempt"]) \
        .select("run_ts", "url", F.lit(True).alias("_captured"),
                (F.col("final_url") != F.col("url")).alias("_redirected"))
    j = distinct_links.join(first_idr, ["run_ts", "url"], "left")
    agg = j.groupBy("run_ts", "section_ord").agg(
        F.count(F.lit(1)).alias("links"),
        F.count(F.when(F.col("_captured"), 1)).alias("captured"),
        F.count(F.when(F.col("_redirected"), 1)).alias("redirected"))
    return agg.withColumn("share", F.when(F.col("captured") > 0, F.col("redirected") / F.col("captured")))


def links_without_captures(spark: SparkSession, root: str) -> DataFrame:
    """Linked detail pages that lack a capture in one or both currencies at every attempt."""
    captures, sections = _inputs(spark, root)
    links, _ = discover_links(captures, sections)
    per_link = links.groupBy("run_ts", "url").agg(F.sort_array(F.collect_set("section_ord")).alias("sections"))
    have = C.detail_loads(captures).groupBy("run_ts", "url").agg(
        F.max(F.col("currency") == "USD").alias("_usd"), F.max(F.col("currency") == "IDR").alias("_idr"))
    j = per_link.join(have, ["run_ts", "url"], "left")
    usd, idr = F.coalesce("_usd", F.lit(False)), F.coalesce("_idr", F.lit(False))
    missing = F.when(~usd & ~idr, F.lit("both")).when(~usd, F.lit("usd")).when(~idr, F.lit("idr"))
    return j.select("run_ts", "url", missing.alias("missing"), "sections").filter(F.col("missing").isNotNull())


def orphan_detail_captures(spark: SparkSession, root: str) -> DataFrame:
    """Detail captures whose URL no index page of the same run links to."""
    captures, sections = _inputs(spark, root)
    links, _ = discover_links(captures, sections)
    loads = C.detail_loads(captures)
    return loads.join(links.select("run_ts", "url").distinct(), ["run_ts", "url"], "left_anti") \
                .groupBy("run_ts", "url").agg(F.count(F.lit(1)).alias("captures"))


def late_captures(spark: SparkSession, root: str, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per run and page kind: captures, how many came more than two hours after the run started, worst delay."""
    captures = read_table(spark, root, "captures")
    loads = first_per_key(captures.select(*C.IDENTITY, "captured_at"), C.IDENTITY, ["captured_at"])
    delay = F.timestamp_diff("SECOND", F.col("run_ts"), F.col("captured_at"))
    return loads.groupBy("run_ts", "kind").agg(
        F.count(F.lit(1)).alias("captures"), F.count(F.when(delay > late_after, 1)).alias("late"),
        F.max(delay).cast("bigint").alias("max_delay_seconds"))


# --- reference SQL (DuckDB) --------------------------------------------------------
# Independent of the HTML parser: these read the site's index page template with
# regular expressions (pagination items, cards that open with their link).

LATE_CAPTURES_SQL = """WITH loads AS (SELECT DISTINCT run_ts, kind, url, currency, attempt, captured_at FROM captures)
SELECT run_ts, kind, count(*) AS captures,
       count(*) FILTER (WHERE date_diff('second', run_ts, captured_at) > 7200) AS late,
       max(date_diff('second', run_ts, captured_at)) AS max_delay_seconds
FROM loads GROUP BY run_ts, kind"""

FLAG_REDIRECTED_CAPTURES_SQL = """SELECT DISTINCT run_ts, url, attempt, currency, final_url,
       CASE WHEN final_url <> url THEN 'Unlisted' ELSE 'Listed' END AS listed
FROM captures WHERE kind = 'detail'"""

_INDEX_PAGES = """idx AS (SELECT * EXCLUDE (rn_) FROM (SELECT run_ts, url, html,
  row_number() OVER (PARTITION BY run_ts, url ORDER BY attempt, captured_at) AS rn_
  FROM captures WHERE kind = 'index') WHERE rn_ = 1),
bare AS (SELECT i.run_ts, s.section_ord, s.section_url,
  regexp_extract_all(regexp_extract(i.html, '(?s)<ul id="pagination">(.*?)</ul>', 1),
    '<li class="(?:[^"]* )?page-item(?: [^"]*)?">([^<]*)</li>', 1) AS items
  FROM idx i JOIN sections s ON i.url = s.section_url),
last_pages AS (SELECT run_ts, section_ord, section_url,
  CASE WHEN len(items) >= 2 AND regexp_full_match(trim(items[-2]), '[0-9]+')
       THEN TRY_CAST(trim(items[-2]) AS INTEGER) END AS last_page FROM bare),
plan AS (SELECT l.run_ts, l.section_ord, l.section_url, CAST(p.page_no AS INTEGER) AS page_no,
  l.section_url || '?page=' || CAST(p.page_no AS VARCHAR) AS page_url
  FROM last_pages l, LATERAL (SELECT unnest(generate_series(1, l.last_page - 1)) AS page_no) p
  WHERE l.last_page >= 2),
planned AS (SELECT p.*, i.url IS NOT NULL AS has_capture FROM plan p LEFT JOIN idx i
  ON i.run_ts = p.run_ts AND i.url = p.page_url),
runs AS (SELECT DISTINCT run_ts FROM captures),
bad AS (SELECT r.run_ts, s.section_ord FROM runs r CROSS JOIN sections s
  WHERE NOT EXISTS (SELECT 1 FROM last_pages l WHERE l.run_ts = r.run_ts AND l.section_ord = s.section_ord
                    AND l.last_page IS NOT NULL)
  UNION SELECT run_ts, section_ord FROM planned WHERE NOT has_capture),
boxes AS (SELECT p.run_ts, p.section_ord, p.section_url, p.page_no,
  regexp_extract(i.html, '(?s)<div id="box">(.*)</div>\\s*<ul id="pagination">', 1) AS box
  FROM planned p JOIN idx i ON i.run_ts = p.run_ts AND i.url = p.page_url
  WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.run_ts = p.run_ts AND b.section_ord = p.section_ord)),
cards AS (SELECT run_ts, section_ord, section_url, page_no,
  unnest(regexp_extract_all(box, '<div class="([^"]*)"><a href="([^"]*)"', 1)) AS cls,
  unnest(regexp_extract_all(box, '<div class="([^"]*)"><a href="([^"]*)"', 2)) AS href,
  generate_subscripts(regexp_extract_all(box, '<div class="([^"]*)"><a href="([^"]*)"', 1), 1) AS i
  FROM boxes),
links AS (SELECT run_ts, section_ord, section_url, page_no,
  CAST(row_number() OVER (PARTITION BY run_ts, section_ord, page_no ORDER BY i) - 1 AS INTEGER) AS link_pos,
  replace(href, '&amp;', '&') AS url
  FROM cards WHERE list_has_all(string_split(cls, ' '), ['box', 'property-item']))"""

SECTION_LAST_PAGES_SQL = f"WITH {_INDEX_PAGES} SELECT run_ts, section_ord, last_page FROM last_pages"

INDEX_PAGE_PLAN_SQL = f"WITH {_INDEX_PAGES} SELECT run_ts, section_ord, page_no, page_url, has_capture FROM planned"

DISCOVER_LISTING_LINKS_SQL = f"""WITH {_INDEX_PAGES}
SELECT run_ts, section_ord, section_url, page_no, link_pos, url FROM links"""

_DETAIL_LOADS = """loads AS (SELECT DISTINCT run_ts, url, currency, attempt, final_url FROM captures
  WHERE kind = 'detail')"""

LINKS_WITHOUT_CAPTURES_SQL = f"""WITH {_INDEX_PAGES}, {_DETAIL_LOADS},
per_link AS (SELECT run_ts, url, list_sort(list(DISTINCT section_ord)) AS sections FROM links GROUP BY run_ts, url),
have AS (SELECT run_ts, url, bool_or(currency = 'USD') AS usd, bool_or(currency = 'IDR') AS idr
  FROM loads GROUP BY run_ts, url),
j AS (SELECT p.run_ts, p.url, p.sections, coalesce(h.usd, false) AS usd, coalesce(h.idr, false) AS idr
  FROM per_link p LEFT JOIN have h ON p.run_ts = h.run_ts AND p.url = h.url)
SELECT run_ts, url, CASE WHEN NOT usd AND NOT idr THEN 'both' WHEN NOT usd THEN 'usd' ELSE 'idr' END AS missing,
       sections FROM j WHERE NOT usd OR NOT idr"""

ORPHAN_DETAIL_CAPTURES_SQL = f"""WITH {_INDEX_PAGES}, {_DETAIL_LOADS}
SELECT run_ts, url, count(*) AS captures FROM loads l
WHERE NOT EXISTS (SELECT 1 FROM links k WHERE k.run_ts = l.run_ts AND k.url = l.url)
GROUP BY run_ts, url"""

REDIRECT_RATES_BY_SECTION_SQL = f"""WITH {_INDEX_PAGES}, {_DETAIL_LOADS},
first_idr AS (SELECT run_ts, url, arg_min(final_url, attempt) AS final_url FROM loads WHERE currency = 'IDR'
  GROUP BY run_ts, url),
d AS (SELECT DISTINCT run_ts, section_ord, url FROM links),
j AS (SELECT d.*, f.final_url FROM d LEFT JOIN first_idr f ON d.run_ts = f.run_ts AND d.url = f.url)
SELECT run_ts, section_ord, count(*) AS links, count(final_url) AS captured,
       count(*) FILTER (WHERE final_url <> url) AS redirected,
       CASE WHEN count(final_url) > 0 THEN count(*) FILTER (WHERE final_url <> url) / count(final_url) END AS share
FROM j GROUP BY run_ts, section_ord"""

EXTRACT_LINKS_FROM_PAGES_SQL = """SELECT page_id, CAST(generate_subscripts(hrefs, 1) - 1 AS INTEGER) AS item_pos,
       unnest(hrefs) AS href
FROM (SELECT page_id, regexp_extract_all(html, '<li><a href="([^"]*)"', 1) AS hrefs FROM pages)"""

_DETAIL_BODIES = r"""detail AS (SELECT DISTINCT run_ts, url, currency, attempt, final_url,
  regexp_replace(regexp_replace(html, '(?s)<script.*?</script>', '', 'g'), '(?s)<!--.*?-->', '', 'g') AS body
  FROM captures WHERE kind = 'detail')"""
_PRICE_TEXTS = r"""priced AS (SELECT *, CASE WHEN regexp_matches(body, '<div class="regular-price">')
    THEN regexp_replace(regexp_extract(body, '(?s)<div class="regular-price">(.*?)</div>', 1), '^\s+|\s+$', '', 'g')
  END AS raw FROM detail)"""
_PAIRED = """paired AS (SELECT u.run_ts, u.url, u.attempt, u.raw AS raw_usd, i.raw AS raw_idr FROM priced u
  JOIN priced i ON u.run_ts = i.run_ts AND u.url = i.url AND u.attempt = i.attempt
  WHERE u.currency = 'USD' AND i.currency = 'IDR')"""
_CLEAN_DETAIL = f"{_DETAIL_BODIES}, {_PRICE_TEXTS}, {_PAIRED}"


def _amount_sql(text: str) -> str:
    joined = f"list_aggregate(regexp_extract_all({text}, '[0-9.]+'), 'string_agg', '')"
    return f"CASE WHEN regexp_full_match({joined}, '[0-9]+') THEN TRY_CAST({joined} AS BIGINT) END"


def _price_rule_sql(rule: str, raw: str) -> tuple[str, str]:
    """(amount, period) SQL of a price rule over text ``raw``; a null part means failure."""
    if rule == "sale":
        return _amount_sql(raw), "'one time'"
    if rule == "rent":
        source = f"CASE WHEN contains({raw}, chr(10)) THEN string_split({raw}, chr(10))[2] ELSE {raw} END"
        period = f"regexp_replace(string_split({source}, '/')[2], '^\\s+|\\s+$', '', 'g')"
        return _amount_sql(f"string_split({raw}, '/')[1]"), period
    line0 = f"string_split({raw}, chr(10))[1]"
    before_slash = f"string_split({line0}, '/')[1]"
    amount = f"CASE WHEN contains({line0}, '/') THEN {_amount_sql(before_slash)} ELSE {_amount_sql(line0)} END"
    period = f"CASE WHEN contains({line0}, '/') THEN string_split({line0}, '/')[2] ELSE 'one time' END"
    return amount, period


def _price_sql(branch: str, need_elements: bool) -> str:
    cols = []
    for cur in ("usd", "idr"):
        amount, period = _price_rule_sql(branch, f"raw_{cur}")
        ok = f"(({amount}) IS NOT NULL AND ({period}) IS NOT NULL)"
        cols.append(f"CASE WHEN {ok} THEN {amount} ELSE 0 END AS last_price_{cur}")
        cols.append(f"CASE WHEN {ok} THEN {period} ELSE 'on request' END AS payment_period_{cur}")
    token = {"sale": "villas-for-sale", "rent": "villas-for-rent", "land": "land"}[branch]
    where = "AND raw_usd IS NOT NULL AND raw_idr IS NOT NULL" if need_elements else ""
    return (f"WITH {_INDEX_PAGES}, {_CLEAN_DETAIL} SELECT run_ts, url, attempt, raw_usd, raw_idr, "
            + ", ".join(cols)
            + f" FROM paired p WHERE EXISTS (SELECT 1 FROM links k WHERE k.run_ts = p.run_ts AND k.url = p.url "
            f"AND contains(k.section_url, '{token}')) {where}")


PARSE_SALE_PRICES_SQL = _price_sql("sale", need_elements=False)
PARSE_RENT_PRICES_SQL = _price_sql("rent", need_elements=True)
PARSE_LAND_PRICES_SQL = _price_sql("land", need_elements=True)

PAIR_CURRENCY_RENDERINGS_SQL = f"""WITH {_DETAIL_BODIES}, {_PRICE_TEXTS}
SELECT coalesce(u.run_ts, i.run_ts) AS run_ts, coalesce(u.url, i.url) AS url, coalesce(u.attempt, i.attempt) AS attempt,
       u.url IS NOT NULL AS has_usd, i.url IS NOT NULL AS has_idr,
       CASE WHEN i.url IS NULL THEN NULL WHEN i.final_url <> i.url THEN 'Unlisted' ELSE 'Listed' END AS listed,
       u.raw AS usd_price_text, i.raw AS idr_price_text
FROM (SELECT * FROM priced WHERE currency = 'USD') u
FULL OUTER JOIN (SELECT * FROM priced WHERE currency = 'IDR') i
  ON u.run_ts = i.run_ts AND u.url = i.url AND u.attempt = i.attempt"""

FIRST_GOOD_ATTEMPT_SQL = f"""WITH {_DETAIL_BODIES},
complete AS (SELECT run_ts, url, attempt, currency,
  len(regexp_extract_all(body, 'class="name"')) >= 1 AND len(regexp_extract_all(body, 'class="code"')) >= 1
  AND len(regexp_extract_all(body, 'class="colswidth20"')) >= 2 AS ok FROM detail),
per_attempt AS (SELECT run_ts, url, attempt,
  count(*) FILTER (WHERE ok AND currency IN ('USD', 'IDR')) = 2 AS good FROM complete GROUP BY run_ts, url, attempt)
SELECT run_ts, url, CAST(min(attempt) FILTER (WHERE good AND attempt <= 21) AS INTEGER) AS good_attempt,
       CAST(count(*) AS INTEGER) AS attempts_seen
FROM per_attempt GROUP BY run_ts, url"""

RETRY_ATTEMPT_STATS_SQL = f"""SELECT run_ts, good_attempt, count(*) AS links
FROM ({FIRST_GOOD_ATTEMPT_SQL}) GROUP BY run_ts, good_attempt"""

# Element texts read with the detail template's regular expressions; text is
# stripped of Unicode white space at both ends and its entities decoded.
_WS = r"[\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}\x{001C}-\x{001F}]"


def _strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _decode_sql(x: str) -> str:
    return (f"replace(replace(replace(replace(replace({x}, '&hellip;', '…'), '&lt;', '<'), '&gt;', '>'), "
            f"'&quot;', '\"'), '&amp;', '&')")


def _texts_sql(body: str, pattern: str) -> str:
    return (f"list_transform(regexp_extract_all({body}, '(?s){pattern}', 1), "
            f"lambda t: {_strip_sql(_decode_sql('t'))})")


_FRAGMENTS = f"""frag AS (SELECT run_ts, url, currency, attempt, final_url,
  {_texts_sql('body', '<h1 class="name">(.*?)</h1>')} AS names,
  {_texts_sql('body', '<span class="code">(.*?)</span>')} AS codes,
  {_texts_sql('body', '<div class="regular-price">(.*?)</div>')} AS prices,
  {_texts_sql('body', '<div class="colswidth20">(.*?)</div>')} AS summary,
  flatten(list_transform(regexp_extract_all(body, '(?s)<div class="property-description-row flexbox">(.*?)</div>', 1),
    lambda r: {_texts_sql('r', '<p>(.*?)</p>')})) AS description,
  {_texts_sql("regexp_extract(body, '(?s)<div class=\"available\">(.*?)</div>', 1)", '<span>(.*?)</span>')} AS spans,
  regexp_matches(body, '<p class="[^"]*available[^"]*">\\n<i>pool</i>Pool</p>') AS has_pool
  FROM detail)"""


def _line(x: str, i: int) -> str:
    return f"string_split({x}, chr(10))[{i + 1}]"


def _int_sql(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]+') THEN TRY_CAST({x} AS INTEGER) END"


def _val_sql(i: int | str) -> str:
    x = _strip_sql(_line(f"description[{i} + 1]", 1))
    return f"CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({x} AS DOUBLE) END"


_SALE_TYPE = f"(string_split({_line('summary[2]', 2)}, ' ')[1] || 'hold')"
_LEASE_TEXT = f"string_split(string_split({_line('summary[2]', 3)}, '/ ')[2], ' y')[1]"
_LEASE = (f"CASE WHEN {_SALE_TYPE} = 'leasehold' THEN {_int_sql(_strip_sql(_LEASE_TEXT))} "
          f"WHEN {_SALE_TYPE} IS NOT NULL THEN 0 END")
_LOCATION = ("CASE WHEN contains(string_split(summary[1], chr(10))[-1], '-') THEN 'Unknown' "
             "ELSE string_split(summary[1], chr(10))[-1] END")
_TENURE_OK = f"(summary[1] IS NOT NULL AND {_SALE_TYPE} IS NOT NULL AND ({_LEASE}) IS NOT NULL)"
_BEDROOMS = _int_sql(_strip_sql(_line("spans[2]", 1)))
_BATHROOMS = _int_sql(_strip_sql("spans[3]"))
_HAS_YEAR = "coalesce(contains(description[6], 'Year Built'), false)"
_SALE_YEAR = (f"CASE WHEN description[6] IS NULL THEN NULL WHEN {_HAS_YEAR} "
              f"THEN string_split(description[6], ': ')[2] ELSE 'Unknown' END")
_SALE_BUILDING = f"CASE WHEN {_HAS_YEAR} THEN {_val_sql(6)} ELSE {_val_sql(5)} END"
_RAW_FURNISHING = _strip_sql(_line(f"description[CASE WHEN {_HAS_YEAR} THEN 8 ELSE 7 END]", 1))


def _furnishing_sql(raw: str) -> str:
    cases = " ".join(f"WHEN upper({raw}) IN ({', '.join(repr(s.upper()) for s in spellings)}) THEN '{value}'"
                     for value, spellings in X.FURNISHING_SPELLINGS.items())
    mapped = f"(CASE {cases} WHEN {raw} IS NULL THEN 'Unknown' ELSE {raw} END)"
    return f"array_to_string(list_transform(string_split({mapped}, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')"


_IDR_FRAGMENTS = f"""WITH {_DETAIL_BODIES}, {_FRAGMENTS}, idr AS (SELECT * FROM frag WHERE currency = 'IDR')"""

PARSE_LOCATION_TENURE_SQL = f"""{_IDR_FRAGMENTS}
SELECT run_ts, url, attempt, {_LOCATION} AS location, {_SALE_TYPE} AS sale_type,
       CASE WHEN {_TENURE_OK} THEN {_LEASE} END AS lease_years, {_TENURE_OK} AS tenure_ok
FROM idr WHERE len(summary) >= 2"""

PARSE_ROOMS_AND_POOL_SQL = f"""{_IDR_FRAGMENTS}
SELECT run_ts, url, attempt, {_BEDROOMS} AS bedrooms, {_BATHROOMS} AS bathrooms,
       ({_BEDROOMS}) IS NOT NULL AND ({_BATHROOMS}) IS NOT NULL AS rooms_ok,
       CASE WHEN has_pool THEN 'yes' ELSE 'no' END AS pool
FROM idr"""

NORMALIZE_FURNISHING_SQL = f"""WITH {_INDEX_PAGES}, {_DETAIL_BODIES}, {_FRAGMENTS}
SELECT run_ts, url, attempt, {_RAW_FURNISHING} AS raw_furnishing, {_furnishing_sql(_RAW_FURNISHING)} AS furnished
FROM frag f WHERE currency = 'IDR' AND EXISTS (SELECT 1 FROM links k WHERE k.run_ts = f.run_ts AND k.url = f.url
  AND contains(k.section_url, 'villas-for-sale'))"""

_BRANCH_LAND = f"CASE WHEN branch = 'sale' THEN {_val_sql(3)} WHEN branch = 'rent' THEN {_val_sql(3)} ELSE coalesce({_val_sql(3)}, 0.0) END"
_BRANCH_BUILDING = (f"CASE WHEN branch = 'sale' THEN {_SALE_BUILDING} WHEN branch = 'rent' "
                    f"THEN coalesce({_val_sql(4)}, {_val_sql(5)}) ELSE 0.0 END")

_BRANCHES = """branches AS (SELECT *, unnest(list_filter([
    CASE WHEN contains(section_url, 'villas-for-sale') THEN 'sale' END,
    CASE WHEN contains(section_url, 'villas-for-rent') THEN 'rent' END,
    CASE WHEN contains(section_url, 'land') THEN 'land' END], lambda b: b IS NOT NULL)) AS branch FROM links)"""

PARSE_SIZES_AND_YEAR_SQL = f"""WITH {_INDEX_PAGES}, {_DETAIL_BODIES}, {_FRAGMENTS}, {_BRANCHES},
rows_ AS (SELECT f.*, b.branch FROM frag f JOIN (SELECT DISTINCT run_ts, url, branch FROM branches) b
  ON f.run_ts = b.run_ts AND f.url = b.url WHERE f.currency = 'IDR')
SELECT run_ts, url, attempt, branch,
       CASE WHEN branch = 'sale' AND description[6] IS NOT NULL THEN {_SALE_YEAR} ELSE 'Unknown' END AS year_built,
       {_BRANCH_LAND} AS land_size_are, {_BRANCH_BUILDING} AS building_size_sqm,
       ({_BRANCH_LAND}) IS NOT NULL AND ({_BRANCH_BUILDING}) IS NOT NULL AS sizes_ok
FROM rows_"""


def _build_sql() -> str:
    prices = {}
    for cur, raw in (("usd", "u_prices[1]"), ("idr", "prices[1]")):
        parts = {}
        for rule in ("sale", "rent", "land"):
            amount, period = _price_rule_sql(rule, raw)
            ok = f"(({amount}) IS NOT NULL AND ({period}) IS NOT NULL)"
            parts[rule] = (f"CASE WHEN {ok} THEN {amount} ELSE 0 END", f"CASE WHEN {ok} THEN {period} ELSE 'on request' END")
        prices[cur] = tuple(f"CASE branch WHEN 'sale' THEN {parts['sale'][k]} WHEN 'rent' THEN {parts['rent'][k]} "
                            f"ELSE {parts['land'][k]} END" for k in (0, 1))
    reason = (f"CASE WHEN names[1] IS NULL THEN 'title' WHEN codes[1] IS NULL THEN 'code' "
              f"WHEN NOT {_TENURE_OK} THEN 'tenure' "
              f"WHEN branch <> 'land' AND (({_BEDROOMS}) IS NULL OR ({_BATHROOMS}) IS NULL) THEN 'rooms' "
              f"WHEN branch = 'sale' AND ({_SALE_YEAR}) IS NULL THEN 'year' "
              f"WHEN branch <> 'land' AND (({_BRANCH_LAND}) IS NULL OR ({_BRANCH_BUILDING}) IS NULL) THEN 'size' "
              f"WHEN branch <> 'sale' AND (u_prices[1] IS NULL OR prices[1] IS NULL) THEN 'price' END")
    listing = f"""names[1] AS title, codes[1] AS code,
      CASE WHEN final_url <> url THEN 'Unlisted' ELSE 'Listed' END AS listed,
      {prices['usd'][0]} AS last_price_usd, {prices['usd'][1]} AS payment_period_usd,
      {prices['idr'][0]} AS last_price_idr, {prices['idr'][1]} AS payment_period_idr,
      {_LOCATION} AS location,
      CASE WHEN branch = 'rent' THEN 'Unknown' ELSE {_SALE_TYPE} END AS sale_type,
      CASE WHEN branch = 'rent' THEN 0 ELSE {_LEASE} END AS lease_years, url,
      CASE WHEN branch = 'land' THEN 'land' ELSE 'villa' END AS property_type,
      CASE WHEN branch = 'sale' THEN {_SALE_YEAR} ELSE 'Unknown' END AS year_built,
      CASE WHEN branch = 'land' THEN 0 ELSE {_BEDROOMS} END AS bedrooms,
      CASE WHEN branch = 'land' THEN 0 ELSE {_BATHROOMS} END AS bathrooms,
      {_BRANCH_LAND} AS land_size_are, {_BRANCH_BUILDING} AS building_size_sqm,
      CASE WHEN branch = 'land' THEN 'No' WHEN has_pool THEN 'yes' ELSE 'no' END AS pool,
      CASE WHEN branch = 'sale' THEN {_furnishing_sql(_RAW_FURNISHING)} WHEN branch = 'rent' THEN 'Unknown'
           ELSE 'Unfurnished' END AS furnished"""
    return f"""WITH {_INDEX_PAGES}, {_DETAIL_BODIES}, {_FRAGMENTS}, {_BRANCHES},
pairs AS (SELECT i.*, u.prices AS u_prices FROM frag i JOIN frag u ON i.run_ts = u.run_ts AND i.url = u.url
  AND i.attempt = u.attempt WHERE i.currency = 'IDR' AND u.currency = 'USD' AND i.attempt <= 21),
targets AS (SELECT DISTINCT run_ts, url, branch FROM branches),
tried AS (SELECT p.*, t.branch FROM targets t JOIN pairs p ON p.run_ts = t.run_ts AND p.url = t.url),
judged AS (SELECT run_ts, url AS page_url, branch, attempt, {reason} AS reason, {listing} FROM tried),
outcome AS (SELECT run_ts, page_url AS url, branch, CAST(count(*) AS INTEGER) AS attempts,
  arg_max(reason, attempt) AS last_reason, min(attempt) FILTER (WHERE reason IS NULL) AS good
  FROM judged GROUP BY run_ts, page_url, branch),
built AS (SELECT b.run_ts, b.section_ord, b.page_no, b.link_pos, b.url, b.branch,
  coalesce(o.attempts, 0) AS attempts, o.good, coalesce(o.last_reason, 'no_capture') AS reject_reason
  FROM branches b LEFT JOIN outcome o ON o.run_ts = b.run_ts AND o.url = b.url AND o.branch = b.branch)"""


_BUILD = _build_sql()

BUILD_RUN_LISTINGS_SQL = f"""{_BUILD}
SELECT b.run_ts, b.section_ord, b.page_no, b.link_pos, {", ".join("j." + c for c in LISTING_OUTPUT[4:])}
FROM built b JOIN judged j ON j.run_ts = b.run_ts AND j.page_url = b.url AND j.branch = b.branch
  AND j.attempt = b.good"""

LISTING_REJECTS_SQL = f"""{_BUILD}
SELECT run_ts, section_ord, page_no, link_pos, url, branch, attempts, reject_reason FROM built WHERE good IS NULL"""

REJECT_REASON_RATES_SQL = f"""{_BUILD},
per AS (SELECT run_ts, section_ord, reject_reason, count(*) AS rejects FROM built WHERE good IS NULL
  GROUP BY run_ts, section_ord, reject_reason),
totals AS (SELECT run_ts, section_ord, count(*) AS links FROM links GROUP BY run_ts, section_ord)
SELECT p.run_ts, p.section_ord, p.reject_reason, p.rejects, t.links, p.rejects / t.links AS share
FROM per p JOIN totals t ON p.run_ts = t.run_ts AND p.section_ord = t.section_ord"""


def _node_texts_sql(inner: str) -> str:
    """Texts of the direct child nodes of a flat element (text runs and simple tags)."""
    tokens = f"regexp_extract_all({inner}, '<[a-z0-9]+>[^<]*</[a-z0-9]+>|[^<]+')"
    untagged = "regexp_replace(t, '<[^>]+>', '', 'g')"
    return f"list_transform({tokens}, lambda t: {_strip_sql(_decode_sql(untagged))})"


EXTRACT_DETAIL_FRAGMENTS_SQL = f"""WITH {_DETAIL_BODIES}, {_FRAGMENTS},
avail AS (SELECT run_ts, url, currency, attempt,
  flatten(list_transform(regexp_extract_all(body, '(?s)<(?:div|p) class="available">(.*?)</(?:div|p)>', 1),
    lambda el: {_node_texts_sql('el')})) AS rooms,
  list_transform(list_filter(regexp_extract_all(regexp_extract(body, '(?s)<div class="flexbox-wrap">(.*?)</div>', 1),
      '(?s)<p[^>]*>.*?</p>'), lambda p: contains(p, 'available')),
    lambda p: {_decode_sql("regexp_replace(p, '<[^>]+>', '', 'g')")}) AS facilities
  FROM detail)
SELECT f.run_ts, f.url, f.currency, f.attempt, f.final_url, f.names, f.codes, f.prices, f.summary, f.description,
       a.rooms, a.facilities
FROM frag f JOIN avail a ON f.run_ts = a.run_ts AND f.url = a.url AND f.currency = a.currency
  AND f.attempt = a.attempt"""

INGEST_CAPTURES_SQL = """SELECT run_ts, kind, url, final_url, currency, attempt, captured_at, html FROM (
  SELECT *, row_number() OVER (PARTITION BY run_ts, kind, url, currency, attempt
                               ORDER BY captured_at, html, final_url) AS rn_
  FROM captures
  WHERE run_ts IS NOT NULL AND kind IS NOT NULL AND url IS NOT NULL AND final_url IS NOT NULL
    AND attempt IS NOT NULL AND captured_at IS NOT NULL AND html IS NOT NULL AND attempt >= 1
    AND ((kind = 'index' AND currency IS NULL) OR (kind = 'detail' AND currency IN ('USD', 'IDR'))))
WHERE rn_ = 1"""
