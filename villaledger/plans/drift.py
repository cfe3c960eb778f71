"""Reports that show a changed page template before it costs listings or shifts their values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from villaledger.functions import fields as X
from villaledger.functions.text import strip_ws
from villaledger.plans import crawl
from villaledger.sources.tables import read_table

SHAPES = ["not loaded", "missing", "on request", "dot", "period", "digits"]


def price_shape(names: Column, codes: Column, prices: Column) -> Column:
    """How a page's first price text is written, or why it has none."""
    none = lambda texts: F.coalesce(F.size(texts), F.lit(0)) == 0
    text = X.item(prices, 0)
    return (F.when(none(names) & none(codes) & none(prices), F.lit("not loaded"))
             .when(none(prices), F.lit("missing"))
             .when(~text.rlike("[0-9]"), F.lit("on request"))
             .when(text.contains("."), F.lit("dot"))
             .when(text.contains("/"), F.lit("period"))
             .otherwise(F.lit("digits")))


def _by_section(pages: DataFrame, captures: DataFrame, sections: DataFrame) -> DataFrame:
    """``pages`` once for each section that links their url in their run."""
    links, _ = crawl.discover_links(captures, sections)
    return pages.join(links.select("run_ts", "section_ord", "url").distinct(), ["run_ts", "url"])


def price_text_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per run and section: how many pages have each shape of price text, their
    share, and that shape's share in the section's run before.

    Every attempt and currency counts.  Each run and section that has pages
    gets a row for every shape, also for those without pages.
    """
    captures, sections = read_table(spark, root, "captures"), read_table(spark, root, "sections")
    shaped = crawl.parsed_details(captures).select(
        "run_ts", "url", price_shape(F.col("names"), F.col("codes"), F.col("prices")).alias("shape"))
    counts = _by_section(shaped, captures, sections).groupBy("run_ts", "section_ord").agg(
        F.count("*").alias("all"), *[F.count_if(F.col("shape") == s).alias(s) for s in SHAPES])
    rows = counts.select("run_ts", "section_ord", "all", F.explode(F.array(*[
        F.struct(F.lit(s).alias("shape"), F.col(s).alias("pages")) for s in SHAPES])).alias("of"))
    before = Window.partitionBy("section_ord", "shape").orderBy("run_ts")
    return rows.select("run_ts", "section_ord", "of.shape", "of.pages", (F.col("of.pages") / F.col("all")).alias("share")) \
               .withColumn("previous_share", F.lag("share").over(before))


def description_layouts_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Per run and section: the sequences of description labels on its IDR pages,
    with their share, and whether no earlier run of the section had them.

    Sizes and years are read by position, so a new layout may mean wrong values.
    A label is an item's text before its first line end or colon.  Pages without
    a description don't count; ``is_new`` is null in a section's first run.
    """
    captures, sections = read_table(spark, root, "captures"), read_table(spark, root, "sections")
    labels = F.transform("description", lambda text: strip_ws(F.regexp_extract(text, r"\A[^\n:]*", 0)))
    described = crawl.parsed_details(captures, currency="IDR").where(F.size("description") > 0) \
                     .select("run_ts", "url", labels.alias("labels"))
    counts = _by_section(described, captures, sections).groupBy("run_ts", "section_ord", "labels") \
        .agg(F.count("*").alias("pages"))
    run, section = Window.partitionBy("run_ts", "section_ord"), Window.partitionBy("section_ord")
    same = Window.partitionBy("section_ord", "labels")
    return counts.select(
        "run_ts", "section_ord", "labels", "pages", (F.col("pages") / F.sum("pages").over(run)).alias("share"),
        F.when(F.col("run_ts") > F.min("run_ts").over(section), F.col("run_ts") == F.min("run_ts").over(same)).alias("is_new"))


_LINKED = "(SELECT DISTINCT run_ts, section_ord, url FROM links) k ON k.run_ts = f.run_ts AND k.url = f.url"

# Reference SQL (DuckDB) of price_text_drift.
PRICE_TEXT_DRIFT_SQL = f"""WITH {crawl._INDEX_PAGES}, {crawl._DETAIL_BODIES}, {crawl._FRAGMENTS},
shaped AS (SELECT k.run_ts, k.section_ord, CASE
    WHEN len(names) + len(codes) + len(prices) = 0 THEN 'not loaded' WHEN len(prices) = 0 THEN 'missing'
    WHEN NOT regexp_matches(prices[1], '[0-9]') THEN 'on request' WHEN contains(prices[1], '.') THEN 'dot'
    WHEN contains(prices[1], '/') THEN 'period' ELSE 'digits' END AS shape FROM frag f JOIN {_LINKED}),
totals AS (SELECT run_ts, section_ord, count(*) AS n FROM shaped GROUP BY run_ts, section_ord),
counted AS (SELECT t.run_ts, t.section_ord, s.shape, t.n, count(x.shape) AS pages
  FROM totals t CROSS JOIN (SELECT unnest({SHAPES}) AS shape) s LEFT JOIN shaped x
    ON x.run_ts = t.run_ts AND x.section_ord = t.section_ord AND x.shape = s.shape
  GROUP BY t.run_ts, t.section_ord, s.shape, t.n)
SELECT run_ts, section_ord, shape, pages, pages / n AS share,
       lag(pages / n) OVER (PARTITION BY section_ord, shape ORDER BY run_ts) AS previous_share FROM counted"""

# Reference SQL (DuckDB) of description_layouts_by_run.
DESCRIPTION_LAYOUTS_BY_RUN_SQL = f"""{crawl._IDR_FRAGMENTS.replace("WITH ", f"WITH {crawl._INDEX_PAGES}, ", 1)},
counted AS (SELECT k.run_ts, k.section_ord, list_transform(description,
    lambda t: {crawl._strip_sql("regexp_extract(t, '^[^:' || chr(10) || ']*')")}) AS labels, count(*) AS pages
  FROM idr f JOIN {_LINKED} WHERE len(description) > 0 GROUP BY ALL)
SELECT c.*, pages / sum(pages) OVER (PARTITION BY run_ts, section_ord) AS share,
       CASE WHEN run_ts > min(run_ts) OVER (PARTITION BY section_ord)
            THEN run_ts = min(run_ts) OVER (PARTITION BY section_ord, labels) END AS is_new FROM counted c"""
