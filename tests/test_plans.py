"""Plan shape: Python runs only where pages are parsed, page bodies are never
shuffled after parsing, and run filters reach the Parquet scan."""

import re
from villaledger.operators import captures as C
from villaledger.plans import crawl, market


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_listing_build_has_no_python_and_no_html_after_parsing(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    captures = spark.read.parquet(f"{root}/captures.parquet")
    sections = spark.read.parquet(f"{root}/sections.parquet")
    built, _ = crawl.build_all(captures, sections)
    plan = executed(built)
    # Parsing happened before the checkpoint; the plan that joins and decides has no Python step.
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "html" not in plan


def test_parse_is_the_only_python_step_and_html_stays_before_it(spark, data_dir):
    captures = spark.read.parquet(f"{data_dir}/sf0.001/captures.parquet")
    detail = captures.filter("kind = 'detail'").select(*C.DETAIL_KEY, "final_url", "captured_at", "html")
    from villaledger.operators.pages import with_fragments
    from pyspark.sql import functions as F
    plan = executed(with_fragments(detail).groupBy("url").agg(F.max(F.size("names"))))
    assert plan.count("BatchEvalPython") == 1 and "ArrowEvalPython" not in plan
    # Every exchange above the parse carries no html column.
    above_parse = plan.split("BatchEvalPython")[0]
    for line in above_parse.splitlines():
        if "Exchange" in line:
            assert "html" not in line


def test_latest_run_filter_reaches_the_scan(spark, data_dir):
    plan = executed(market.location_price_summary(spark, f"{data_dir}/sf0.001"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all(re.search(r"DataFilters: \[.*run_ts", line) for line in scans)
    assert all("ingest_ts" not in line and "furnished" not in line for line in scans)
