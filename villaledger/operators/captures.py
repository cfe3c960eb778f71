"""Capture reconciliation: validity, repeats, redirects and currency pairing.

A capture's identity is (run_ts, kind, url, currency, attempt); rows that
share it are repeated deliveries of one page load.  Detail pages are loaded
once per currency; the two renderings of an attempt are paired here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from villaledger.operators.keys import first_per_key
from villaledger.schema import CAPTURES, FRAGMENT_NAMES

IDENTITY = ["run_ts", "kind", "url", "currency", "attempt"]
DETAIL_KEY = ["run_ts", "url", "currency", "attempt"]
KINDS = ("index", "detail")
CURRENCIES = ("USD", "IDR")
MAX_ATTEMPTS = 21


def invalid_reason(df: DataFrame) -> Column:
    """Why a capture row is invalid, or null when it is valid."""
    reason = None
    for c in ("run_ts", "kind", "url", "final_url", "attempt", "captured_at", "html"):
        cond = F.col(c).isNull()
        reason = F.when(cond, F.lit(f"null_{c}")) if reason is None else reason.when(cond, F.lit(f"null_{c}"))
    return (reason
            .when(~F.col("kind").isin(*KINDS), F.lit("bad_kind"))
            .when(F.col("attempt") < 1, F.lit("bad_attempt"))
            .when((F.col("kind") == "index") & F.col("currency").isNotNull(), F.lit("currency_on_index"))
            .when((F.col("kind") == "detail") & (F.col("currency").isNull() | ~F.col("currency").isin(*CURRENCIES)),
                  F.lit("bad_currency")))


def split_valid(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, invalid rows with a ``reason`` column)."""
    marked = captures.withColumn("reason", invalid_reason(captures))
    return marked.filter(F.col("reason").isNull()).drop("reason"), marked.filter(F.col("reason").isNotNull())


def dedupe_captures(valid: DataFrame) -> DataFrame:
    """One row per identity: the earliest captured_at, then the smallest html, then final_url.

    Exact repeats collapse; this is idempotent and independent of input order.
    """
    return first_per_key(valid.select(*CAPTURES.names), IDENTITY, ["captured_at", "html", "final_url"])


def listed_flag(url: Column, final_url: Column) -> Column:
    """``Unlisted`` when the load was redirected (exact string comparison), else ``Listed``."""
    return F.when(final_url != url, F.lit("Unlisted")).otherwise(F.lit("Listed"))


def detail_loads(captures: DataFrame) -> DataFrame:
    """Detail captures without their HTML, one row per (run_ts, url, currency, attempt)."""
    d = captures.filter(F.col("kind") == "detail").select(*DETAIL_KEY, "final_url", "captured_at")
    return first_per_key(d, DETAIL_KEY, ["captured_at", "final_url"])


def pair_renderings(fragments: DataFrame) -> DataFrame:
    """Join each attempt's USD and IDR renderings (either may be missing).

    Columns: run_ts, url, attempt, has_usd, has_idr, usd_final_url,
    usd_prices, idr_final_url and the IDR page's seven fragments.
    """
    key = ["run_ts", "url", "attempt"]
    usd = fragments.filter(F.col("currency") == "USD").select(
        *key, F.lit(True).alias("has_usd"), F.col("final_url").alias("usd_final_url"),
        F.col("prices").alias("usd_prices"))
    idr = fragments.filter(F.col("currency") == "IDR").select(
        *key, F.lit(True).alias("has_idr"), F.col("final_url").alias("idr_final_url"), *FRAGMENT_NAMES)
    paired = usd.join(idr, key, "full_outer")
    return paired.withColumn("has_usd", F.coalesce("has_usd", F.lit(False))) \
                 .withColumn("has_idr", F.coalesce("has_idr", F.lit(False)))


def complete_enough(names: Column, codes: Column, summary: Column) -> Column:
    """A rendering that has a name, a code and two summary blocks."""
    def count(arr: Column) -> Column:
        return F.coalesce(F.size(arr), F.lit(0))
    return (count(names) >= 1) & (count(codes) >= 1) & (count(summary) >= 2)
