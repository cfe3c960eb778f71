"""Jobs without reference SQL, checked against brute force on the shared tables
or on small rows made up here."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from villaledger.operators.keys import latest_per_key, sightings
from villaledger.plans import approx, market, models
from villaledger.schema import RUN_LISTINGS


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def listings(spark, root):
    return spark.read.parquet(f"{root}/run_listings.parquet").toPandas()


def test_approx_distinct_codes_within_tolerance(spark, root, listings):
    got = {r["location"]: r["approx_codes"] for r in approx.approx_distinct_codes_by_location(spark, root).collect()}
    exact = listings.groupby(listings["location"].fillna("\0null"), dropna=False)["code"].nunique()
    assert len(got) == len(exact)
    for loc, n in exact.items():
        key = None if loc == "\0null" else loc
        assert abs(got[key] - n) <= max(3, 0.06 * n), loc


def test_approx_quantiles_within_rank_tolerance(spark, root):
    rl = spark.read.parquet(f"{root}/run_listings.parquet")
    kept = sightings(rl).filter((F.col("payment_period_usd") == "one time") & (F.col("last_price_usd") > 0))
    latest = latest_per_key(kept.select("code", "run_ts", "location", "property_type", "last_price_usd"),
                            ["code"], ["run_ts"]).toPandas()
    got = approx.approx_price_quantiles_by_location(spark, root).toPandas()
    for _, row in got.iterrows():
        group = latest[(latest["location"].fillna("\0") == (row["location"] if row["location"] else "\0"))
                       & (latest["property_type"].fillna("\0") == (row["property_type"] or "\0"))]
        prices = sorted(group["last_price_usd"])
        n = len(prices)
        assert row["n"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= math.ceil(0.01 * n)


def test_sample_is_reproducible_and_sized(spark, root):
    a = approx.sample_listings_for_audit(spark, root, seed=7)
    b = approx.sample_listings_for_audit(spark, root.rstrip("/"), seed=7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    big = approx.sample_listings_for_audit(spark, root, fraction=0.3, seed=7).groupBy("section_ord").count()
    rl = spark.read.parquet(f"{root}/run_listings.parquet")
    last = rl.agg(F.max("run_ts")).first()[0]
    totals = {r["section_ord"]: r["count"] for r in sightings(rl.filter(F.col("run_ts") == last))
              .groupBy("section_ord").count().collect()}
    for r in big.collect():
        expected = 0.3 * totals[r["section_ord"]]
        assert abs(r["count"] - expected) <= 3 * math.sqrt(expected) + 1


def test_top_locations_threshold(spark, root, listings):
    got = {r["location"]: r["approx_rows"] for r in approx.approx_top_locations(spark, root).collect()}
    counts = listings["location"].value_counts(dropna=False)
    n = len(listings)
    for loc, c in counts.items():
        key = None if isinstance(loc, float) and math.isnan(loc) else loc
        if c >= 0.05 * n:
            assert key in got and abs(got[key] - c) <= 0.005 * n
        if c < 0.04 * n:
            assert key not in got


def test_duplicate_candidates_on_made_up_rows(spark, tmp_path):
    base = {c: None for c in RUN_LISTINGS.names}
    base.update(run_ts=pd.Timestamp("2025-01-01 06:00:00").to_pydatetime(), section_ord=0, page_no=1,
                listed="Listed", property_type="villa", bedrooms=3, bathrooms=2, land_size_are=4.0,
                building_size_sqm=200.0, location="Canggu", url="/p", ingest_ts=None)
    rows = [
        {**base, "link_pos": 0, "code": "B2", "title": "Ocean  View  Villa"},
        {**base, "link_pos": 1, "code": "A1", "title": "ocean view villa", "location": " canggu"},
        {**base, "link_pos": 2, "code": "C3", "title": "Ｏcean View Villa"},
        {**base, "link_pos": 3, "code": "D4", "title": "Ocean View Villa", "bedrooms": 4},
        {**base, "link_pos": 4, "code": "E5", "title": "Ocean View Villa", "land_size_are": None},
    ]
    df = spark.createDataFrame([tuple(r[c] for c in RUN_LISTINGS.names) for r in rows], RUN_LISTINGS)
    folder = str(tmp_path)
    df.write.parquet(f"{folder}/run_listings.parquet")
    got = [(r["group_id"], list(r["codes"]), r["n"]) for r in market.duplicate_listing_candidates(spark, folder).collect()]
    assert got == [("A1", ["A1", "B2", "C3"], 3)]


def test_sale_price_model_equals_least_squares(spark, root):
    rl = spark.read.parquet(f"{root}/run_listings.parquet")
    train = models.hedonic_training_set(rl).toPandas()
    locations = sorted(train["location"].unique(), key=lambda s: s.encode("utf-8"))
    x = np.column_stack([np.ones(len(train))] + [train[c].to_numpy(float) for c in models.HEDONIC_FEATURES]
                        + [(train["location"] == loc).to_numpy(float) for loc in locations[1:]])
    y = train["y"].to_numpy(float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    r2 = 1 - ((y - x @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    got = {r["feature"]: r["value"] for r in models.sale_price_model(spark, root).collect()}
    names = ["intercept", *models.HEDONIC_FEATURES, *[f"loc={loc}" for loc in locations[1:]]]
    assert list(got) == names + ["r2"]
    assert np.allclose([got[n] for n in names], beta, atol=1e-6)
    assert math.isclose(got["r2"], r2, abs_tol=1e-9)


def test_time_to_unlist_model_beats_base_rate_on_later_runs(spark, root):
    rl = spark.read.parquet(f"{root}/run_listings.parquet")
    sheet = spark.createDataFrame([], "code string, seq bigint, first_scrape_ts timestamp_ntz")
    last = rl.agg(F.max("run_ts")).first()[0]
    table = models.unlist_feature_table(rl, sheet, last).filter(F.col("label").isNotNull()).toPandas()
    cut = table["run_ts"].quantile(0.7)
    train, test = table[table["run_ts"] <= cut], table[table["run_ts"] > cut]
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    asm = VectorAssembler(inputCols=models.UNLIST_FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="label", regParam=0.01).fit(asm.transform(spark.createDataFrame(train)))
    scored = model.transform(asm.transform(spark.createDataFrame(test))).select("label", "probability").toPandas()
    p = scored["probability"].map(lambda v: float(v[1]))
    base = train["label"].mean()
    log_loss = -np.mean(scored["label"] * np.log(p) + (1 - scored["label"]) * np.log(1 - p))
    base_loss = -np.mean(scored["label"] * np.log(base) + (1 - scored["label"]) * np.log(1 - base))
    assert log_loss < base_loss
    out = models.time_to_unlist_model(spark, root)
    assert out.filter((F.col("p_unlist_30d") < 0) | (F.col("p_unlist_30d") > 1)).count() == 0
