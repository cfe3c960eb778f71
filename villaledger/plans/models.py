"""Models fitted on the listing history with Spark ML.

The training sets are built with DataFrame operations; the fits run as
distributed aggregations (normal equations for least squares, L-BFGS for the
logistic model), so only coefficients reach the driver.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from villaledger.operators.calendar import run_calendar
from villaledger.operators.history import ntz
from villaledger.operators.keys import first_per_key, latest_per_key, sightings
from villaledger.plans.common import latest_run
from villaledger.schema import CRAWL_ORDER
from villaledger.sources import sheet as S
from villaledger.sources.tables import read_table

# The normal-equation solver takes at most 4096 features; more are fitted iteratively.
NORMAL_EQUATION_FEATURES = 4096

HEDONIC_FEATURES = ["log_land", "log_building", "bedrooms", "bathrooms", "pool", "leasehold"]


def hedonic_training_set(run_listings: DataFrame) -> DataFrame:
    """Each code's latest one-time priced sale-villa sighting with complete features."""
    s = sightings(run_listings, columns=["payment_period_usd", "last_price_usd", "land_size_are", "building_size_sqm",
                                         "bedrooms", "bathrooms", "pool", "sale_type", "location"]).filter(
        (F.col("section_ord") == 0) & (F.col("payment_period_usd") == "one time") & (F.col("last_price_usd") > 0)
        & (F.col("land_size_are") > 0) & (F.col("building_size_sqm") > 0)
        & F.col("bedrooms").isNotNull() & F.col("bathrooms").isNotNull() & F.col("pool").isNotNull()
        & F.col("sale_type").isNotNull() & F.col("location").isNotNull())
    latest = latest_per_key(s.select("code", "run_ts", "last_price_usd", "land_size_are", "building_size_sqm",
                                     "bedrooms", "bathrooms", "pool", "sale_type", "location"),
                            ["code"], ["run_ts"])
    return latest.select(
        "code", "location", F.ln("last_price_usd").alias("y"),
        F.ln("land_size_are").alias("log_land"), F.ln("building_size_sqm").alias("log_building"),
        F.col("bedrooms").cast("double").alias("bedrooms"), F.col("bathrooms").cast("double").alias("bathrooms"),
        F.when(F.col("pool") == "yes", 1.0).otherwise(0.0).alias("pool"),
        F.when(F.lower("sale_type") == "leasehold", 1.0).otherwise(0.0).alias("leasehold"))


def sale_price_model(spark: SparkSession, root: str) -> DataFrame:
    """Ordinary least squares of log sale price on log sizes, rooms, pool, tenure
    and location dummies (all locations but the smallest in binary order).
    Rows: one per feature with its coefficient, then ``r2``; none without sales to learn from."""
    train = hedonic_training_set(read_table(spark, root, "run_listings")).cache()
    if train.isEmpty():
        return spark.createDataFrame([], "feature string, value double")
    # In descending order, the dummy that the encoder leaves out is the smallest location's.
    indexer = StringIndexer(inputCol="location", outputCol="location_no", stringOrderType="alphabetDesc").fit(train)
    encoded, features = indexer.transform(train), list(HEDONIC_FEATURES)
    if len(indexer.labels) > 1:
        encoder = OneHotEncoder(inputCol="location_no", outputCol="dummies", dropLast=True)
        encoded, features = encoder.fit(encoded).transform(encoded), [*features, "dummies"]
    cols = HEDONIC_FEATURES + [f"loc={loc}" for loc in indexer.labels[:-1]]
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(encoded)
    solver = "normal" if len(cols) <= NORMAL_EQUATION_FEATURES else "l-bfgs"
    lr = LinearRegression(featuresCol="features", labelCol="y", solver=solver, regParam=0.0, tol=1e-9, maxIter=1000,
                          elasticNetParam=0.0, standardization=solver != "normal", fitIntercept=True)
    model = lr.fit(assembled)
    rows = [("intercept", float(model.intercept))]
    found, own = [(name, float(v)) for name, v in zip(cols, model.coefficients.toArray())], len(HEDONIC_FEATURES)
    rows += found[:own] + sorted(found[own:])
    rows.append(("r2", float(model.summary.r2)))
    train.unpersist()
    return spark.createDataFrame(rows, "feature string, value double")


# Per-sighting features; cumulative counts enter as rates per run seen, so the
# features of later runs stay in the range the model was trained on.
UNLIST_FEATURES = ["log_price", "priced", "is_rent", "is_land", "is_unlisted", "gap_before",
                   "price_change_rate", "return_rate"]


def unlist_feature_table(run_listings: DataFrame, sheet: DataFrame, last_run, horizon_days: int = 30) -> DataFrame:
    """Per sighting: features known at that run, and whether the listing left the
    market within ``horizon_days``, leaving meaning its final disappearance (a
    listing that misses a run and comes back has not left).  The label is null
    when the horizon reaches past the last run."""
    cal = run_calendar(run_listings)
    s = sightings(run_listings.select("run_ts", *CRAWL_ORDER, "code", "listed", "last_price_usd",
                                      "property_type")).join(cal, "run_ts")
    first_sheet = first_per_key(sheet.select("code", "seq", "first_scrape_ts"), ["code"], ["seq"]) \
        .select("code", "first_scrape_ts")
    w = Window.partitionBy("code").orderBy("run_idx")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    prev_price = F.lag("last_price_usd").over(w)
    prev_idx = F.lag("run_idx").over(w)
    feat = (s.join(first_sheet, "code", "left")
             .withColumn("_chg", F.when(prev_price.isNotNull() & (prev_price != F.col("last_price_usd")), 1)
                         .otherwise(0))
             .withColumn("_gap", F.coalesce(F.col("run_idx") - prev_idx - 1, F.lit(0)))
             .withColumn("_first", F.least(F.min("run_ts").over(upto), F.col("first_scrape_ts")))
             .withColumn("price_changes", F.sum("_chg").over(upto).cast("double"))
             .withColumn("returns_so_far", F.sum(F.when(F.col("_gap") > 0, 1).otherwise(0)).over(upto)
                         .cast("double"))
             .withColumn("runs_so_far", F.row_number().over(w).cast("double"))
             .withColumn("_final_idx", F.max("run_idx").over(Window.partitionBy("code"))))
    leave = cal.select((F.col("run_idx") - 1).alias("_final_idx"), F.col("run_ts").alias("_leave_ts"))
    feat = feat.join(leave, "_final_idx", "left").withColumn("_last_run", ntz(last_run))
    horizon = F.col("run_ts") + F.expr(f"INTERVAL {horizon_days} DAYS")
    label = (F.when(horizon > F.col("_last_run"), F.lit(None).cast("double"))
              .when(F.col("_leave_ts").isNotNull() & (F.col("_leave_ts") <= horizon), 1.0).otherwise(0.0))
    return feat.select(
        "code", "run_ts", "property_type", "last_price_usd",
        F.when(F.col("last_price_usd") > 0, F.ln("last_price_usd")).otherwise(0.0).alias("log_price"),
        F.when(F.col("last_price_usd") > 0, 1.0).otherwise(0.0).alias("priced"),
        F.when(F.col("section_ord") == 1, 1.0).otherwise(0.0).alias("is_rent"),
        F.when(F.col("section_ord") == 2, 1.0).otherwise(0.0).alias("is_land"),
        F.when(F.col("listed") == "Unlisted", 1.0).otherwise(0.0).alias("is_unlisted"),
        (F.timestamp_diff("SECOND", F.col("_first"), F.col("run_ts")) / 86400.0).alias("age_days"),
        "runs_so_far", F.col("_gap").cast("double").alias("gap_before"),
        (F.col("price_changes") / F.col("runs_so_far")).alias("price_change_rate"),
        (F.col("returns_so_far") / F.col("runs_so_far")).alias("return_rate"),
        label.alias("label"))


def time_to_unlist_model(spark: SparkSession, root: str, horizon_days: int = 30) -> DataFrame:
    """For each listing of the latest run, the modelled chance that it leaves the
    market within ``horizon_days``; a logistic regression trained on earlier
    sightings whose outcome is already known.  No rows while there are none."""
    rl = read_table(spark, root, "run_listings")
    last = latest_run(rl)
    table = unlist_feature_table(rl, S.typed_sheet(read_table(spark, root, "sheet_history")), last,
                                 horizon_days).cache()
    assembler = VectorAssembler(inputCols=UNLIST_FEATURES, outputCol="features")
    train = assembler.transform(table.filter(F.col("label").isNotNull()))
    if train.isEmpty():
        return spark.createDataFrame([], "code string, as_of_run timestamp_ntz, property_type string, last_price_usd bigint, "
                                         "p_unlist_30d double")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01,
                               standardization=True).fit(train)
    current = assembler.transform(table.filter(F.col("run_ts") == ntz(last)))
    scored = model.transform(current)
    return scored.select("code", F.col("run_ts").alias("as_of_run"), "property_type", "last_price_usd",
                         vector_to_array("probability")[1].alias("p_unlist_30d"))
