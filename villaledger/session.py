"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "villaledger",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured the way the jobs expect (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and job outputs that every executor can reach.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh temporary folder, because there the
    driver's disk is the whole cluster.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="villaledger-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used after expensive steps (HTML parsing) whose result feeds several
    branches of a plan, so the step neither repeats nor has to be recomputed
    from the raw pages when an executor is lost.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
