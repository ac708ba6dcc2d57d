"""Spark session settings and shared scratch locations.

Jobs that write intermediate tables, snapshots or streaming checkpoints put
them under the cluster's shared checkpoint folder, read from the session's
``spark.checkpoint.dir`` setting, so that they survive the loss of an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "hostelry",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs rely on (UTC, AQE, Arrow)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the
    context with ``setCheckpointDir``); fails when neither is set."""
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = current.get() if current.isDefined() else None
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set: jobs need a shared folder for "
            "checkpoints and snapshots")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the session's shared folder, when set."""
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if root and spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)


def fresh_location(spark: SparkSession, purpose: str) -> str:
    """A new, never-used folder under the shared checkpoint folder."""
    ensure_checkpoint_dir(spark)
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back:
    later steps neither repeat its work nor depend on the executors that did it."""
    location = fresh_location(df.sparkSession, purpose)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
