"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session clock (all stored times are UTC instants),
# adaptive execution for runtime coalescing, skew splitting and broadcast conversion.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(app_name: str = "shelfwise", master: str | None = None,
                shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return the active session, creating one with the package defaults if needed."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC; local dates are always derived explicitly."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is the session's checkpoint directory (set at launch with spark.checkpoint.dir).
    When the session has none, a folder under the session's warehouse directory is
    registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
            configured = warehouse.rstrip("/") + "/_shelfwise_checkpoints"
        sc.setCheckpointDir(configured)
        root = sc.getCheckpointDir()
    return root


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint root for one run."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"

