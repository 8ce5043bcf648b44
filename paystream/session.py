"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# JSON values in the topics may repeat a key; the last occurrence wins, as in
# the consumers that produced the captured records.
JSON_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **JSON_SETTINGS,
}


def build_session(master: str | None = None, app_name: str = "paystream",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job expects."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for k, v in DEFAULT_SETTINGS.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the JSON readers depend on to an existing session."""
    for k, v in JSON_SETTINGS.items():
        spark.conf.set(k, v)
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; when that is unset, a folder in the
    session's warehouse is used and registered.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without direct access to the context
            base = None
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/paystream-work"
        try:
            spark.sparkContext.setCheckpointDir(base)
        except Exception:  # sessions without direct access to the context
            spark.conf.set("spark.checkpoint.dir", base)
    return base


def new_work_dir(spark: SparkSession, name: str) -> str:
    """The name of a fresh folder under the shared folder for one run; the first write creates it."""
    return shared_dir(spark).rstrip("/") + f"/paystream/{name}-{uuid.uuid4().hex[:12]}"
