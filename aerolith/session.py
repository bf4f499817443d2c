"""Session helpers: a configured local session for tests and tools, and the shared folder."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "aerolith", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the library assumes.

    The session zone is pinned to UTC; AQE is on so shuffle partition counts and join
    strategies are re-planned at run time from real sizes.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster-wide folder named by ``spark.checkpoint.dir``, or None when unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's shared folder; set ``fallback`` only when none is configured."""
    current = shared_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    spark.conf.set("spark.checkpoint.dir", fallback)
    return fallback.rstrip("/")


def unique_path(root: str, name: str) -> str:
    """A fresh sub-path of ``root`` for one run of one job."""
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def strict_sql(spark: SparkSession):
    """Analyse SQL with ANSI semantics, so malformed text fails a cast instead of giving NULL.

    Cast semantics are fixed when a query is analysed, so the setting only needs to hold
    while DataFrames are being built.
    """
    previous = spark.conf.get("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
