"""A Spark session configured the way the jobs expect."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "hostlens", **conf: str) -> SparkSession:
    """Session with UTC time, adaptive execution and skew handling on.

    Times in the data and in all text output are UTC; the session zone is
    pinned so that window and date arithmetic agree with it. Streaming state
    (one small row per series and open tick frame in the collector) is kept
    in RocksDB, off the JVM heap, so a large fleet does not grow executor
    heaps. Any setting can be overridden through `conf`.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
