"""End-to-end jobs over raw samples: per-host utilization rows, fleet
snapshots, line-protocol export and range backfills.

All of them start from `series_frames`, the one aggregate that shuffles raw
samples; everything after it works on one row per series and tick, and then
on one row per host and tick.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlens.operators.envelopes import utilization_rows
from hostlens.operators.hosts import encode_snapshots, hosts_from_figures, hosts_from_frames, nest_chunks, nest_snapshot, point_lines
from hostlens.operators.metrics import instance_figures
from hostlens.operators.series import LOOKBACK_S, series_frames
from hostlens.plans.fleet_reports import host_inventory
from hostlens.schemas import MEMORY_GAUGES, UTILIZATION_COLUMNS, UTILIZATION_SCHEMA
from hostlens.sources.tables import scratch_dir


def host_records(samples: DataFrame, job: str = "prometheus") -> DataFrame:
    """Host records (Instance, NodeName, six readings) per tick, from raw samples."""
    return hosts_from_frames(series_frames(samples, job=job))


def host_utilization(samples: DataFrame, job: str = "prometheus") -> DataFrame:
    """Per host and minute tick: CPU and memory allocated and used.

    Rows lacking any reading, or holding NaN or infinite values, are dropped;
    duplicates are removed. Equal to decoding the encoded snapshots of
    `build_snapshots`, without the JSON hop.
    """
    return utilization_rows(host_records(samples, job))


def named_utilization(samples: DataFrame, job: str = "prometheus") -> DataFrame:
    """Utilization rows of every host, each with the node name valid at that minute.

    `host_utilization` drops a host for as long as two names, or none, are among
    its newest samples. Here the host's name history decides: the name is that
    of its newest info sample up to the tick, however old, and '' before the first.
    """
    figures = instance_figures(series_frames(samples, job=job, gauges=MEMORY_GAUGES)).drop("infos", "info")
    changes = host_inventory(samples).select("instance", F.col("valid_from").alias("eval_ts"), "nodename")
    # Changes and minutes in one order by time: each minute takes the last name before it.
    history = figures.unionByName(changes.withColumn("is_change", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("instance").orderBy("eval_ts")
    name = F.coalesce(F.last("nodename", ignorenulls=True).over(so_far), F.lit(""))
    named = history.withColumn("name", name).where(F.col("is_change").isNull())
    series = F.array(F.struct(F.lit("nodename").alias("key"), F.col("name").alias("value")))
    info = F.struct(series.alias("series"), F.lit(1.0).alias("value"))
    return utilization_rows(hosts_from_figures(named.select("*", F.lit(1).alias("infos"), info.alias("info"))))


def build_snapshots(samples: DataFrame, job: str = "prometheus") -> DataFrame:
    """One JSON fleet snapshot per tick with at least one host."""
    return encode_snapshots(nest_snapshot(host_records(samples, job)))


def snapshot_points(snapshots: DataFrame) -> DataFrame:
    """Line-protocol points of fleet snapshots, stamped with the tick."""
    return snapshots.select("eval_ts", point_lines(snapshots).alias("line"))


def chunked_points(samples: DataFrame, max_hosts: int = 20, job: str = "prometheus") -> DataFrame:
    """Points of at most `max_hosts` records each; chunk c is stamped tick + c ns."""
    nested = encode_snapshots(nest_chunks(host_records(samples, job), max_hosts), keys=("eval_ts", "chunk"))
    return nested.select("eval_ts", "chunk", point_lines(nested, offset_ns="chunk").alias("line"))


def write_lines(points: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write points as text files, one point per line."""
    points.select("line").write.mode(mode).text(path)


_STORED_SCHEMA = T.StructType([*UTILIZATION_SCHEMA.fields, T.StructField("dt", T.DateType())])


def _utc_text(at: datetime) -> str:
    return at.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def _in_range(start: datetime, end: datetime) -> Column:
    """Rows whose tick lies in [start, end), compared as UTC text in any session zone."""
    return (F.col("Timestamp") >= F.lit(_utc_text(start))) & (F.col("Timestamp") < F.lit(_utc_text(end)))


def backfill_host_utilization(
    spark: SparkSession,
    samples: DataFrame,
    table: str,
    start: datetime,
    end: datetime,
    job: str = "prometheus",
) -> DataFrame:
    """Recompute utilization for ticks in [start, end) and replace them in `table`.

    Samples are read from `start - 5 minutes` (the longest look-back) up to
    `end`, so each row equals the row of a whole-history run. The table is
    partitioned by tick date. Each day that the range touches is rewritten
    from its stored rows outside the range and the new ones, so minutes that
    have no rows any more are cleared, and a re-run changes nothing. The new
    days are complete in scratch space before one write replaces the stored ones;
    one job at a time may write a day. Returns the stored rows of the range.
    """
    lo = start - timedelta(seconds=LOOKBACK_S)
    window = samples.where((F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(end)))
    staged = scratch_dir(spark, "utilization-backfill")
    new = host_utilization(window, job).where(_in_range(start, end))
    stored = _stored_days(spark, table, start, end)
    kept = new if stored is None else new.unionByName(stored.where(~_in_range(start, end)).select(*UTILIZATION_COLUMNS))
    kept.withColumn("dt", F.to_date(F.substring("Timestamp", 1, 10))).write.partitionBy("dt").parquet(staged)
    rows = spark.read.schema(_STORED_SCHEMA).parquet(staged)
    rows.write.partitionBy("dt").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table)
    # A day left without rows is not part of that write.
    filled = {r["dt"] for r in rows.select("dt").distinct().collect()}
    for day in _days(start, end):
        if day not in filled:
            rows.limit(0).drop("dt").write.mode("overwrite").parquet(f"{table}/dt={day}")
    return read_utilization_range(spark, table, start, end)


def _days(start: datetime, end: datetime) -> list[date]:
    first, last = (at.astimezone(timezone.utc) for at in (start, end - timedelta(microseconds=1)))
    return [first.date() + timedelta(days=n) for n in range((last.date() - first.date()).days + 1)]


def _stored_days(spark: SparkSession, table: str, start: datetime, end: datetime) -> DataFrame | None:
    """Stored rows of all days that the range touches; None before the first backfill."""
    try:
        return spark.read.schema(_STORED_SCHEMA).parquet(table).where(F.col("dt").isin(_days(start, end)))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_utilization_range(spark: SparkSession, table: str, start: datetime, end: datetime) -> DataFrame:
    """Stored utilization rows with tick in [start, end); reads only their days."""
    stored = spark.read.schema(_STORED_SCHEMA).parquet(table)
    return stored.where(F.col("dt").isin(_days(start, end)) & _in_range(start, end)).select(*UTILIZATION_COLUMNS)


__all__ = [
    "backfill_host_utilization",
    "build_snapshots",
    "chunked_points",
    "host_records",
    "host_utilization",
    "named_utilization",
    "read_utilization_range",
    "snapshot_points",
    "write_lines",
]
