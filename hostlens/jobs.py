"""Runnable jobs over a table root.

Each function takes a session and a folder holding the raw tables as
`<table>.parquet` (samples, scrape_responses, messages, arrivals) and returns the job's
result as a DataFrame. Jobs with a sink write into a fresh folder under the
session's checkpoint root and return what they read back from it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.operators import envelopes as env
from hostlens.operators import hosts as hs
from hostlens.operators import metrics as mt
from hostlens.operators import responses as rs
from hostlens.operators import series as sr
from hostlens.plans import capacity_reports, consumer, fleet_reports, load_reports, utilization
from hostlens.schemas import ARRIVAL_SCHEMA, CPU_METRIC, INFO_METRIC, MESSAGE_KEY, MESSAGE_SCHEMA, MEMORY_GAUGES, RESPONSE_TABLE_SCHEMA
from hostlens.sinks.documents import read_documents, write_documents
from hostlens.sinks.points import read_points
from hostlens.sources.samples import ingest_samples, read_sample_store, read_samples
from hostlens.sources.tables import materialize, read_table, scratch_dir, table_path


def _samples(spark: SparkSession, root: str) -> DataFrame:
    return read_samples(spark, table_path(root, "samples"))


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scrape_responses", RESPONSE_TABLE_SCHEMA)


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "messages", MESSAGE_SCHEMA)


# ---- samples: selection, frames, rates, as-of lookups -----------------------


def _saved(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Append rows as documents to a new Parquet folder and read back what it holds."""
    folder = scratch_dir(spark, name)
    write_documents(rows, folder, fmt="parquet")
    return read_documents(spark, folder, fmt="parquet")


def read_samples_job(spark: SparkSession, root: str) -> DataFrame:
    """Every sample row with the declared schema."""
    return _samples(spark, root)


def select_series_job(spark: SparkSession, root: str) -> DataFrame:
    """Idle CPU-time samples of job prometheus."""
    return sr.select_series(_samples(spark, root), CPU_METRIC, job="prometheus", mode="idle")


def trailing_range_job(spark: SparkSession, root: str) -> DataFrame:
    return sr.trailing_range(_samples(spark, root))


def instant_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return sr.instant_rate(_samples(spark, root))


def latest_at_ticks_job(spark: SparkSession, root: str) -> DataFrame:
    return sr.latest_at_ticks(_samples(spark, root))


def sum_by_job(spark: SparkSession, root: str) -> DataFrame:
    return sr.sum_by(instant_rate_job(spark, root), "instance", value="rate")


def avg_by_job(spark: SparkSession, root: str) -> DataFrame:
    idle = instant_rate_job(spark, root).where(F.col("labels").getItem("mode") == F.lit("idle"))
    return sr.avg_by(idle, "instance", value="rate")


def apply_scalar_job(spark: SparkSession, root: str) -> DataFrame:
    """The idle fraction as a busy percent: 100 - v * 100."""
    scaled = sr.apply_scalar(avg_by_job(spark, root), "*", 100.0)
    return sr.apply_scalar(scaled, "-", 100.0, scalar_left=True)


def ceil_values_job(spark: SparkSession, root: str) -> DataFrame:
    return sr.ceil_values(sum_by_job(spark, root))


def combine_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Used memory bytes per label set: MemTotal - (Buffers + Cached + MemFree + Slab)."""
    latest = sr.latest_at_ticks(_samples(spark, root), metrics=MEMORY_GAUGES)
    framed = latest.select("eval_ts", "metric", sr.series_key("labels").alias("series"), "value")
    used = sr.used_memory(framed)
    return used.select("eval_ts", F.map_from_entries("series").alias("labels"), F.col("used").alias("value"))


def attach_labels_job(spark: SparkSession, root: str) -> DataFrame:
    """Used memory bytes with the node name of the host's info series.

    Built from the explicit operators: the per-label-set pivot, the info
    aggregate per instance and the many-to-one join.
    """
    frames = sr.series_frames(_samples(spark, root), gauges=MEMORY_GAUGES + [INFO_METRIC], include_cpu=False)
    used = mt.memory_from_latest(sr.latest_from_frames(frames))
    return used.select("eval_ts", "labels", F.col("bytes").alias("value"))


# ---- named metrics -----------------------------------------------------------


def cpu_allocated_job(spark: SparkSession, root: str) -> DataFrame:
    return mt.cpu_allocated(_samples(spark, root))


def cpu_used_percent_job(spark: SparkSession, root: str) -> DataFrame:
    return mt.cpu_used_percent(_samples(spark, root))


def cpu_used_millicores_job(spark: SparkSession, root: str) -> DataFrame:
    return mt.cpu_used_millicores(_samples(spark, root))


def memory_allocated_job(spark: SparkSession, root: str) -> DataFrame:
    return mt.memory_allocated(_samples(spark, root))


def memory_used_percent_job(spark: SparkSession, root: str) -> DataFrame:
    return mt.memory_used_percent(_samples(spark, root))


def memory_used_bytes_job(spark: SparkSession, root: str) -> DataFrame:
    return mt.memory_used_bytes(_samples(spark, root))


# ---- host records, snapshots and points from samples -------------------------


def assemble_hosts_job(spark: SparkSession, root: str) -> DataFrame:
    return utilization.host_records(_samples(spark, root))


def nest_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    return hs.nest_snapshot(utilization.host_records(_samples(spark, root)))


def encode_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    return hs.encode_snapshots(nest_snapshot_job(spark, root))


def build_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    return utilization.build_snapshots(_samples(spark, root))


def host_utilization_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-host utilization rows appended to a new folder; returns what it holds."""
    return _saved(spark, utilization.host_utilization(_samples(spark, root)), "host-utilization")


def write_points_job(spark: SparkSession, root: str) -> DataFrame:
    """Write one point per tick as text and read the lines back."""
    out = scratch_dir(spark, "points")
    utilization.write_lines(utilization.snapshot_points(build_snapshots_job(spark, root)), out)
    return read_points(spark, out).select("eval_ts", "line")


def write_points_chunked_job(spark: SparkSession, root: str) -> DataFrame:
    """Write points of at most 20 hosts each and read the lines back."""
    out = scratch_dir(spark, "points-chunked")
    utilization.write_lines(utilization.chunked_points(_samples(spark, root), 20), out)
    return read_points(spark, out).select("eval_ts", "chunk", "line")


BACKFILL_START = datetime(2026, 5, 4, 0, 5, tzinfo=timezone.utc)
BACKFILL_END = datetime(2026, 5, 4, 0, 10, tzinfo=timezone.utc)


def backfill_host_utilization_job(spark: SparkSession, root: str) -> DataFrame:
    """Backfill [00:05, 00:10) of the first day into a fresh table."""
    table = scratch_dir(spark, "utilization-table")
    return utilization.backfill_host_utilization(spark, _samples(spark, root), table, BACKFILL_START, BACKFILL_END)


def ingest_samples_job(spark: SparkSession, root: str) -> DataFrame:
    """Store samples partitioned by day and metric, and read the store back."""
    store = scratch_dir(spark, "sample-store")
    ingest_samples(_samples(spark, root), store)
    return read_sample_store(spark, store)


# ---- stored responses ---------------------------------------------------------


def decode_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    return rs.decode_vectors(_responses(spark, root))


def parse_values_job(spark: SparkSession, root: str) -> DataFrame:
    return rs.parse_values(_responses(spark, root))


def to_readings_job(spark: SparkSession, root: str) -> DataFrame:
    vec = rs.decode_vectors(_responses(spark, root)).where(F.col("query_name") == F.lit("mem_used"))
    return hs.to_readings(vec).select(
        "response_id", "pos", "endpoint", "eval_ts", "Instance", "NodeName", "MemoryUsed"
    )


def build_snapshots_from_responses_job(spark: SparkSession, root: str) -> DataFrame:
    return consumer.build_snapshots_from_responses(_responses(spark, root))


def utilization_from_responses_job(spark: SparkSession, root: str) -> DataFrame:
    return consumer.utilization_from_responses(_responses(spark, root))


def collector_points_job(spark: SparkSession, root: str) -> DataFrame:
    """Write each endpoint's per-tick point as text and read the lines back."""
    out = scratch_dir(spark, "collector-points")
    utilization.write_lines(consumer.collector_points(_responses(spark, root)), out)
    return read_points(spark, out, tags=("endpoint",)).select("endpoint", "eval_ts", "line")


# ---- messages -----------------------------------------------------------------


def message_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    return env.message_payloads(_messages(spark, root))


def decode_envelopes_job(spark: SparkSession, root: str) -> DataFrame:
    return env.decode_envelopes(env.message_payloads(_messages(spark, root)))


def extract_payload_job(spark: SparkSession, root: str) -> DataFrame:
    return env.extract_payload(decode_envelopes_job(spark, root))


def extract_all_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    return env.extract_all_payloads(decode_envelopes_job(spark, root))


def decode_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    return env.decode_snapshots(extract_payload_job(spark, root))


def explode_hosts_job(spark: SparkSession, root: str) -> DataFrame:
    return env.explode_hosts(decode_snapshots_job(spark, root))


def format_times_job(spark: SparkSession, root: str) -> DataFrame:
    return env.format_times(explode_hosts_job(spark, root)).select(*MESSAGE_KEY, "pos", "epoch", "Timestamp")


def convert_units_job(spark: SparkSession, root: str) -> DataFrame:
    return env.convert_units(explode_hosts_job(spark, root)).select(
        *MESSAGE_KEY, "pos", "cpu_allocated_mcores", "mem_allocated_kibs", "mem_used_kibs"
    )


def flatten_hosts_job(spark: SparkSession, root: str) -> DataFrame:
    return env.flatten_hosts(explode_hosts_job(spark, root), keep=(*MESSAGE_KEY, "pos"))


def drop_incomplete_job(spark: SparkSession, root: str) -> DataFrame:
    return env.drop_incomplete(flatten_hosts_job(spark, root))


def distinct_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return env.distinct_rows(flatten_hosts_job(spark, root))


def utilization_from_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """Consumer rows appended to a new folder; returns what it holds."""
    return _saved(spark, consumer.utilization_from_messages(_messages(spark, root)), "utilization-from-messages")


def utilization_from_all_points_job(spark: SparkSession, root: str) -> DataFrame:
    """Consumer rows from every envelope point, appended to a new folder."""
    return _saved(spark, consumer.utilization_from_all_points(_messages(spark, root)), "utilization-from-all-points")


def write_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Append the consumer's rows twice to an empty collection and read it back."""
    collection = scratch_dir(spark, "documents")
    rows = consumer.utilization_from_messages(_messages(spark, root))
    for _ in range(2):
        write_documents(rows, collection)
    return read_documents(spark, collection)


def utilization_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Hourly capacity report over the consumer's stored rows."""
    return consumer.utilization_rollup(utilization_from_messages_job(spark, root))


def quarantine_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """Messages without a utilization row, written to a table of their own and read back."""
    table = scratch_dir(spark, "quarantined-messages")
    rows = consumer.quarantined_messages(_messages(spark, root))
    rows.write.parquet(table)
    return spark.read.schema(rows.schema).parquet(table)


# ---- fleet reports --------------------------------------------------------------


def rightsizing_report_job(spark: SparkSession, root: str) -> DataFrame:
    return fleet_reports.rightsizing_report(utilization.host_utilization(_samples(spark, root)))


def memory_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Memory forecast from the stored utilization rows."""
    return fleet_reports.memory_forecast(host_utilization_job(spark, root))


def sustained_load_job(spark: SparkSession, root: str) -> DataFrame:
    return fleet_reports.sustained_load(_samples(spark, root))


def host_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    return fleet_reports.host_inventory(_samples(spark, root))


def host_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return fleet_reports.host_gaps(_samples(spark, root))


def late_samples_job(spark: SparkSession, root: str) -> DataFrame:
    return fleet_reports.late_samples(read_table(spark, root, "arrivals", ARRIVAL_SCHEMA))


def refetch_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return fleet_reports.refetch_requests(_responses(spark, root))


def named_utilization_job(spark: SparkSession, root: str) -> DataFrame:
    """Full utilization history under the names valid at the time."""
    return utilization.named_utilization(_samples(spark, root))


def snapshot_delay_job(spark: SparkSession, root: str) -> DataFrame:
    return consumer.snapshot_delays(_messages(spark, root))


def unusual_load_job(spark: SparkSession, root: str) -> DataFrame:
    return load_reports.unusual_load(_samples(spark, root))


def load_shifts_job(spark: SparkSession, root: str) -> DataFrame:
    return load_reports.load_shifts(_samples(spark, root))


def cpu_time_by_mode_job(spark: SparkSession, root: str) -> DataFrame:
    return capacity_reports.cpu_time_by_mode(_samples(spark, root))


def fleet_capacity_job(spark: SparkSession, root: str) -> DataFrame:
    return capacity_reports.fleet_capacity(utilization.host_utilization(_samples(spark, root)))


def fleet_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Store a summary of each hour's load, and report all periods from the summaries."""
    rows = utilization.host_utilization(_samples(spark, root))
    return capacity_reports.fleet_percentiles(materialize(capacity_reports.hourly_load_summary(rows), "hourly-load"))
