"""Partly odd input keeps its good parts. All bodies, messages and samples here are made up."""

from __future__ import annotations

import json
import math
import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from hostlens.functions import format_epoch, format_utc
from hostlens.operators.envelopes import decode_envelopes, decode_snapshots, explode_hosts, extract_payload
from hostlens.operators.hosts import point_lines
from hostlens.plans.consumer import quarantined_messages, utilization_from_messages, utilization_rollup
from hostlens.plans.utilization import backfill_host_utilization, host_utilization
from hostlens.schemas import MESSAGE_SCHEMA, READINGS, SAMPLE_SCHEMA, UTILIZATION_COLUMNS, UTILIZATION_SCHEMA
from hostlens.sinks.points import read_points
from hostlens.sources.samples import ingest_samples, read_sample_store, read_samples
from hostlens.sources.tables import scratch_dir
from hostlens.streaming.collector import closed_frames

from helpers import assert_same_rows


def test_times_far_ahead_and_repeated_hours(spark):
    df = spark.createDataFrame([(1777852861000.0,), (0.5,), (-0.5,), (float("nan"),), (1e300,)], "e double")
    got = [r[0] for r in df.select(format_epoch("e")).collect()]
    assert got[0] is not None and got[1:] == ["1970-01-01 00:00:00", "1969-12-31 23:59:59", None, None]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.range(2).select(format_utc(F.timestamp_seconds(F.lit(1762061400) + F.col("id") * 3600)))
        assert [r[0] for r in times.collect()] == ["2025-11-02 05:30:00", "2025-11-02 06:30:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_good_hosts_of_an_odd_snapshot_stay(spark):
    host = {"Instance": "a:1", "NodeName": "a", "CpuAllocated": {"CpuAllocatedTimestamp": 1.5, "CpuAllocatedValue": 2}}
    df = spark.createDataFrame([(1, json.dumps({"MetricList": [host, 7, host]})), (2, json.dumps({"MetricList": [host]}) + "x")], "id int, payload string")
    rows = explode_hosts(decode_snapshots(df)).collect()
    assert [(r["id"], r["pos"], r["Instance"], r["CpuAllocated"]["CpuAllocatedValue"]) for r in rows] == [(1, 0, "a:1", 2.0), (1, 2, "a:1", 2.0)]
    values = ['{"results":[{"series":[]}]}', '{"results":[{"series":[]}]} tail', "[1]", "7"]
    messages = spark.createDataFrame([("t", 0, i, None, None, v) for i, v in enumerate(values)], MESSAGE_SCHEMA)
    assert [r["results"] is not None for r in decode_envelopes(messages).orderBy("kafka_offset").collect()] == [True, False, False, False]


def test_tags_keep_backslashes(spark, tmp_path):
    tags = ["a b,c=d", "back\\slash", "plain:9090"]
    df = spark.createDataFrame([(t, '{"x": "q\\"\\\\"}', datetime(2026, 5, 4)) for t in tags], "endpoint string, snapshot string, eval_ts timestamp")
    df.select(point_lines(df, tag_columns=("endpoint",))).write.text(f"{tmp_path}/lines")
    rows = read_points(spark, f"{tmp_path}/lines", tags=("endpoint",)).collect()
    assert sorted(r["endpoint"] for r in rows) == sorted(tags)
    assert any(",endpoint=back\\slash " in r["line"] for r in rows)


def test_store_keeps_empty_metric_names(spark, tmp_path):
    samples = spark.createDataFrame([("", {"a": "b"}, datetime(2026, 5, 4), 1.0)], "metric string, labels map<string,string>, ts timestamp, value double")
    ingest_samples(samples.select(*SAMPLE_SCHEMA.names), f"{tmp_path}/store")
    assert read_sample_store(spark, f"{tmp_path}/store").first()["metric"] == ""


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_backfill_clears_minutes_that_lost_their_rows(spark, data_dir, zone):
    samples = read_samples(spark, os.path.join(data_dir, "sf0.001", "samples.parquet"))
    start = datetime(2026, 5, 4, 0, 5, tzinfo=timezone.utc)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        table = scratch_dir(spark, "backfill-clears")
        first = backfill_host_utilization(spark, samples, table, start, start + timedelta(minutes=4)).toPandas()
        gone = samples.where(F.col("ts") < F.lit(start))
        later = backfill_host_utilization(spark, gone, table, start, start + timedelta(minutes=4)).toPandas()
        want = host_utilization(gone).where("Timestamp >= '2026-05-04 00:05:00' and Timestamp < '2026-05-04 00:09:00'").toPandas()
        assert len(first) > len(later) or len(first) == len(later) > 0
        assert_same_rows(later, want, UTILIZATION_COLUMNS)
        nothing = backfill_host_utilization(spark, samples.limit(0), table, start, start + timedelta(minutes=4))
        assert nothing.count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_any_sample_moves_the_watermark(spark, tmp_path):
    """Ticks close once the newest sample is late enough, whatever its metric."""
    cpu = {"instance": "a:1", "job": "prometheus", "mode": "idle", "cpu": "0"}
    start = datetime(2026, 5, 4)
    rows = [("node_cpu_seconds_total", cpu, start + timedelta(seconds=15 * i), float(i)) for i in range(9)]
    rows.append(("node_load1", {"instance": "a:1"}, start + timedelta(minutes=20), 1.0))
    samples = spark.createDataFrame(rows, "metric string, labels map<string,string>, ts timestamp, value double")
    samples.select(*SAMPLE_SCHEMA.names).write.parquet(f"{tmp_path}/in")
    query = (
        closed_frames(read_samples(spark, f"{tmp_path}/in", streaming=True))
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{tmp_path}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{tmp_path}/out")
    )
    query.awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3


def test_only_valid_json_counts(spark):
    host = {"Instance": "a:1", "NodeName": "a"} | {f: {f"{p}Timestamp": 1.5, f"{p}Value": 2} for f, p, _ in READINGS}

    def message(*hosts):
        return json.dumps({"results": [{"series": [{"name": "n", "values": [["t", "v", json.dumps({"MetricList": list(hosts)})]]}]}]})

    good = message(host)
    numbered = message(host | {"Instance": 5}, host | {"NodeName": True})
    values = [good, good.replace('{"results"', "{'results'"), good.replace('\\"MetricList\\"', "'MetricList'"), numbered, good.replace('"n"', "7")]
    df = spark.createDataFrame([("t", 0, i, None, None, v) for i, v in enumerate(values)], MESSAGE_SCHEMA)
    names = {r["kafka_offset"]: r["results"] and r["results"][0]["series"][0]["name"] for r in decode_envelopes(df).collect()}
    assert names == {0: "n", 1: None, 2: "n", 3: "n", 4: None}
    hosts = explode_hosts(decode_snapshots(extract_payload(decode_envelopes(df)))).collect()
    assert sorted((r["kafka_offset"], r["Instance"], r["NodeName"]) for r in hosts if r["kafka_offset"] != 3) == [(0, "a:1", "a"), (4, "a:1", "a")]
    assert [(r["Instance"], r["NodeName"]) for r in hosts if r["kafka_offset"] == 3] == [(None, "a"), ("a:1", None)]
    assert utilization_from_messages(df).count() == 1
    reasons = {r["kafka_offset"]: r["reason"] for r in quarantined_messages(df).collect()}
    assert reasons == {1: "bad_envelope", 2: "bad_snapshot", 3: "incomplete_hosts"}


def test_a_set_aside_message_gives_no_row(spark):
    readings = {f: {f"{p}Timestamp": 1.5, f"{p}Value": math.nan} for f, p, _ in READINGS}
    snapshot = json.dumps({"MetricList": [{"Instance": "a:1", "NodeName": "a"} | readings]})
    value = json.dumps({"took": math.nan, "results": [{"series": [{"values": [["t", "v", snapshot]]}]}]})
    df = spark.createDataFrame([("t", 0, 0, None, None, value)], MESSAGE_SCHEMA)
    assert (utilization_from_messages(df).count(), quarantined_messages(df).count()) == (1, 0)


def test_hours_are_utc_in_every_session(spark):
    rows = spark.createDataFrame([("h", "n", f"2026-11-01 0{h}:30:00", *[float(h)] * 6) for h in range(4, 9)], UTILIZATION_SCHEMA)
    seconds = F.unix_seconds("hour").alias("hour")
    want = sorted(map(tuple, utilization_rollup(rows).withColumn("hour", seconds).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(map(tuple, utilization_rollup(rows).withColumn("hour", seconds).collect())) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(want) == 5
