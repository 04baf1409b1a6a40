"""Consumer: message envelopes to clean utilization rows, against a plain
Python reading of the same rules over the whole message table."""

from __future__ import annotations

import json
import math
import os
from datetime import datetime, timezone

import pandas as pd
import pytest

from hostlens import jobs
from hostlens.plans.consumer import utilization_from_all_points, utilization_from_messages
from hostlens.schemas import MESSAGE_SCHEMA, UTILIZATION_COLUMNS

from helpers import assert_same_rows

READINGS = [
    ("CpuAllocated", "CpuAllocated"),
    ("CpuUsed", "CpuUsed"),
    ("CpuUsedMilli", "CpuUsedMilli"),
    ("MemoryAllocated", "MemAllocated"),
    ("MemoryUsed", "MemoryUsed"),
    ("MemoryUsedBytes", "MemUsedByte"),
]


def _number(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _text(v):
    return v if isinstance(v, str) else None


def _field(host, name, prefix, part):
    reading = host.get(name)
    return _number(reading.get(f"{prefix}{part}")) if isinstance(reading, dict) else None


def _host_row(host):
    values = {name: _field(host, name, prefix, "Value") for name, prefix in READINGS}
    epoch = _field(host, "CpuAllocated", "CpuAllocated", "Timestamp")
    stamp = None
    if epoch is not None and math.isfinite(epoch):
        stamp = datetime.fromtimestamp(math.floor(epoch), tz=timezone.utc).strftime("%Y-%m-%d %H:%M:%S")

    def scaled(v, f):
        return None if v is None else f(v)

    return (
        _text(host.get("Instance")),
        _text(host.get("NodeName")),
        stamp,
        scaled(values["CpuAllocated"], lambda v: v * 1000),
        values["CpuUsed"],
        values["CpuUsedMilli"],
        scaled(values["MemoryAllocated"], lambda v: v / 1024),
        values["MemoryUsed"],
        scaled(values["MemoryUsedBytes"], lambda v: v / 1024),
    )


def _snapshots(value, all_points):
    try:
        envelope = json.loads(value)
        results = envelope["results"]
        if not all_points:
            yield results[0]["series"][0]["values"][0][2]
            return
        for result in results:
            for series in result.get("series") or []:
                for point in series.get("values") or []:
                    if isinstance(point, list) and len(point) > 2:
                        yield point[2]
    except (TypeError, ValueError, KeyError, IndexError, AttributeError):
        return


def brute_force(values, all_points=False) -> pd.DataFrame:
    rows = set()
    for value in values:
        if value is None:
            continue
        for text in _snapshots(value, all_points):
            try:
                hosts = json.loads(text)["MetricList"]
            except (TypeError, ValueError, KeyError):
                continue
            for host in hosts if isinstance(hosts, list) else []:
                if isinstance(host, dict):
                    row = _host_row(host)
                    if all(v is not None for v in row):
                        rows.add(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row))
    out = [tuple(float("nan") if v == "nan" else v for v in r) for r in rows]
    return pd.DataFrame(out, columns=UTILIZATION_COLUMNS)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("all_points", [False, True])
def test_consumer_matches_plain_python(spark, data_dir, folder, all_points):
    root = os.path.join(data_dir, folder)
    values = pd.read_parquet(os.path.join(root, "messages.parquet"), columns=["value"])["value"].tolist()
    job = jobs.utilization_from_all_points_job if all_points else jobs.utilization_from_messages_job
    got = job(spark, root).toPandas()
    want = brute_force(values, all_points)
    assert len(want) > 0
    assert_same_rows(got, want, UTILIZATION_COLUMNS)


def _reading(prefix, t, v):
    return None if v is None else {f"{prefix}Timestamp": t, f"{prefix}Value": v}


def _host(instance, name, t, cores=2, busy=50.0, milli=1000.0, total=4096.0, used_pct=25.0, used=1024.0):
    return {
        "Instance": instance,
        "NodeName": name,
        "CpuAllocated": _reading("CpuAllocated", t, cores),
        "CpuUsed": _reading("CpuUsed", t, busy),
        "CpuUsedMilli": _reading("CpuUsedMilli", t, milli),
        "MemoryAllocated": _reading("MemAllocated", t, total),
        "MemoryUsed": _reading("MemoryUsed", t, used_pct),
        "MemoryUsedBytes": _reading("MemUsedByte", t, used),
    }


def _envelope(*snapshots):
    points = [["2026-05-04T00:01:01Z", "vm", s] for s in snapshots]
    return json.dumps({"results": [{"statement_id": 0, "series": [{"name": "vm", "columns": ["time", "VM", "vminfo"], "values": points}]}]})


def test_made_up_envelopes_with_broken_parts(spark):
    # Made-up envelopes and snapshots for the test, several deliberately broken.
    t = 1777852861.25
    good = json.dumps({"MetricList": [_host("10.0.0.1:9100", "n1", t), _host("10.0.0.2:9100", "", t)]})
    partial = json.dumps({"MetricList": [_host("10.0.0.3:9100", "n3", t, busy=None), None]})
    second = json.dumps({"MetricList": [_host("10.0.0.4:9100", "n4", t + 60)]})
    values = [
        _envelope(good),
        _envelope(good),  # the same value again at a later offset
        _envelope(partial),
        _envelope(good, second),  # two ticks batched into one envelope
        _envelope('{"MetricList": null}'),
        _envelope(""),
        '{"results": [{"series": []}]}',
        '{"results": []}',
        '{"error": "timeout"}',
        '{"results": [{"series": [{"values": [["t", "vm"',  # cut off mid-way
        "",
        None,
    ]
    records = [("vm", 0, i, datetime(2026, 5, 4, tzinfo=timezone.utc), None, v) for i, v in enumerate(values)]
    messages = spark.createDataFrame(records, MESSAGE_SCHEMA)

    first = utilization_from_messages(messages).toPandas()
    assert sorted(first["instance_ip"]) == ["10.0.0.1:9100", "10.0.0.2:9100"]
    row = first[first["instance_ip"] == "10.0.0.1:9100"].iloc[0]
    assert row["Timestamp"] == "2026-05-04 00:01:01"
    assert row["cpu_allocated_mcores"] == 2000.0
    assert row["mem_allocated_kibs"] == 4.0
    assert row["mem_used_kibs"] == 1.0
    assert first[first["instance_ip"] == "10.0.0.2:9100"].iloc[0]["instance_name"] == ""

    every = utilization_from_all_points(messages).toPandas()
    assert sorted(every["instance_ip"]) == ["10.0.0.1:9100", "10.0.0.2:9100", "10.0.0.4:9100"]
    assert_same_rows(every, brute_force(values, all_points=True), UTILIZATION_COLUMNS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_message_payloads_match_sql(spark, data_dir, folder):
    import duckdb
    from importlib import resources

    root = os.path.join(data_dir, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW messages AS SELECT * FROM read_parquet('{os.path.join(root, 'messages.parquet')}')")
    want = con.execute(resources.files("hostlens.operators").joinpath("message_texts.sql").read_text()).df()
    got = jobs.message_payloads_job(spark, root).toPandas()
    cols = ["topic", "kafka_partition", "kafka_offset", "key", "value"]
    assert list(got.columns) == cols
    norm = lambda df: sorted(
        tuple(None if (isinstance(v, float) and v != v) else v for v in r)
        for r in df[cols].astype(object).itertuples(index=False, name=None)
    )
    assert norm(got) == norm(want)
