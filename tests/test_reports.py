"""Hourly report, quarantined messages and batch previews against a plain reading of the tables."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict

import pytest

from hostlens import jobs
from hostlens.plans.consumer import quarantined_messages
from hostlens.schemas import MESSAGE_SCHEMA, READINGS, UTILIZATION_COLUMNS


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hourly_report(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    values = defaultdict(list)
    for r in jobs.utilization_from_messages_job(spark, root).collect():
        for c in UTILIZATION_COLUMNS[3:]:
            values[r["instance_ip"], r["Timestamp"][:13], c] += [r[c]] if math.isfinite(r[c]) else []
    got = jobs.utilization_rollup_job(spark, root).collect()
    assert len(got) == len({k[:2] for k in values}) > 0
    for r in got:
        for c in UTILIZATION_COLUMNS[3:]:
            v = values[r["instance_ip"], f"{r['hour']:%Y-%m-%d %H}", c]
            want = [min(v), sum(v) / len(v), max(v)] if v else [None] * 3
            assert [r[f"{c}_{n}"] for n in ("min", "mean", "max")] == pytest.approx(want)


def reason(value):
    """Why a message gives no row, read with the json module."""
    if not value:
        return "no_value"
    try:
        envelope = json.loads(value)
    except ValueError:
        return "bad_envelope"
    if not isinstance(envelope, dict):
        return "bad_envelope"
    try:
        text = envelope["results"][0]["series"][0]["values"][0][2]
    except (KeyError, IndexError, TypeError):
        return "no_snapshot"
    if not isinstance(text, str):
        return "no_snapshot"
    try:
        snapshot = json.loads(text)
    except ValueError:
        return "bad_snapshot"
    if not isinstance(snapshot, dict):
        return "bad_snapshot"
    hosts = snapshot.get("MetricList")
    hosts = [h for h in hosts if isinstance(h, dict)] if isinstance(hosts, list) else []
    if not hosts:
        return "no_hosts"
    complete = lambda h: None not in (h.get("Instance"), h.get("NodeName")) and all((h.get(f) or {}).get(f"{p}Value") is not None for f, p, _ in READINGS)
    return None if any(map(complete, hosts)) else "incomplete_hosts"


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_quarantined_messages(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(os.path.join(root, "messages.parquet")).collect()
    key = lambda r: (r["topic"], r["kafka_partition"], r["kafka_offset"])
    want = sorted((*key(m), why) for m in messages if (why := reason(m["value"])))
    assert sorted((*key(r), r["reason"]) for r in jobs.quarantine_messages_job(spark, root).collect()) == want
    assert want or folder == "sf0.001"


def test_made_up_messages(spark):
    cell = lambda c: json.dumps({"results": [{"series": [{"values": [["t", "v", c]]}]}]})
    values = [None, "", " ", "7", "[]", "{", '{"a":1} x', "{}", cell(None), cell(7), cell({"MetricList": []}), cell(""), cell("[1]"), cell("{}"), cell('{"MetricList":[7]}'), cell('{"MetricList":[{}]}'), cell('{"MetricList":7}')]
    df = spark.createDataFrame([("t", 0, i, None, None, v) for i, v in enumerate(values)], MESSAGE_SCHEMA)
    got = {r["kafka_offset"]: r["reason"] for r in quarantined_messages(df).collect()}
    assert got == {i: reason(v) for i, v in enumerate(values)}
