"""Fleet reports against plain Python readings of their inputs."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from hostlens import jobs
from hostlens.schemas import ARRIVAL_SCHEMA, RESPONSE_TABLE_SCHEMA, SAMPLE_SCHEMA
from hostlens.sources.responses import QUERIES

FOLDERS = ["sf0.001", "sf0.01", "odd"]
MINUTE = timedelta(minutes=1)


@pytest.fixture(scope="module", params=FOLDERS)
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def at(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


@pytest.fixture(scope="module")
def rows_by_host(spark, root):
    hosts = defaultdict(list)
    for r in jobs.host_utilization_job(spark, root).collect():
        hosts[r["instance_ip"]].append(r)
    assert hosts
    return hosts


def test_rightsizing(spark, root, rows_by_host):
    got = {r["instance_ip"]: r.asDict() for r in jobs.rightsizing_report_job(spark, root).collect()}
    assert got.keys() == rows_by_host.keys()
    for host, rows in rows_by_host.items():
        newest = max(r["Timestamp"] for r in rows)
        want = {"instance_ip": host, "minutes": len({r["Timestamp"] for r in rows})}
        for kind, given, used, unit in (("cpu", "cpu_allocated_mcores", "cpu_used_mcores", "mcores"), ("mem", "mem_allocated_kibs", "mem_used_kibs", "kibs")):
            values = sorted(r[used] for r in rows)
            want[given] = max(r[given] for r in rows if r["Timestamp"] == newest)
            want[f"{kind}_p95_{unit}"] = p95 = values[-(-len(values) * 19 // 20) - 1]
            want[f"{kind}_peak_{unit}"] = values[-1]
            want[f"{kind}_p95_share"] = p95 / want[given] * 100 if want[given] else None
        assert got[host] == pytest.approx(want)


def test_memory_forecast(spark, root, rows_by_host):
    want = {}
    for host, rows in rows_by_host.items():
        newest = max(at(r["Timestamp"]) for r in rows)
        points = [((at(r["Timestamp"]) - newest).total_seconds(), r["mem_used_kibs"]) for r in rows]
        points = [p for p in points if p[0] >= -3600]
        if min(points)[0] < 0:
            slope, start = np.polyfit(*np.array(points).T, 1)
            given = max(r["mem_allocated_kibs"] for r in rows if at(r["Timestamp"]) == newest)
            want[host] = (f"{newest}", given, start + slope * 14400)
    got = {r["instance_ip"]: r for r in jobs.memory_forecast_job(spark, root).collect()}
    assert got.keys() == want.keys()
    for host, (newest, given, forecast) in want.items():
        r = got[host]
        assert (r["Timestamp"], r["mem_allocated_kibs"]) == (newest, given)
        assert r["forecast_kibs"] == pytest.approx(forecast, rel=1e-6, abs=1)
        assert r["runs_out"] == (r["forecast_kibs"] >= given)


def test_host_inventory(spark, root):
    newest = defaultdict(dict)
    samples = spark.read.schema(SAMPLE_SCHEMA).parquet(os.path.join(root, "samples.parquet"))
    for r in samples.where("metric = 'node_uname_info'").collect():
        labels = sorted((k, v) for k, v in r["labels"].items() if v)
        times = newest[r["labels"].get("instance") or ""]
        times[r["ts"]] = max(times.get(r["ts"], []), labels)
    want = []
    for host, times in newest.items():
        starts = []
        for ts in sorted(times):
            if not starts or times[ts] != starts[-1][1]:
                starts.append((ts, times[ts]))
        ends = [ts for ts, _ in starts[1:]] + [None]
        want += [(host, dict(s).get("nodename", ""), dict(s), ts, end) for (ts, s), end in zip(starts, ends)]
    got = [tuple(r) for r in jobs.host_inventory_job(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert len(want) > len(newest) or not root.endswith("sf0.01")


def test_host_gaps(spark, root, rows_by_host):
    finite = lambda rows, host: {(r[host], r["eval_ts"]) for r in rows if r["value"] is not None and math.isfinite(r["value"])}
    cpu = finite(jobs.cpu_allocated_job(spark, root).collect(), "instance") & finite(jobs.cpu_used_percent_job(spark, root).collect(), "instance")
    memory = {(r["labels"].get("instance", ""), r["eval_ts"]) for r in jobs.combine_vectors_job(spark, root).collect() if math.isfinite(r["value"])}
    infos = defaultdict(int)
    for r in jobs.latest_at_ticks_job(spark, root).where("metric = 'node_uname_info'").collect():
        infos[r["labels"].get("instance", ""), r["eval_ts"]] += 1
    want = set()
    for host, rows in rows_by_host.items():
        reported = {at(r["Timestamp"]) for r in rows}
        tick = min(reported)
        while tick < max(reported):
            if tick not in reported:
                want.add((host, tick, (host, tick) in cpu, (host, tick) in memory, infos[host, tick] == 1))
            tick += MINUTE
    got = [tuple(r) for r in jobs.host_gaps_job(spark, root).collect()]
    assert sorted(got) == sorted(want)
    assert not any(all(r[2:]) for r in got)


def check_late_samples(arrivals: list, got: list) -> int:
    first = {}
    for r in arrivals:
        key = (r["metric"], tuple(sorted(r["labels"].items())), r["ts"])
        first[key] = min(first.get(key, r["received_at"]), r["received_at"])
    newest_before, newest = {}, None
    by_arrival = defaultdict(list)
    for (_, labels, ts), received in first.items():
        by_arrival[received].append((dict(labels).get("instance") or "", ts))
    for received in sorted(by_arrival):
        newest_before[received] = newest
        newest = max(ts for _, ts in [*by_arrival[received], ("", newest or datetime.min)])
    ticks = defaultdict(list)
    for received, samples in by_arrival.items():
        for host, ts in samples:
            tick = ts.replace(second=1, microsecond=0)
            tick += MINUTE if ts > tick else 0 * MINUTE
            ahead = newest_before[received]
            ticks[host, tick].append((ahead - tick).total_seconds() if ahead else -math.inf)
    want = [(host, tick, len(a), sum(x > 30 for x in a), max(0.0, *a)) for (host, tick), a in ticks.items()]
    assert sorted(map(tuple, got)) == sorted(want)
    return sum(w[3] for w in want)


def test_late_samples(spark, root):
    arrivals = spark.read.schema(ARRIVAL_SCHEMA).parquet(os.path.join(root, "arrivals.parquet"))
    assert check_late_samples(arrivals.collect(), jobs.late_samples_job(spark, root).collect()) > 0


def usable(body) -> bool:
    try:
        parsed = json.loads(body)
        return parsed["status"] == "success" and isinstance(parsed["data"]["result"], list)
    except (TypeError, ValueError, KeyError):
        return False


def test_refetch_requests(spark, root):
    made, spans = defaultdict(list), defaultdict(list)
    responses = spark.read.schema(RESPONSE_TABLE_SCHEMA).parquet(os.path.join(root, "scrape_responses.parquet"))
    for r in responses.collect():
        made[r["endpoint"], r["query_name"], r["eval_ts"]].append(r)
        spans[r["endpoint"]].append(r["eval_ts"])
    want = []
    for endpoint, times in spans.items():
        for n in range((max(times) - min(times)) // MINUTE + 1):
            for query in QUERIES:
                key = (endpoint, query, min(times) + n * MINUTE)
                if not any(usable(r["body"]) for r in made[key]):
                    last = max(made[key], key=lambda r: r["response_id"], default=None)
                    want.append((*key, len(made[key]), last and last["http_status"]))
    got = [tuple(r) for r in jobs.refetch_requests_job(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert want or root.endswith("sf0.001")
