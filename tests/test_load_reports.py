"""Reports on load, capacity, names and delivery against plain Python readings of their inputs."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from itertools import combinations
from statistics import mean, median

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hostlens import jobs
from hostlens.plans.capacity_reports import cpu_time_by_mode, fleet_capacity, fleet_percentiles, hourly_load_summary
from hostlens.plans.consumer import snapshot_delays
from hostlens.plans.load_reports import split_levels
from hostlens.plans.utilization import host_utilization, named_utilization
from hostlens.schemas import CPU_METRIC, INFO_METRIC, MEMORY_GAUGES, MESSAGE_SCHEMA, SAMPLE_SCHEMA, UTILIZATION_COLUMNS, UTILIZATION_SCHEMA

FOLDERS = ["sf0.001", "sf0.01", "odd"]
MINUTE = timedelta(minutes=1)
START = datetime(2026, 1, 1)


@pytest.fixture(scope="module", params=FOLDERS)
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def busy(spark, root):
    hosts = defaultdict(dict)
    for r in jobs.cpu_used_percent_job(spark, root).collect():
        if math.isfinite(r["value"]):
            hosts[r["instance"]][r["eval_ts"]] = r["value"]
    assert hosts
    return hosts


@pytest.fixture(scope="module")
def utilization(spark, root):
    return jobs.host_utilization_job(spark, root).collect()


def test_unusual_load(spark, root, busy):
    want = {}
    for host, values in busy.items():
        for hour in {at.hour for at in values}:
            same = {at: v for at, v in values.items() if at.hour == hour}
            usual = median(same.values())
            spread = median(abs(v - usual) for v in same.values())
            want |= {(host, at): (v, usual, spread) for at, v in same.items() if abs(v - usual) > max(5 * spread, 1)}
    got = {(r["instance"], r["eval_ts"]): tuple(r)[2:] for r in jobs.unusual_load_job(spark, root).collect()}
    assert got.keys() == want.keys() and (want or root.endswith("sf0.001"))
    assert all(got[key] == pytest.approx(want[key]) for key in want)


def split_cost(levels, starts, penalty):
    parts = [levels[a:b] for a, b in zip(starts, [*starts[1:], len(levels)])]
    return sum(sum((x - mean(p)) ** 2 for x in p) for p in parts) + penalty * (len(starts) - 1)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from([0.0, 3.0, 10.0, 12.5, 40.0, 90.0]), min_size=1, max_size=9))
def test_no_split_is_cheaper(levels):
    steps = [(a - b) ** 2 for a, b in zip(levels, levels[1:])]
    penalty = max(100.0, 3 * mean(steps) / 2 * math.log(len(levels))) if steps else 100.0
    every = [[0, *changes] for n in range(len(levels)) for changes in combinations(range(1, len(levels)), n)]
    costs = {tuple(s): split_cost(levels, s, penalty) for s in every}
    cheapest = [s for s in every if costs[tuple(s)] <= min(costs.values()) + 1e-6]
    found = split_levels(np.array(levels))
    assert found in cheapest and len(found) == min(map(len, cheapest))


def test_a_long_history_is_split_where_it_changes():
    noise = np.random.default_rng(3).normal(0, 2, 35_000)
    levels = noise + np.repeat([20.0, 60.0, 35.0], [10_000, 15_000, 10_000])
    assert split_levels(levels) == [0, 10_000, 25_000]


def test_load_shifts(spark, root, busy):
    want = {}
    for host, values in busy.items():
        quarters = defaultdict(list)
        for at, v in values.items():
            quarters[at.replace(minute=at.minute // 15 * 15, second=0)].append(v)
        times = sorted(quarters)
        levels = [median(quarters[t]) for t in times]
        starts, before = split_levels(np.array(levels)), None
        for a, b in zip(starts, [*starts[1:], len(levels)]):
            level = mean(levels[a:b])
            want[host, times[a]] = (times[b - 1] + 15 * MINUTE, level, None if before is None else level - before)
            before = level
    got = {(r["instance"], r["start_ts"]): tuple(r)[2:] for r in jobs.load_shifts_job(spark, root).collect()}
    assert got.keys() == want.keys()
    for key, (end, level, shift) in want.items():
        assert got[key] == (end, pytest.approx(level), shift if shift is None else pytest.approx(shift))


def test_cpu_time_by_mode(spark, root):
    series = defaultdict(dict)
    samples = spark.read.schema(SAMPLE_SCHEMA).parquet(os.path.join(root, "samples.parquet"))
    for r in samples.where(F.col("metric") == CPU_METRIC).collect():
        if r["labels"].get("job") == "prometheus" and math.isfinite(r["value"]):
            times = series[tuple(sorted((k, v) for k, v in r["labels"].items() if v))]
            times[r["ts"]] = max(r["value"], times.get(r["ts"], -math.inf))
    spent = defaultdict(float)
    for labels, times in series.items():
        ordered = sorted(times)
        for a, b in zip(ordered, ordered[1:]):
            v1, v2 = times[a], times[b]
            key = (dict(labels).get("instance", ""), b.replace(minute=0, second=0, microsecond=0), dict(labels).get("mode", ""))
            spent[key] += v2 if v2 < v1 / 2 else max(v2 - v1, 0)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.cpu_time_by_mode_job(spark, root).collect()}
    assert got.keys() == spent.keys() and spent
    for (host, hour, mode), seconds in spent.items():
        total = sum(v for (h, t, _), v in spent.items() if (h, t) == (host, hour)) if len(spent) < 2000 else None
        assert got[host, hour, mode][0] == pytest.approx(seconds, abs=1e-6)
        if total:
            assert got[host, hour, mode][1] == pytest.approx(seconds / total * 100)


def test_cpu_time_is_sorted_once_in_partitions_of_their_own(spark, data_dir, capsys):
    """Merged partitions would hold rows whose size shows only after the shuffle."""
    jobs.cpu_time_by_mode_job(spark, os.path.join(data_dir, "sf0.001")).explain()
    plan = capsys.readouterr().out
    assert "REPARTITION_BY_NUM" in plan and plan.count("Sort [series") == 1


def test_the_greatest_of_several_values_at_one_time_counts(spark):
    labels = {"instance": "a:1", "job": "prometheus", "mode": "idle"}
    values = [(0, 100.0), (1, 10.0), (1, 130.0), (1, 120.0), (2, 140.0), (2, 135.0)]
    rows = [(CPU_METRIC, labels, START + i * MINUTE, v) for i, v in values]
    (r,) = cpu_time_by_mode(spark.createDataFrame(rows, SAMPLE_SCHEMA)).collect()
    assert r["cpu_seconds"] == 30 + 10


def test_a_counter_that_falls(spark):
    labels = {"instance": "a:1", "job": "prometheus", "mode": "idle"}
    rows = [(CPU_METRIC, labels, START + i * MINUTE, v) for i, v in enumerate([100.0, 90.0, 95.0, 20.0, math.nan, 25.0])]
    (r,) = cpu_time_by_mode(spark.createDataFrame(rows, SAMPLE_SCHEMA)).collect()
    assert (r["cpu_seconds"], r["share_perc"]) == (5 + 20 + 5, 100.0)


def test_fleet_capacity(spark, root, utilization):
    hours = defaultdict(list)
    for r in utilization:
        hours[datetime.strptime(r["Timestamp"][:13], "%Y-%m-%d %H")].append(r)
    got = {r["hour"]: tuple(r)[1:] for r in fleet_capacity(spark.createDataFrame(utilization, UTILIZATION_SCHEMA)).collect()}
    assert got.keys() == hours.keys()
    for hour, rows in hours.items():
        hosts = {r["instance_ip"] for r in rows}
        want = [len(hosts)]
        for given_, used in (("cpu_allocated_mcores", "cpu_used_mcores"), ("mem_allocated_kibs", "mem_used_kibs")):
            totals = {column: defaultdict(lambda: defaultdict(float)) for column in (given_, used)}
            for r in rows:
                for column, minutes in totals.items():
                    minutes[r["Timestamp"]][r["instance_ip"]] = max(r[column], minutes[r["Timestamp"]][r["instance_ip"]])
            want += [max(sum(m.values()) for m in totals[column].values()) for column in (given_, used)]
            want.append(sum(max(r[used] for r in rows if r["instance_ip"] == h) for h in hosts))
        assert got[hour] == pytest.approx(tuple(want))


def test_fleet_percentiles(spark):
    rng = np.random.default_rng(1)
    times = [START + timedelta(days=int(d), hours=int(h)) for d, h in zip(rng.integers(0, 60, 6000), rng.integers(0, 24, 6000))]
    rows = [("h", "n", f"{t}", 1.0, float(c), 1.0, 1.0, float(m), 1.0) for t, c, m in zip(times, rng.exponential(20, 6000), rng.uniform(0, 9, 6000))]
    summaries = hourly_load_summary(spark.createDataFrame(rows, UTILIZATION_SCHEMA))
    got = fleet_percentiles(summaries).collect()
    assert {p: sum(r["host_minutes"] for r in got if r["period"] == p) for p in ("hour", "day", "month")} == dict.fromkeys(("hour", "day", "month"), 6000)
    cut = {"hour": 13, "day": 10, "month": 7}
    for r in got:
        inside = [row for row in rows if row[2][: cut[r["period"]]] == f"{r['start']}"[: cut[r["period"]]]]
        assert len(inside) == r["host_minutes"]
        for column, name in ((4, "cpu"), (7, "mem")):
            values = sorted(row[column] for row in inside)
            for p in (50, 95, 99):
                low, high = (values[min(max(math.ceil(len(values) * q / 100) - 1, 0), len(values) - 1)] for q in (p - 1, p + 1))
                assert low <= r[f"{name}_perc_p{p}"] <= high


def test_named_utilization(spark, root, utilization):
    got = {tuple(r) for r in jobs.named_utilization_job(spark, root).collect()}
    names = defaultdict(list)
    for r in jobs.host_inventory_job(spark, root).collect():
        names[r["instance"]].append(r)
    for row in got:
        at = datetime.strptime(row[2], "%Y-%m-%d %H:%M:%S")
        valid = [n["nodename"] for n in names[row[0]] if n["valid_from"] <= at and (n["valid_to"] is None or at < n["valid_to"])]
        assert row[1] == (valid or [""])[0]
    keys = [(r[0], r[2]) for r in got]
    assert len(keys) == len(set(keys)) >= len(utilization)
    # Memory is left out: in `odd`, info samples have values other than 1, which only host_utilization multiplies by.
    assert {(*r[:3], *(round(v, 3) for v in tuple(r)[3:6])) for r in utilization} <= {(*r[:3], *(round(v, 3) for v in r[3:6])) for r in got}


def test_no_minute_is_lost_to_a_rename(spark):
    labels, rows = {"instance": "a:1", "job": "prometheus"}, []
    for minute in range(20):
        at = START + minute * MINUTE
        rows += [(CPU_METRIC, labels | {"mode": "idle"}, at + timedelta(seconds=s), minute * 30.0 + s / 2) for s in (0, 30)]
        rows += [(m, labels, at, 4096.0) for m in MEMORY_GAUGES]
        if 2 <= minute < 10:
            rows.append((INFO_METRIC, labels | {"nodename": "old" if minute < 6 else "new"}, at, 1.0))
    samples = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    names = [r["instance_name"] for r in named_utilization(samples).orderBy("Timestamp").collect()]
    assert names == [""] + ["old"] * 4 + ["new"] * 14
    assert host_utilization(samples).count() < 12


def check_delays(messages, got):
    seen, copies = {}, defaultdict(set)
    for m in messages:
        try:
            results = json.loads(m["value"])["results"]
        except (TypeError, ValueError, KeyError):
            continue
        for point in (p for r in results or [] for s in r.get("series") or [] for p in s.get("values") or []):
            try:
                hosts = json.loads(point[2])["MetricList"]
                time = datetime.fromisoformat(point[0]).astimezone(timezone.utc).replace(tzinfo=None)
            except (TypeError, ValueError, KeyError, IndexError):
                continue
            if point[1] is not None and any(isinstance(h, dict) for h in hosts or []):
                key = (point[1], (time - timedelta(seconds=1)).replace(second=1, microsecond=0))
                seen[key] = min(seen.get(key, m["kafka_ts"]), m["kafka_ts"])
                copies[key].add((m["topic"], m["kafka_partition"], m["kafka_offset"]))
    want = set()
    for fleet in {f for f, _ in seen}:
        ticks = [t for f, t in seen if f == fleet]
        tick = min(ticks)
        while tick <= max(ticks):
            at = seen.get((fleet, tick))
            want.add((fleet, tick, at, at and (at - tick).total_seconds(), len(copies[fleet, tick])))
            tick += MINUTE
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    return want


def test_snapshot_delays(spark, root):
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(os.path.join(root, "messages.parquet"))
    assert check_delays(messages.collect(), jobs.snapshot_delay_job(spark, root).collect())


def test_ticks_that_never_arrived(spark):
    """Points made up for the test: two ticks with a gap, a repeat, and points that carry none."""
    full, empty = json.dumps({"MetricList": [{}]}), json.dumps({"MetricList": ["{}", None]})
    points = [("2026-01-01T00:00:01Z", "f", full), ("2026-01-01T01:03:00.5+01:00", "f", full), ("2026-01-01T00:09:00Z", "f", empty), ("soon", "f", full), ("2026-01-01T00:09:00Z", None, full)]
    value = lambda p: json.dumps({"results": [{"series": [{"values": [list(p)]}]}]})
    rows = [("t", 0, i, START + (i + 1) * MINUTE, None, value(p)) for i, p in enumerate([*points, points[0]])]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    want = check_delays(df.collect(), snapshot_delays(df).collect())
    assert sorted(w[4] for w in want) == [0, 1, 2]


def test_reports_on_empty_tables(spark):
    rows = spark.createDataFrame([], UTILIZATION_SCHEMA)
    assert fleet_capacity(rows).count() == fleet_percentiles(hourly_load_summary(rows)).count() == 0
    assert named_utilization(spark.createDataFrame([], SAMPLE_SCHEMA)).columns == UTILIZATION_COLUMNS
