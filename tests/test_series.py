"""Series operators on small sample tables made up for the test, checked by hand."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from hostlens.operators import series as sr
from hostlens.schemas import CPU_METRIC, SAMPLE_SCHEMA

T0 = datetime(2026, 5, 4, 0, 0, 1, tzinfo=timezone.utc)  # a tick: second 1 of a minute


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def cpu(instance: str, mode: str, cpu_no: str = "0", job: str = "prometheus") -> dict:
    return {"cpu": cpu_no, "instance": instance, "job": job, "mode": mode}


def samples(spark, rows):
    return spark.createDataFrame(rows, SAMPLE_SCHEMA)


def rates_at(df, tick):
    got = df.where(F.col("eval_ts") == F.lit(tick)).collect()
    return {(r["labels"]["instance"], r["labels"]["mode"]): r["rate"] for r in got}


def test_rate_uses_last_two_samples_in_closed_frame(spark):
    lab = cpu("a:9100", "idle")
    rows = [
        (CPU_METRIC, lab, at(-60), 0.0),  # on the frame's lower edge: included
        (CPU_METRIC, lab, at(-45), 10.0),
        (CPU_METRIC, lab, at(-15), 40.0),
        (CPU_METRIC, lab, at(0), 70.0),  # on the tick: included
        (CPU_METRIC, lab, at(1), 1000.0),  # after the tick: not in this frame
    ]
    got = rates_at(sr.instant_rate(samples(spark, rows)), at(0))
    assert got == {("a:9100", "idle"): pytest.approx(2.0)}


def test_rate_after_counter_reset_is_new_value_over_gap(spark):
    lab = cpu("a:9100", "user")
    rows = [(CPU_METRIC, lab, at(-30), 500.0), (CPU_METRIC, lab, at(-10), 4.0)]
    got = rates_at(sr.instant_rate(samples(spark, rows)), at(0))
    assert got == {("a:9100", "user"): pytest.approx(4.0 / 20.0)}


def test_repeated_time_keeps_largest_value_and_single_sample_gives_no_rate(spark):
    lab = cpu("a:9100", "idle")
    lone = cpu("b:9100", "idle")
    rows = [
        (CPU_METRIC, lab, at(-30), 10.0),
        (CPU_METRIC, lab, at(-30), 10.0),  # exact repeat
        (CPU_METRIC, lab, at(-10), 20.0),
        (CPU_METRIC, lab, at(-10), 30.0),  # same series and time, larger value wins
        (CPU_METRIC, lone, at(-10), 5.0),
    ]
    got = rates_at(sr.instant_rate(samples(spark, rows)), at(0))
    assert got == {("a:9100", "idle"): pytest.approx(1.0)}


def test_other_jobs_are_not_selected(spark):
    rows = [
        (CPU_METRIC, cpu("a:9100", "idle", job="node"), at(-30), 1.0),
        (CPU_METRIC, cpu("a:9100", "idle", job="node"), at(-10), 2.0),
    ]
    assert sr.instant_rate(samples(spark, rows)).count() == 0
    picked = sr.select_series(samples(spark, rows), CPU_METRIC, job="prometheus", mode="idle")
    assert picked.count() == 0


def test_latest_at_ticks_looks_back_five_minutes(spark):
    total = "node_memory_MemTotal_bytes"
    lab = {"instance": "a:9100", "job": "prometheus"}
    rows = [
        (total, lab, at(-400), 1.0),  # older than five minutes at tick 0
        (total, lab, at(-250), 2.0),
        (total, lab, at(-20), 3.0),
        (total, lab, at(-20), 3.5),  # repeat with a larger value
    ]
    got = sr.latest_at_ticks(samples(spark, rows), metrics=[total])
    by_tick = {r["eval_ts"].replace(tzinfo=timezone.utc): r["value"] for r in got.collect()}
    assert by_tick[at(0)] == 3.5
    assert by_tick[at(-120)] == 2.0
    assert by_tick[at(-240)] == 2.0
    assert by_tick[at(-360)] == 1.0
    # the newest sample is at -20 s: still seen at tick +240 s, gone at +300 s
    assert at(240) in by_tick and at(300) not in by_tick


def test_sum_and_avg_by_instance(spark):
    vec = spark.createDataFrame(
        [
            (T0, {"instance": "a", "mode": "idle"}, 1.0),
            (T0, {"instance": "a", "mode": "user"}, 2.0),
            (T0, {"instance": "b", "mode": "idle"}, 4.0),
            (T0, {"mode": "idle"}, 8.0),  # no instance label: grouped under ''
        ],
        "eval_ts timestamp, labels map<string,string>, value double",
    )
    sums = {r["instance"]: r["value"] for r in sr.sum_by(vec).collect()}
    avgs = {r["instance"]: r["value"] for r in sr.avg_by(vec).collect()}
    assert sums == {"a": 3.0, "b": 4.0, "": 8.0}
    assert avgs == {"a": 1.5, "b": 4.0, "": 8.0}


def test_ceil_rounds_to_nine_decimals_first(spark):
    vec = spark.createDataFrame(
        [(T0, {"instance": "a"}, 2.0000000001), (T0, {"instance": "b"}, 2.01), (T0, {"instance": "c"}, 0.0)],
        "eval_ts timestamp, labels map<string,string>, value double",
    )
    got = {r["labels"]["instance"]: r["value"] for r in sr.ceil_values(vec).collect()}
    assert got == {"a": 2.0, "b": 3.0, "c": 0.0}


def test_apply_scalar_both_sides(spark):
    vec = spark.createDataFrame([(T0, {"instance": "a"}, 0.25)], "eval_ts timestamp, labels map<string,string>, value double")
    busy = sr.apply_scalar(sr.apply_scalar(vec, "*", 100.0), "-", 100.0, scalar_left=True)
    assert busy.first()["value"] == pytest.approx(75.0)


def test_attach_labels_skips_instances_with_two_info_sets(spark):
    left = spark.createDataFrame(
        [(T0, {"instance": "a", "job": "p"}, 10.0), (T0, {"instance": "b", "job": "p"}, 20.0)],
        "eval_ts timestamp, labels map<string,string>, value double",
    )
    info = spark.createDataFrame(
        [
            (T0, "a", 1, "host-a", 1.0),
            (T0, "b", 2, "host-b", 1.0),  # renamed host with two info label sets
        ],
        "eval_ts timestamp, instance string, info_sets long, nodename string, info_value double",
    )
    got = sr.attach_labels(left, info).collect()
    assert len(got) == 1
    assert got[0]["labels"] == {"instance": "a", "job": "p", "nodename": "host-a"}
    assert got[0]["value"] == 10.0


def test_combine_vectors_matches_equal_labels(spark):
    """Vector arithmetic joins on tick and labels; an empty label counts as absent."""
    schema = "eval_ts timestamp, labels map<string,string>, value double"
    first, later = at(0), at(60)
    left = [(first, {"a": "1"}, 8.0), (later, {"a": "1"}, 9.0), (first, {"a": "2"}, 1.0), (first, {"a": "3", "b": "x"}, 6.0)]
    right = [(first, {"a": "1", "b": ""}, 2.0), (first, {"a": "3"}, 5.0), (first, {"b": "x", "a": "3"}, 0.0)]
    for op, want in (("-", {("1", 6.0), ("3", 6.0)}), ("/", {("1", 4.0), ("3", None)})):
        got = sr.combine_vectors(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), op).collect()
        assert {(r["labels"]["a"], r["value"]) for r in got} == want and len(got) == 2
