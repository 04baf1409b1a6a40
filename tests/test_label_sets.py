"""One instance with thousands of memory label sets takes about as long as one with few."""

from __future__ import annotations

import time
from datetime import datetime

from hostlens.operators.metrics import memory_used_bytes
from hostlens.schemas import INFO_METRIC, MEMORY_GAUGES, SAMPLE_SCHEMA

AT = datetime(2026, 5, 4, 0, 0, 30)


def one_instance(spark, label_sets):
    rows = [(INFO_METRIC, {"instance": "a:1", "nodename": "a"}, AT, 1.0)]
    rows += [(g, {"instance": "a:1", "disk": str(i)}, AT, 100.0 if g == MEMORY_GAUGES[0] else 10.0 + i % 3) for i in range(label_sets) for g in MEMORY_GAUGES]
    return spark.createDataFrame([tuple(dict(zip(("metric", "labels", "ts", "value"), r))[f.name] for f in SAMPLE_SCHEMA) for r in rows], SAMPLE_SCHEMA)


def test_time_stays_in_proportion(spark):
    seconds = {}
    for n in (50, 2000):
        samples = one_instance(spark, n)
        begun = time.monotonic()
        rows = memory_used_bytes(samples).where("eval_ts = timestamp'2026-05-04 00:01:01'").collect()
        seconds[n] = time.monotonic() - begun
        assert len(rows) == n
        assert all(r["value"] == 100.0 - 4 * (10.0 + int(r["labels"]["disk"]) % 3) and r["labels"]["nodename"] == "a" for r in rows)
    assert seconds[2000] < 5 * seconds[50] + 5
