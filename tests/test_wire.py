"""Wire-format pieces on hand-built rows: number text, epoch text,
line-protocol points and chunked fleet lists."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from hostlens.functions import format_epoch, parse_number
from hostlens.operators.hosts import encode_snapshots, nest_chunks, nest_snapshot, point_lines
from hostlens.schemas import HOST_RECORD_SCHEMA

NUMBER_TEXTS = [
    ("4", 4.0),
    ("-1.5", -1.5),
    ("2e-3", 0.002),
    ("+.5E+3", 500.0),
    ("1.", 1.0),
    ("NaN", math.nan),
    ("nan", math.nan),
    ("Inf", math.inf),
    ("+inf", math.inf),
    ("-INF", -math.inf),
    ("", 0.0),
    (" 4", 0.0),
    ("4 ", 0.0),
    ("4a", 0.0),
    ("0x10", 0.0),
    ("e5", 0.0),
    (None, 0.0),
]


def test_parse_number_grammar(spark):
    df = spark.createDataFrame([(t,) for t, _ in NUMBER_TEXTS], "text string")
    got = [r["v"] for r in df.select(parse_number("text").alias("v")).collect()]
    for (text, want), v in zip(NUMBER_TEXTS, got):
        if math.isnan(want):
            assert math.isnan(v), text
        else:
            assert v == want, (text, v)


@pytest.mark.parametrize(
    ("epoch", "text"),
    [
        (1546250401.999, "2018-12-31 10:00:01"),
        (1777852801.0, "2026-05-04 00:00:01"),
        (-0.5, "1969-12-31 23:59:59"),
        (0.0, "1970-01-01 00:00:00"),
        (1609459199.5, "2020-12-31 23:59:59"),  # week-based year would say 2021
        (math.nan, None),
        (math.inf, None),
        (None, None),
    ],
)
def test_format_epoch(spark, epoch, text):
    df = spark.createDataFrame([(epoch,)], "e double")
    assert df.select(format_epoch("e").alias("t")).first()["t"] == text


def _unescape_field(line: str) -> str:
    m = re.fullmatch(r'vminfo,VM=vm-vinfo vminfo="((?:[^"\\]|\\.)*)" (\d+)', line)
    assert m, line
    return re.sub(r"\\(.)", r"\1", m.group(1)), int(m.group(2))


def test_point_line_escapes_and_stamps_tick(spark):
    tick = datetime(2026, 5, 4, 0, 1, 1, tzinfo=timezone.utc)
    # Made-up snapshot text with quotes and backslashes to escape.
    text = json.dumps({"MetricList": [{"Instance": 'a"b\\c', "NodeName": "n 1,x=y"}]})
    df = spark.createDataFrame([(tick, text)], "eval_ts timestamp, snapshot string")
    line = df.select(point_lines(df).alias("line")).first()["line"]
    field, ns = _unescape_field(line)
    assert json.loads(field) == json.loads(text)
    assert ns == int(tick.timestamp()) * 1_000_000_000


def _hosts(spark, n):
    tick = datetime(2026, 5, 4, 0, 1, 1, tzinfo=timezone.utc)
    rows = [(tick, f"10.0.{i // 256}.{i % 256}:9100", f"vm-{i}") + (None,) * 6 for i in range(n)]
    schema = "eval_ts timestamp, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in HOST_RECORD_SCHEMA.fields
    )
    return spark.createDataFrame(rows, schema)


def test_nest_chunks_cuts_sorted_list_into_twenties(spark):
    hosts = _hosts(spark, 45)
    chunks = nest_chunks(hosts, 20).orderBy("chunk").collect()
    assert [r["chunk"] for r in chunks] == [0, 1, 2]
    assert [len(r["MetricList"]) for r in chunks] == [20, 20, 5]
    chained = [h["Instance"] for r in chunks for h in r["MetricList"]]
    whole = nest_snapshot(hosts).first()["MetricList"]
    assert chained == [h["Instance"] for h in whole]
    assert len(set(chained)) == 45


def test_encoded_snapshot_keeps_null_readings(spark):
    encoded = encode_snapshots(nest_snapshot(_hosts(spark, 2))).first()["snapshot"]
    first = json.loads(encoded)["MetricList"][0]
    assert "CpuAllocated" in first and first["CpuAllocated"] is None
