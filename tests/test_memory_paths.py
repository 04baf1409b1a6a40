"""Used memory two ways: the single per-instance aggregate against the
explicit pivot, info aggregate and many-to-one join."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hostlens import jobs
from hostlens.operators import metrics as mt
from hostlens.operators import series as sr
from hostlens.schemas import INFO_METRIC, MEMORY_GAUGES, SAMPLE_SCHEMA


def _rounded(df):
    return df.select(
        "eval_ts",
        F.to_json(F.col("labels")).alias("labels"),
        F.round("percent", 6).alias("percent"),
        F.round("bytes", 3).alias("bytes"),
    )


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_memory_by_instance_equals_explicit_join(spark, data_dir, folder):
    samples = spark.read.schema(SAMPLE_SCHEMA).parquet(os.path.join(data_dir, folder, "samples.parquet"))
    frames = sr.series_frames(samples, gauges=MEMORY_GAUGES + [INFO_METRIC], include_cpu=False)
    fast = _rounded(mt.memory_by_instance(frames))
    joined = _rounded(mt.memory_from_latest(sr.latest_from_frames(frames)))
    assert fast.count() == joined.count() > 0
    assert fast.exceptAll(joined).count() == 0 and joined.exceptAll(fast).count() == 0


def test_named_metric_equals_attach_labels_job(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    a = jobs.memory_used_bytes_job(spark, root).select("eval_ts", F.to_json("labels").alias("l"), "value")
    b = jobs.attach_labels_job(spark, root).select("eval_ts", F.to_json("labels").alias("l"), "value")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_gauges_are_reduced_before_they_are_copied_to_ticks(spark, data_dir, capsys):
    """Overlapping windows would put several copies of every sample into the first sort."""
    root = os.path.join(data_dir, "sf0.001")
    for job in (jobs.memory_used_percent_job, jobs.memory_used_bytes_job, jobs.attach_labels_job):
        job(spark, root).explain()
        plan = capsys.readouterr().out
        assert "Expand" not in plan
        assert plan.index("explode(") < plan.index("Exchange hashpartitioning(metric")
