"""Raw samples: batch and streaming scans, and the partitioned sample store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlens.functions import utc_wall_time
from hostlens.schemas import SAMPLE_SCHEMA


def read_samples(
    spark: SparkSession, path: str, streaming: bool = False, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Scan samples with the declared four-column schema, as a table or a stream.

    `metric` and `ts` are top-level columns, so filters on them reach the
    Parquet scan (and partition pruning, for a store written by
    `ingest_samples`).
    """
    if not streaming:
        return spark.read.schema(SAMPLE_SCHEMA).parquet(path)
    reader = spark.readStream.schema(SAMPLE_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def ingest_samples(samples: DataFrame, path: str) -> None:
    """Store samples partitioned by UTC date of `ts` and by metric.

    The store is replaced on every run, so a re-run never doubles it. There
    is no shuffle: the writer sorts each task's rows by partition locally, so
    a metric holding most rows is still written by every task in parallel.
    """
    dated = samples.withColumn("dt", F.to_date(utc_wall_time("ts")))
    dated.write.mode("overwrite").partitionBy("dt", "metric").parquet(path)


def read_sample_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a store written by `ingest_samples`, with `dt` as a date column."""
    schema = T.StructType(SAMPLE_SCHEMA.fields + [T.StructField("dt", T.DateType())])
    # An empty metric name is stored in the default partition, which reads as null.
    metric = F.coalesce("metric", F.lit("")).alias("metric")
    return spark.read.schema(schema).parquet(path).select(metric, "labels", "ts", "value", "dt")
