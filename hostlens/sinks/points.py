"""Reading back line-protocol files written by the point exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_NS_PER_S = 1_000_000_000


def _tag(name: str) -> Column:
    """The value of a tag, with the escapes taken out; tags end at the first space that is not escaped."""
    head = F.regexp_extract("line", r"^((?:\\.|[^ \\]|\\)*?) ", 1)
    value = F.regexp_extract(head, rf",{name}=((?:\\[,= ]|[^,])*)", 1)
    return F.regexp_replace(value, r"\\([,= ])", "$1")


def read_points(spark: SparkSession, path: str, tags: tuple[str, ...] = ()) -> DataFrame:
    """Lines with their time decoded: `eval_ts` (whole seconds) and `chunk`.

    Ticks fall on whole seconds, so the nanoseconds below the second are the
    chunk number added by the chunked export (0 for a single point per tick).
    `tags` names tags to return as columns.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    ns = F.substring_index(F.col("line"), " ", -1).try_cast("long")
    return lines.select(
        F.timestamp_seconds(F.floor(ns / F.lit(_NS_PER_S))).alias("eval_ts"),
        (ns % F.lit(_NS_PER_S)).cast("int").alias("chunk"),
        "line",
        *(_tag(name).alias(name) for name in tags),
    )
