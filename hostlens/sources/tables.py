"""Locating tables and scratch space.

A table root is a folder holding one Parquet dataset per table, named
`<table>.parquet`. Scratch space for sinks and stream checkpoints lives under
the session's `spark.checkpoint.dir`, which on a cluster must name a shared
folder; only a local-mode session without one gets a private folder of its
own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def stream_path(root: str, name: str) -> str:
    """Path of one table for a file stream source.

    A file stream lists a directory or a glob. Wrapping the table name in a
    one-alternative glob (`{name.parquet}`) lets a table stored as a single
    file or as a folder of part files be streamed alike.
    """
    return os.path.join(root, "{" + f"{name}.parquet" + "}")


def read_table(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """Scan one table with its declared schema (no inference)."""
    return spark.read.schema(schema).parquet(table_path(root, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from `spark.checkpoint.dir` (or a directory set on the context).
    Where neither is set and the session runs in local mode, a fresh private
    folder is created and registered; on a cluster that is an error, since
    a machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    path = tempfile.mkdtemp(prefix="hostlens-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", path)
    sc.setCheckpointDir(path)
    return path


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job, under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "hostlens", f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a result to a new folder under the checkpoint root and read it back.

    Cuts the lineage: whatever made `df` runs once, and a lost executor costs
    only a re-read.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
