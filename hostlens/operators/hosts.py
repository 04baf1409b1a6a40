"""Host records and fleet snapshots: readings, the per-host join, nesting,
JSON encoding and line-protocol points.

A host record is `Instance, NodeName` and six readings, each null or a
struct of the evaluation time (epoch seconds) and the value, under the
prefixed field names of the wire format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.functions import ceil_whole, epoch_seconds, is_finite, label
from hostlens.operators.metrics import instance_figures, memory_records
from hostlens.schemas import HOST_RECORD_SCHEMA, READINGS

RECORD_FIELDS = [f.name for f in HOST_RECORD_SCHEMA.fields]


def reading(at: Column, value: Column, prefix: str) -> Column:
    """A reading struct; null unless the value is a finite number."""
    return F.when(
        is_finite(value),
        F.struct(epoch_seconds(at).alias(f"{prefix}Timestamp"), value.alias(f"{prefix}Value")),
    )


def to_readings(vector: DataFrame, field: str = "MemoryUsed", at: str = "response_ts") -> DataFrame:
    """Host readings from a decoded vector: instance, node name, and the value
    with its time under the field's prefixed keys. Absent labels read as ''.
    """
    prefix = dict((f, p) for f, p, _ in READINGS)[field]
    return vector.withColumns(
        {
            "Instance": label("labels", "instance"),
            "NodeName": label("labels", "nodename"),
            field: reading(F.col(at), F.col("value"), prefix),
        }
    )


def hosts_from_frames(frames: DataFrame) -> DataFrame:
    """Host records per tick from the shared per-series frames, in one pass.

    The result equals joining the six named metrics on instance and tick,
    driven by used-memory percent: a record needs a complete set of five
    memory gauges and exactly one info series; where an instance has several
    label sets of a reading, the greatest label set wins; CPU readings are
    null for instances without counter rates (for example another job).
    Every reading is stamped with the tick. No branch of the plan reads the
    frames twice.
    """
    return hosts_from_figures(instance_figures(frames))


def hosts_from_figures(figures: DataFrame) -> DataFrame:
    """Host records from what `instance_figures` gives for each tick and instance."""
    memory = figures.select("eval_ts", "rate_sum", "idle_mean", "total", memory_records().alias("records"))
    cores = ceil_whole("rate_sum")
    busy = F.lit(100.0) - F.col("idle_mean") * F.lit(100.0)
    value = {
        "CpuAllocated": cores,
        "CpuUsed": busy,
        "CpuUsedMilli": busy * cores * F.lit(10.0),
        "MemoryAllocated": F.col("total.value"),
        "MemoryUsed": F.array_max(F.transform("records", lambda r: F.struct(r["rank"], r["percent"])))["percent"],
        "MemoryUsedBytes": F.array_max(F.transform("records", lambda r: F.struct(r["rank"], r["bytes"])))["bytes"],
    }
    with_readings = memory.select(
        "eval_ts",
        "records",
        *[reading(F.col("eval_ts"), value[f], prefix).alias(f) for f, prefix, _ in READINGS],
    )
    return with_readings.select("eval_ts", F.explode("records").alias("r"), *[f for f, _, _ in READINGS]).select(
        "eval_ts",
        F.col("r.Instance").alias("Instance"),
        F.col("r.NodeName").alias("NodeName"),
        *[F.col(f).cast(HOST_RECORD_SCHEMA[f].dataType).alias(f) for f, _, _ in READINGS],
    )


def record() -> Column:
    """The host record struct."""
    return F.struct(*[F.col(c) for c in RECORD_FIELDS])


def nest_snapshot(
    hosts: DataFrame,
    keys: tuple[str, ...] = ("eval_ts",),
    order: tuple[str, ...] = (),
) -> DataFrame:
    """Collect the host records of each tick into one list, sorted by Instance.

    `order` names extra columns that break ties after Instance (such as the
    position in a response). The list is the fleet of one tick: its size is
    bounded by the fleet, not by history. Use `nest_chunks` to bound it.
    """
    sort_key = F.struct(
        F.col("Instance").alias("_i"),
        *[F.col(c).alias(f"_o{n}") for n, c in enumerate(order)],
        record().alias("rec"),
    )
    return hosts.groupBy(*keys).agg(
        F.transform(F.sort_array(F.collect_list(sort_key)), lambda x: x["rec"]).alias("MetricList")
    )


def nest_chunks(hosts: DataFrame, max_hosts: int = 20, keys: tuple[str, ...] = ("eval_ts",)) -> DataFrame:
    """Cut each tick's sorted host list into consecutive chunks of `max_hosts`.

    Chunk c holds records c*max_hosts .. (c+1)*max_hosts - 1 in Instance
    order; the numbering runs in one window per tick, which sorts and spills
    rather than holding the fleet in memory, and every collected list is at
    most `max_hosts` long.
    """
    order_key = F.struct(F.col("Instance"), record())
    w = Window.partitionBy(*keys).orderBy(order_key)
    numbered = hosts.withColumn("_n", F.row_number().over(w) - 1).withColumn(
        "chunk", (F.col("_n") / F.lit(max_hosts)).cast("int")
    )
    return numbered.groupBy(*keys, "chunk").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct(F.col("_n"), record().alias("rec")))),
            lambda x: x["rec"],
        ).alias("MetricList")
    )


def encode_snapshots(nested: DataFrame, keys: tuple[str, ...] = ("eval_ts",)) -> DataFrame:
    """Serialise each fleet list as JSON {"MetricList": [...]}, nulls kept."""
    extra = [c for c in nested.columns if c not in (*keys, "MetricList")]
    return nested.select(
        *keys,
        *extra,
        F.to_json(F.struct("MetricList"), {"ignoreNullFields": "false"}).alias("snapshot"),
    )


def _escape_tag(c: Column) -> Column:
    for ch in (",", "=", " "):
        c = F.replace(c, F.lit(ch), F.lit("\\" + ch))
    return c


def _escape_field(c: Column) -> Column:
    c = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    return F.replace(c, F.lit('"'), F.lit('\\"'))


def point_lines(
    snapshots: DataFrame,
    measurement: str = "vminfo",
    tags: dict[str, str] | None = None,
    tag_columns: tuple[str, ...] = (),
    field: str = "vminfo",
    text: str = "snapshot",
    time: str = "eval_ts",
    offset_ns: str | None = None,
) -> Column:
    """One line-protocol point per row: tags, one string field, nanosecond time.

    `tag_columns` adds a tag per named column; `offset_ns` names a column
    added to the time so that several points of one tick stay distinct.
    """
    tags = tags if tags is not None else {"VM": "vm-vinfo"}
    parts: list[Column] = [F.lit(measurement)]
    for k, v in tags.items():
        parts.append(F.lit(f",{k}="))
        parts.append(_escape_tag(F.lit(v)))
    for c in tag_columns:
        parts.append(F.lit(f",{c}="))
        parts.append(_escape_tag(F.col(c)))
    ns = F.unix_micros(F.col(time)) * F.lit(1000)
    if offset_ns is not None:
        ns = ns + F.col(offset_ns)
    parts += [F.lit(f' {field}="'), _escape_field(F.col(text)), F.lit('" '), ns.cast("string")]
    return F.concat(*parts)
