"""Consumer operators: message envelopes to flat utilization rows.

envelope JSON -> results[].series[].values[][] -> snapshot text (cell 2)
-> MetricList[] -> host record -> nine flat columns.

Everything is `from_json` against declared schemas plus generators, so a
malformed message yields nulls and then no rows, never a failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.functions import format_epoch, once, parse_elements, parse_json, text_only
from hostlens.schemas import (
    ENVELOPE_SCHEMA,
    HOST_NAMES,
    HOST_RECORD_SCHEMA,
    MESSAGE_KEY,
    PARSED_HOST_SCHEMA,
    SNAPSHOT_SCHEMA,
    UTILIZATION_COLUMNS,
)

RECORD_FIELDS = [f.name for f in HOST_RECORD_SCHEMA.fields]


def message_payloads(records: DataFrame) -> DataFrame:
    """Message key and value as text, with the record's position."""
    return records.select(
        *MESSAGE_KEY,
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def envelope_results(value: str = "value") -> Column:
    """The results of a query-result envelope; null where the text is none."""

    def series(s: Column) -> Column:
        return F.when(s.isNotNull(), F.struct(text_only(s["name"]).alias("name"), s["columns"].alias("columns"), s["values"].alias("values")))

    def result(r: Column) -> Column:
        return F.when(r.isNotNull(), F.struct(F.transform(r["series"], series).alias("series")))

    return F.transform(parse_json(value, ENVELOPE_SCHEMA)["results"], result)


def decode_envelopes(messages: DataFrame) -> DataFrame:
    """Parse each value as a query-result envelope; unparseable gives null results."""
    return messages.select(*MESSAGE_KEY, once(envelope_results()).alias("results"))


def first_cell(results: Column) -> Column:
    """The snapshot's place: third cell of the first point of the first series of the first result."""
    first_series = F.get(F.get(results, 0)["series"], 0)
    return F.get(F.get(first_series["values"], 0), 2)


def extract_payload(envelopes: DataFrame) -> DataFrame:
    """The snapshot text of the first point of the first series of the first result."""
    return envelopes.select(*MESSAGE_KEY, first_cell(F.col("results")).alias("payload")).where(
        F.col("payload").isNotNull()
    )


def explode_points(envelopes: DataFrame) -> DataFrame:
    """Every point (list of cells) of every series of every result, with its places.

    Columns other than `results` are carried along.
    """
    keep = [c for c in envelopes.columns if c != "results"]
    results = envelopes.select(*keep, F.posexplode("results").alias("result_pos", "result"))
    series = results.select(*keep, "result_pos", F.posexplode("result.series").alias("series_pos", "series"))
    return series.select(*keep, "result_pos", "series_pos", F.posexplode("series.values").alias("point_pos", "point"))


def extract_all_payloads(envelopes: DataFrame) -> DataFrame:
    """The snapshot text of every point of every series of every result."""
    return explode_points(envelopes.select(*MESSAGE_KEY, "results")).select(
        *MESSAGE_KEY,
        "result_pos",
        "series_pos",
        "point_pos",
        F.get("point", 0).alias("point_time"),
        F.get("point", 2).alias("payload"),
    ).where(F.col("payload").isNotNull())


def decode_snapshots(payloads: DataFrame) -> DataFrame:
    """Parse snapshot text into its host list (null when missing or broken).

    An element that is not a host record is null and leaves the others alone,
    as does a field of the wrong type.
    """

    def host(h: Column) -> Column:
        names, readings = (text_only(h[n]).alias(n) for n in HOST_NAMES), (h[f].alias(f) for f in RECORD_FIELDS[len(HOST_NAMES) :])
        return F.when(h.isNotNull(), F.struct(*names, *readings))

    parsed = parse_json("payload", SNAPSHOT_SCHEMA)
    keep = [c for c in payloads.columns if c != "payload"]
    hosts = F.transform(parse_elements(parsed["MetricList"], PARSED_HOST_SCHEMA), host)
    return payloads.select(*keep, once(hosts).alias("hosts"))


def explode_hosts(snapshots: DataFrame) -> DataFrame:
    """One row per non-null host record, with its 0-based place in the list."""
    keep = [c for c in snapshots.columns if c != "hosts"]
    exploded = snapshots.select(*keep, F.posexplode("hosts").alias("pos", "h")).where(
        F.col("h").isNotNull()
    )
    return exploded.select(*keep, "pos", *[F.col("h")[f].alias(f) for f in RECORD_FIELDS])


def format_times(hosts: DataFrame, epoch: str = "CpuAllocated.CpuAllocatedTimestamp") -> DataFrame:
    """Add the CPU-allocated reading time as `epoch` and as UTC text `Timestamp`."""
    return hosts.withColumns({"epoch": F.col(epoch), "Timestamp": format_epoch(F.col(epoch))})


def unit_columns() -> dict[str, Column]:
    """Cores to millicores and bytes to KiB, without rounding."""
    return {
        "cpu_allocated_mcores": F.col("CpuAllocated.CpuAllocatedValue") * F.lit(1000),
        "mem_allocated_kibs": F.col("MemoryAllocated.MemAllocatedValue") / F.lit(1024),
        "mem_used_kibs": F.col("MemoryUsedBytes.MemUsedByteValue") / F.lit(1024),
    }


def convert_units(hosts: DataFrame) -> DataFrame:
    """Add the three converted columns to host records."""
    return hosts.withColumns(unit_columns())


def flat_columns() -> list[Column]:
    """The nine utilization columns of a host record, in output order."""
    units = unit_columns()
    return [
        F.col("Instance").alias("instance_ip"),
        F.col("NodeName").alias("instance_name"),
        format_epoch(F.col("CpuAllocated.CpuAllocatedTimestamp")).alias("Timestamp"),
        units["cpu_allocated_mcores"].alias("cpu_allocated_mcores"),
        F.col("CpuUsed.CpuUsedValue").alias("cpu_used_perc"),
        F.col("CpuUsedMilli.CpuUsedMilliValue").alias("cpu_used_mcores"),
        units["mem_allocated_kibs"].alias("mem_allocated_kibs"),
        F.col("MemoryUsed.MemoryUsedValue").alias("mem_used_perc"),
        units["mem_used_kibs"].alias("mem_used_kibs"),
    ]


def flatten_hosts(hosts: DataFrame, keep: tuple[str, ...] | None = None) -> DataFrame:
    """Host records to the nine flat columns; `keep` names columns carried in front."""
    keep = keep if keep is not None else tuple(c for c in hosts.columns if c not in RECORD_FIELDS)
    return hosts.select(*keep, *flat_columns())


def drop_incomplete(rows: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows in which none of the utilization columns is null ('' and NaN pass)."""
    cols = cols if cols is not None else UTILIZATION_COLUMNS
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return rows.where(cond)


def distinct_rows(rows: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per distinct combination of the utilization columns.

    A hash aggregate with map-side combine: repeats collapse before the
    shuffle. Null equals null and NaN equals NaN here.
    """
    cols = cols if cols is not None else UTILIZATION_COLUMNS
    return rows.select(*cols).dropDuplicates()


def utilization_rows(hosts: DataFrame) -> DataFrame:
    """Clean utilization rows from host records: flatten, drop incomplete, dedup."""
    return distinct_rows(drop_incomplete(hosts.select(*flat_columns())))
