"""The six named metrics, per instance or label set and minute tick.

CORES = ceil(sum by instance (irate(cpu counters[1m])))
BUSY  = 100 - avg by instance (irate(idle cpu counters[1m])) * 100
MILLI = BUSY * CORES * 10
TOTAL = MemTotal
USED  = MemTotal - (Buffers + Cached + MemFree + Slab), joined to the node name

Rates are computed once per series and tick; the three CPU metrics then come
out of one conditional aggregate per instance, and the two memory metrics out
of one pivot per label set. Each public function accepts raw samples; the
`*_from_*` helpers accept the shared intermediate frames so that a pipeline
computing several metrics scans and shuffles the samples only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.functions import ceil_whole, label, series_key
from hostlens.operators.series import (
    attach_labels,
    frame_tick,
    info_by_instance,
    irate,
    latest_at_ticks,
    rates_from_frames,
    series_frames,
    used_memory,
)
from hostlens.schemas import CPU_METRIC, INFO_METRIC, MEM_TOTAL, MEMORY_GAUGES


def cpu_from_rates(rates: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cores, busy percent and busy millicores per instance and tick.

    `rates` is `eval_ts, series, rate`. `busy` is null where the instance has
    no idle-mode rate at that tick. Every aggregate is fixed-size, so the
    partial aggregate collapses a dense host before the shuffle. On a stream,
    `keep` names the tick's event-time window, by which Spark closes the tick.
    """
    labels = F.map_from_entries("series")
    idle = labels.getItem("mode") == F.lit("idle")
    per_instance = rates.groupBy(*keep, "eval_ts", label(labels, "instance").alias("instance")).agg(
        F.sum("rate").alias("rate_sum"),
        F.avg(F.when(idle, F.col("rate"))).alias("idle_mean"),
    )
    cores = ceil_whole("rate_sum")
    busy = F.lit(100.0) - F.col("idle_mean") * F.lit(100.0)
    return per_instance.select(
        "eval_ts",
        "instance",
        cores.alias("cores"),
        busy.alias("busy"),
        (busy * cores * F.lit(10.0)).alias("milli"),
    )


def memory_from_latest(latest: DataFrame) -> DataFrame:
    """Used memory percent and bytes per memory label set and tick.

    `latest` is the output of `latest_from_frames`. The node name of the
    instance's single info series is attached; instances with none, or with
    several, are left out. Columns: eval_ts, labels, percent, bytes.
    """
    used = used_memory(latest).select(
        "eval_ts",
        F.map_from_entries("series").alias("labels"),
        (F.try_divide(F.col("used"), F.col("total")) * F.lit(100.0)).alias("percent"),
        F.col("used").alias("bytes"),
    )
    return attach_labels(used, info_by_instance(latest), values=("percent", "bytes"))


def instance_figures(frames: DataFrame) -> DataFrame:
    """What the six metrics need of each (tick, instance), from the per-series frames.

    A first aggregate brings the five gauges of each memory label set into one
    row and adds up the counter rates; a second one brings an instance's label
    sets together. Both have fixed-size buffers but for the list of complete
    label sets, so the work grows in proportion to them. Columns: `rate_sum`,
    `idle_mean`, `infos` (number of info series), `info` (series and value of
    the greatest), `sets` (series, total and used memory of each complete label
    set) and `total` (MemTotal of the greatest label set).
    """
    metric, labels = F.col("metric"), F.map_from_entries("series")
    rate = F.when(metric == F.lit(CPU_METRIC), irate("points"))
    idle_rate = F.when(labels.getItem("mode") == F.lit("idle"), rate)
    has_last = F.col("last").isNotNull()
    info = F.when((metric == F.lit(INFO_METRIC)) & has_last, F.struct("series", F.col("last.value").alias("value")))

    def gauge(name: str) -> Column:
        return F.max(F.when((metric == F.lit(name)) & has_last, F.struct(F.col("last.value").alias("value"))))

    by_set = frames.groupBy(
        frame_tick().alias("eval_ts"),
        label(labels, "instance").alias("instance"),
        F.when(metric.isin(MEMORY_GAUGES), F.col("series")).alias("label_set"),
    ).agg(
        F.sum(rate).alias("rate_sum"),
        F.sum(idle_rate).alias("idle_sum"),
        F.count(idle_rate).alias("idle_series"),
        F.count(info).alias("infos"),
        F.max(info).alias("info"),
        *[gauge(g).alias(g) for g in MEMORY_GAUGES],
    )
    total, *others = (F.col(f"{g}.value") for g in MEMORY_GAUGES)
    complete = F.col(MEMORY_GAUGES[0]).isNotNull()
    for g in MEMORY_GAUGES[1:]:
        complete = complete & F.col(g).isNotNull()
    used = total - (others[0] + others[1] + others[2] + others[3])
    found = F.struct(F.col("label_set").alias("series"), total.alias("total"), used.alias("used"))
    greatest = F.struct(series_key(F.map_from_entries("label_set")).alias("rank"), total.alias("value"))
    return by_set.groupBy("eval_ts", "instance").agg(
        F.sum("rate_sum").alias("rate_sum"),
        F.try_divide(F.sum("idle_sum"), F.sum("idle_series")).alias("idle_mean"),
        F.sum("infos").alias("infos"),
        F.max("info").alias("info"),
        F.collect_list(F.when(complete, found)).alias("sets"),
        F.max(F.when(F.col(MEM_TOTAL).isNotNull(), greatest)).alias("total"),
    )


def mem_total_from_latest(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("metric") == F.lit(MEM_TOTAL)).select(
        "eval_ts", F.map_from_entries("series").alias("labels"), "value"
    )


def memory_records() -> Column:
    """Used memory per complete memory label set of one row of `instance_figures`.

    Used = MemTotal - (Buffers + Cached + MemFree + Slab) over the label set's
    newest gauges. The node name of the instance's info series is copied onto
    the labels and both figures are multiplied by its value; with no info
    series, or several, there are no records. Each record holds the labels with
    the node name, their sorted pairs as `rank`, Instance, NodeName, percent
    and bytes.
    """
    nodename = F.map_from_entries("info.series").getItem("nodename")
    info_value = F.col("info.value")

    def one_set(s: Column) -> Column:
        kept = F.map_filter(F.map_from_entries(s["series"]), lambda k, v: k != F.lit("nodename"))
        named = F.when(nodename.isNotNull(), F.map_concat(kept, F.create_map(F.lit("nodename"), nodename))).otherwise(
            kept
        )
        named = F.map_from_entries(F.array_sort(F.map_entries(named)))
        return F.struct(
            named.alias("labels"),
            series_key(named).alias("rank"),
            label(named, "instance").alias("Instance"),
            label(named, "nodename").alias("NodeName"),
            (F.try_divide(s["used"], s["total"]) * F.lit(100.0) * info_value).alias("percent"),
            (s["used"] * info_value).alias("bytes"),
        )

    return F.when(F.col("infos") == F.lit(1), F.transform("sets", one_set))


def memory_by_instance(frames: DataFrame) -> DataFrame:
    """Used memory percent and bytes per memory label set and tick, in one pass.

    The same figures as `memory_from_latest`, without reading the frames twice.
    Columns: eval_ts, labels, percent, bytes.
    """
    return instance_figures(frames).select("eval_ts", F.explode(memory_records()).alias("r")).select(
        "eval_ts", F.col("r.labels").alias("labels"), F.col("r.percent").alias("percent"), F.col("r.bytes").alias("bytes")
    )


def _cpu(samples: DataFrame, job: str) -> DataFrame:
    return cpu_from_rates(rates_from_frames(series_frames(samples, job=job, gauges=[])))


def cpu_allocated(samples: DataFrame, job: str = "prometheus") -> DataFrame:
    """Cores per instance and tick: the rounded-up sum of all counter rates."""
    return _cpu(samples, job).select("eval_ts", "instance", F.col("cores").alias("value"))


def cpu_used_percent(samples: DataFrame, job: str = "prometheus") -> DataFrame:
    """Busy percent per instance and tick: 100 minus the mean idle rate in percent."""
    return (
        _cpu(samples, job)
        .where(F.col("busy").isNotNull())
        .select("eval_ts", "instance", F.col("busy").alias("value"))
    )


def cpu_used_millicores(samples: DataFrame, job: str = "prometheus") -> DataFrame:
    """Busy millicores per instance and tick: busy x cores x 10."""
    return (
        _cpu(samples, job)
        .where(F.col("busy").isNotNull())
        .select("eval_ts", "instance", F.col("milli").alias("value"))
    )


def memory_allocated(samples: DataFrame) -> DataFrame:
    """Total memory in bytes per MemTotal series and tick."""
    latest = latest_at_ticks(samples, metrics=[MEM_TOTAL])
    return latest.select("eval_ts", "labels", "value")


def _memory(samples: DataFrame) -> DataFrame:
    frames = series_frames(samples, gauges=MEMORY_GAUGES + [INFO_METRIC], include_cpu=False)
    return memory_by_instance(frames)


def memory_used_percent(samples: DataFrame) -> DataFrame:
    """Used memory percent per host label set and tick, labelled with the node name."""
    return _memory(samples).select("eval_ts", "labels", F.col("percent").alias("value"))


def memory_used_bytes(samples: DataFrame) -> DataFrame:
    """Used memory bytes per host label set and tick, labelled with the node name."""
    return _memory(samples).select("eval_ts", "labels", F.col("bytes").alias("value"))
