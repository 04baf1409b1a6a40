"""Instant-vector operators over raw samples: selection, tick frames, rates,
as-of lookups, label aggregation and vector arithmetic.

An instant vector is a DataFrame `eval_ts timestamp, labels map, value double`
holding one value per label set and tick. Ticks fall at `offset` past every
`every` (second 1 of each minute by default).

Tick frames are event-time windows: the frame of tick t is [t - width, t],
both ends included, which is `F.window(ts, width + 1 microsecond, every,
start)`. A sample lands in one frame, or two when it lies exactly on an edge,
so the expansion is small and works the same on batch and streaming input.
Every aggregate here is grouped by (frame, series), so the dense host's many
series spread over all tasks, and each group holds only the samples one
series yields in one frame.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.functions import ceil_whole, label, series_key
from hostlens.schemas import CPU_METRIC, INFO_METRIC, MEMORY_GAUGES

SECOND_US = 1_000_000
RATE_WIDTH_S = 60
LOOKBACK_S = 300
EVERY_S = 60
OFFSET_S = 1


def _where(samples: DataFrame, cond: Column) -> DataFrame:
    """Filter samples; on a stream, only after they have moved the watermark.

    Spark moves a plain filter below the watermark, which then waits for the
    selected metrics alone. One that also reads the event time stays above.
    """
    return samples.where(F.when(F.col("ts").isNotNull(), cond) if samples.isStreaming else cond)


def select_series(samples: DataFrame, metric: str, **labels: str) -> DataFrame:
    """Rows of one metric whose labels hold every given pair exactly.

    A missing label never matches. `metric` is a top-level column, so the
    equality is pushed into the Parquet scan.
    """
    cond = F.col("metric") == F.lit(metric)
    for k, v in labels.items():
        cond = cond & (F.col("labels").getItem(k) == F.lit(v))
    return _where(samples, cond)


def tick_frame(width_s: int, every_s: int = EVERY_S, offset_s: int = OFFSET_S, ts: str = "ts") -> Column:
    """The event-time window [t - width, t] of each tick t a sample belongs to."""
    start_s = (offset_s - width_s) % every_s
    return F.window(
        ts,
        f"{width_s * SECOND_US + 1} microseconds",
        f"{every_s} seconds",
        f"{start_s} seconds",
    )


def frame_tick(frame: str = "frame") -> Column:
    """The tick a frame ends on (its exclusive end minus one microsecond)."""
    return F.timestamp_micros(F.unix_micros(F.col(f"{frame}.end")) - F.lit(1))


def next_tick_micros(ts: str = "ts", every_s: int = EVERY_S, offset_s: int = OFFSET_S) -> Column:
    """The first tick at or after a time, in microseconds since the epoch."""
    us = F.unix_micros(ts)
    return us + F.pmod(F.lit(offset_s * SECOND_US) - us, F.lit(every_s * SECOND_US))


def trailing_range(
    samples: DataFrame,
    job: str = "prometheus",
    width_s: int = RATE_WIDTH_S,
    every_s: int = EVERY_S,
    offset_s: int = OFFSET_S,
) -> DataFrame:
    """Every CPU-counter sample of `job` once per tick frame holding it.

    Rows are unchanged apart from the added tick; repeats are kept.
    """
    cpu = select_series(samples, CPU_METRIC, job=job)
    return cpu.select(
        tick_frame(width_s, every_s, offset_s).alias("frame"), "metric", "labels", "ts", "value"
    ).select(frame_tick().alias("eval_ts"), "metric", "labels", "ts", "value")


def _keyed(df: DataFrame) -> DataFrame:
    return df.select("metric", series_key("labels").alias("series"), "ts", "value")


def _framed(df: DataFrame, width_s: int, every_s: int, offset_s: int) -> DataFrame:
    # The series key is computed once per sample, before the window copies
    # each sample into every frame that holds it.
    return _keyed(df).select(tick_frame(width_s, every_s, offset_s).alias("frame"), "metric", "series", "ts", "value")


def _newest_at_ticks(samples: DataFrame, lookback_s: int, every_s: int = EVERY_S, offset_s: int = OFFSET_S) -> DataFrame:
    """Each series' newest sample at most `lookback_s` old at every tick, in microseconds.

    Only the newest sample between two ticks can be the answer at a later one,
    and it is until the next such sample. The others are dropped first, and
    nothing is sorted or shuffled once the samples are copied to their ticks.
    """
    every = F.lit(every_s * SECOND_US)
    newest = _keyed(samples).groupBy("metric", "series", next_tick_micros(every_s=every_s, offset_s=offset_s).alias("tick")).agg(
        F.max(F.struct("ts", "value")).alias("last")
    )
    following = F.lead("tick").over(Window.partitionBy("metric", "series").orderBy("tick"))
    until = F.least(F.unix_micros("last.ts") + F.lit(lookback_s * SECOND_US), F.col("following") - every)
    reached = F.when(F.col("until") >= F.col("tick"), F.sequence("tick", "until", every))
    return newest.withColumn("following", following).withColumn("until", until).select("metric", "series", F.explode(reached).alias("tick"), "last")


def series_frames(
    samples: DataFrame,
    job: str = "prometheus",
    rate_width_s: int = RATE_WIDTH_S,
    lookback_s: int = LOOKBACK_S,
    every_s: int = EVERY_S,
    offset_s: int = OFFSET_S,
    gauges: list[str] | None = None,
    include_cpu: bool = True,
) -> DataFrame:
    """One row per (tick frame, metric, series) for everything the six metrics read.

    CPU counters of `job` are framed over the rate width and keep their
    samples as `points`; memory gauges and the info series are framed over
    the look-back and keep only their newest sample as `last`. In a table, only
    the newest gauge samples are copied into the look-back frames, so that no
    task sorts every copy. On a stream, both kinds go through a single
    aggregate. A points list holds what one series yields in one frame (four
    samples at a 15-second scrape), never more than the scrape rate allows.
    """
    gauges = gauges if gauges is not None else MEMORY_GAUGES + [INFO_METRIC]
    point = F.struct("ts", "value")
    is_cpu = F.col("metric") == F.lit(CPU_METRIC)
    framed, frames = [], []
    if include_cpu:
        framed.append(_framed(select_series(samples, CPU_METRIC, job=job), rate_width_s, every_s, offset_s))
    if gauges:
        chosen = _where(samples, F.col("metric").isin(gauges))
        if samples.isStreaming:
            framed.append(_framed(chosen, lookback_s, every_s, offset_s))
        else:
            end = F.col("tick") + F.lit(1)
            start = F.col("tick") - F.lit(lookback_s * SECOND_US)
            frames.append(
                _newest_at_ticks(chosen, lookback_s, every_s, offset_s).select(
                    F.struct(F.timestamp_micros(start).alias("start"), F.timestamp_micros(end).alias("end")).alias("frame"),
                    "metric",
                    "series",
                    F.array().cast("array<struct<ts:timestamp,value:double>>").alias("points"),
                    "last",
                )
            )
    if framed:
        frames.append(
            reduce(DataFrame.unionByName, framed)
            .groupBy("frame", "metric", "series")
            .agg(
                F.collect_list(F.when(is_cpu, point)).alias("points"),
                F.max(F.when(~is_cpu, point)).alias("last"),
            )
        )
    return reduce(DataFrame.unionByName, frames)


def rates_from_frames(frames: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """`irate` of each counter frame: the last two distinct sample times.

    For equal times the largest value counts (NaN largest). A drop in value
    is a counter reset and the rate is v2 / dt; NaN inputs give NaN; a frame
    with fewer than two times gives no row. `keep` names columns to carry along.
    """
    return (
        frames.where(F.col("metric") == F.lit(CPU_METRIC))
        .select(*keep, frame_tick().alias("eval_ts"), "series", irate("points").alias("rate"))
        .where(F.col("rate").isNotNull())
    )


def irate(points: str = "points") -> Column:
    """`irate` of one frame's (ts, value) points; null with fewer than two times."""
    pts = F.sort_array(F.col(points), asc=False)
    last = F.get(pts, 0)
    prev = F.get(F.filter(pts, lambda p: p["ts"] < last["ts"]), 0)
    dt = (F.unix_micros(last["ts"]) - F.unix_micros(prev["ts"])) / F.lit(float(SECOND_US))
    v2, v1 = last["value"], prev["value"]
    reset = (v2 < v1) & ~F.isnan(v1) & ~F.isnan(v2)
    return F.when(prev.isNotNull(), F.when(reset, v2 / dt).otherwise((v2 - v1) / dt))


def instant_rate(samples: DataFrame, job: str = "prometheus", width_s: int = RATE_WIDTH_S) -> DataFrame:
    """Per-second rate of each CPU-time counter series at every tick."""
    frames = series_frames(samples, job=job, rate_width_s=width_s, gauges=[])
    return rates_from_frames(frames).select(
        "eval_ts", F.map_from_entries("series").alias("labels"), "rate"
    )


def latest_from_frames(frames: DataFrame) -> DataFrame:
    """The newest sample of each gauge or info series at each tick."""
    return frames.where(F.col("last").isNotNull()).select(
        frame_tick().alias("eval_ts"),
        "metric",
        "series",
        F.col("last.value").alias("value"),
        F.col("last.ts").alias("ts"),
    )


def latest_at_ticks(
    samples: DataFrame,
    metrics: list[str] | None = None,
    lookback_s: int = LOOKBACK_S,
) -> DataFrame:
    """As-of lookup: each series' newest sample at most `lookback_s` old per tick."""
    metrics = metrics if metrics is not None else MEMORY_GAUGES + [INFO_METRIC]
    newest = _newest_at_ticks(samples.where(F.col("metric").isin(metrics)), lookback_s)
    return newest.select(F.timestamp_micros("tick").alias("eval_ts"), "metric", F.map_from_entries("series").alias("labels"), "last.value", "last.ts")


def sum_by(vector: DataFrame, by: str = "instance", value: str = "value") -> DataFrame:
    """Sum a vector per value of one label; an absent label reads as ''.

    The sum is partial-aggregated before the shuffle, so a host with
    thousands of series costs one row per task, not per series.
    """
    return vector.groupBy("eval_ts", label("labels", by).alias(by)).agg(F.sum(value).alias("value"))


def avg_by(vector: DataFrame, by: str = "instance", value: str = "value") -> DataFrame:
    """Unweighted mean of a vector per value of one label."""
    return vector.groupBy("eval_ts", label("labels", by).alias(by)).agg(F.avg(value).alias("value"))


_OPS: dict[str, Callable[[Column, Column], Column]] = {
    "+": lambda a, b: a + b,
    "-": lambda a, b: a - b,
    "*": lambda a, b: a * b,
    "/": lambda a, b: F.try_divide(a, b),
}


def apply_scalar(vector: DataFrame, op: str, k: float, scalar_left: bool = False) -> DataFrame:
    """Arithmetic between each value and a constant, on either side."""
    v, c = F.col("value"), F.lit(float(k))
    out = _OPS[op](c, v) if scalar_left else _OPS[op](v, c)
    return vector.withColumn("value", out)


def ceil_values(vector: DataFrame, decimals: int = 9) -> DataFrame:
    """Round values up to whole numbers kept as doubles (after rounding to 9 decimals)."""
    return vector.withColumn("value", ceil_whole("value", decimals))


def combine_vectors(left: DataFrame, right: DataFrame, op: str) -> DataFrame:
    """One-to-one arithmetic of two vectors matched on tick and label set.

    Unmatched label sets give no row. Label sets are compared with empty
    values removed; the result carries the left labels.
    """
    lk = left.select("eval_ts", series_key("labels").alias("series"), F.col("value").alias("lv"))
    rk = right.select("eval_ts", series_key("labels").alias("series"), F.col("value").alias("rv"))
    return lk.join(rk, ["eval_ts", "series"], "inner").select(
        "eval_ts",
        F.map_from_entries("series").alias("labels"),
        _OPS[op](F.col("lv"), F.col("rv")).alias("value"),
    )


def gauges_by_label_set(latest: DataFrame, gauges: list[str] | None = None) -> DataFrame:
    """Pivot the newest gauge values of each label set into one row per tick.

    The n-ary form of `combine_vectors` for vectors that share one table:
    a conditional aggregate over (tick, label set) needs one shuffle where a
    chain of joins would need one per operand. Columns `has_<metric>` tell
    whether the label set has that gauge at the tick.
    """
    gauges = gauges if gauges is not None else MEMORY_GAUGES
    aggs = []
    for g in gauges:
        hit = F.col("metric") == F.lit(g)
        aggs.append(F.max(F.when(hit, F.col("value"))).alias(g))
        aggs.append(F.max(F.when(hit, F.lit(True))).alias(f"has_{g}"))
    return latest.where(F.col("metric").isin(gauges)).groupBy("eval_ts", "series").agg(*aggs)


def used_memory(latest: DataFrame) -> DataFrame:
    """MemTotal - (Buffers + Cached + MemFree + Slab) per label set holding all five.

    Keeps MemTotal beside the difference, as `total`, for the percentage.
    """
    total, buffers, cached, free, slab = (F.col(g) for g in MEMORY_GAUGES)
    complete = None
    for g in MEMORY_GAUGES:
        c = F.col(f"has_{g}").isNotNull()
        complete = c if complete is None else complete & c
    return (
        gauges_by_label_set(latest)
        .where(complete)
        .select(
            "eval_ts",
            "series",
            total.alias("total"),
            (total - (buffers + cached + free + slab)).alias("used"),
        )
    )


def info_by_instance(latest: DataFrame, on: str = "instance") -> DataFrame:
    """Info series per tick and instance: how many label sets, and the one if single.

    A label set is a distinct series, so counting rows counts label sets
    exactly (differences in letter case count too).
    """
    info = latest.where(F.col("metric") == F.lit(INFO_METRIC)).withColumn(
        "labels", F.map_from_entries("series")
    )
    return info.groupBy("eval_ts", label("labels", on).alias(on)).agg(
        F.count(F.lit(1)).alias("info_sets"),
        F.max(F.col("labels").getItem("nodename")).alias("nodename"),
        F.max("value").alias("info_value"),
    )


def attach_labels(
    left: DataFrame,
    info: DataFrame,
    on: str = "instance",
    copy: str = "nodename",
    values: tuple[str, ...] = ("value",),
) -> DataFrame:
    """Many-to-one join: multiply by the info value and copy its `copy` label.

    `info` is the output of `info_by_instance`. Instances with two or more
    info label sets are left out rather than failing the whole tick, and no
    left row is ever multiplied. An info series without the label removes it.
    Each column in `values` is multiplied by the info value.
    """
    single = info.where(F.col("info_sets") == 1).select(
        "eval_ts", F.col(on).alias("_on"), F.col(copy).alias("_copy"), "info_value"
    )
    keyed = left.withColumn("_on", label("labels", on))
    kept = F.map_filter("labels", lambda k, v: k != F.lit(copy))
    added = F.when(
        F.col("_copy").isNotNull(), F.map_concat(kept, F.create_map(F.lit(copy), F.col("_copy")))
    ).otherwise(kept)
    return keyed.join(single, ["eval_ts", "_on"], "inner").select(
        "eval_ts",
        F.map_from_entries(F.array_sort(F.map_entries(added))).alias("labels"),
        *[(F.col(v) * F.col("info_value")).alias(v) for v in values],
    )
