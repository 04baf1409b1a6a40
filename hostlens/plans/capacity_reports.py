"""Reports on what the fleet was given and what it used, over hours and longer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.functions import from_utc_text, is_finite, label, series_key
from hostlens.operators.series import select_series
from hostlens.schemas import CPU_METRIC
from hostlens.sources.tables import materialize

# How much of the UTC text names a period, and the text of its first moment.
PERIODS = {"hour": (13, ":00:00"), "day": (10, " 00:00:00"), "month": (7, "-01 00:00:00")}
# Size of a quantile summary; at 2000, ranks are right to about 0.2 percent.
SKETCH_SIZE = 2000


def _period(name: str, text: str = "Timestamp") -> Column:
    length, rest = PERIODS[name]
    return F.concat(F.substring(text, 1, length), F.lit(rest))


def cpu_time_by_mode(samples: DataFrame, job: str = "prometheus") -> DataFrame:
    """CPU seconds that each host really spent in each mode, per UTC hour.

    A sample adds its counter's rise since the sample before it to its own hour.
    A fall to less than half is a reset, after which the counter began at zero; a
    smaller one is a correction and adds nothing.
    """
    cpu = select_series(samples, CPU_METRIC, job=job).where(is_finite("value"))
    # One shuffle and one sort serve both windows. Labels repeat so much that they
    # shrink to little on the way; with a given number of partitions, Spark does
    # not merge them by that size into a few that need far more memory.
    partitions = int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    series = cpu.select(series_key("labels").alias("series"), "ts", "value").repartition(partitions, "series")
    following = F.lead("ts").over(Window.partitionBy("series").orderBy("ts", "value"))
    # Of several values at one time, the greatest counts.
    single = series.withColumn("following", following).where(F.col("following").isNull() | (F.col("following") > F.col("ts")))
    value, before = F.col("value"), F.col("before")
    rise = F.when(value < before / 2, value).otherwise(F.greatest(value - before, F.lit(0.0)))
    labels = F.map_from_entries("series")
    spent = (
        single.withColumn("before", F.lag("value").over(Window.partitionBy("series").orderBy("ts")))
        .where(before.isNotNull())
        .groupBy(
            label(labels, "instance").alias("instance"),
            F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600).alias("hour"),
            label(labels, "mode").alias("mode"),
        )
        .agg(F.sum(rise).alias("cpu_seconds"))
    )
    total = F.sum("cpu_seconds").over(Window.partitionBy("instance", "hour"))
    return spent.withColumn("share_perc", F.try_divide(F.col("cpu_seconds"), total) * 100)


def fleet_capacity(rows: DataFrame) -> DataFrame:
    """Per UTC hour, what all hosts together were given, the most they used at once, and the sum of their own peaks.

    `rows` are utilization rows. The two peaks differ by what hosts that are busy
    at different times would save in one pool.
    """
    measures = {
        "cpu_mcores": ("cpu_allocated_mcores", "cpu_used_mcores"),
        "mem_kibs": ("mem_allocated_kibs", "mem_used_kibs"),
    }
    columns = [c for pair in measures.values() for c in pair]
    hosts = rows.groupBy(_period("hour").alias("hour"), "Timestamp", "instance_ip").agg(*[F.max(c).alias(c) for c in columns])
    stored = materialize(hosts, "host-minutes")
    at_once = stored.groupBy("hour", "Timestamp").agg(*[F.sum(c).alias(c) for c in columns])
    together = at_once.groupBy("hour").agg(
        *[F.max(c).alias(f"{name}_{kind}") for name, pair in measures.items() for c, kind in zip(pair, ("allocated", "peak"))]
    )
    alone = stored.groupBy("hour", "instance_ip").agg(*[F.max(used).alias(used) for _, used in measures.values()])
    separate = alone.groupBy("hour").agg(
        F.count(F.lit(1)).alias("hosts"), *[F.sum(used).alias(f"{name}_separate_peaks") for name, (_, used) in measures.items()]
    )
    figures = [f"{name}_{kind}" for name in measures for kind in ("allocated", "peak", "separate_peaks")]
    return together.join(separate, "hour").select(from_utc_text("hour").alias("hour"), "hosts", *figures)


def hourly_load_summary(rows: DataFrame) -> DataFrame:
    """Summaries of all hosts' load per UTC hour, which can be combined into those of longer periods.

    `rows` are utilization rows. A summary has a fixed size, whatever the number of hosts.
    """
    return rows.groupBy(_period("hour").alias("start")).agg(
        F.count(F.lit(1)).alias("host_minutes"),
        *[F.kll_sketch_agg_double(f"{kind}_used_perc", SKETCH_SIZE).alias(kind) for kind in ("cpu", "mem")],
    )


def combine_summaries(summaries: DataFrame, period: str) -> DataFrame:
    """Summaries of days or months from those of shorter periods."""
    return summaries.groupBy(_period(period, "start").alias("start")).agg(
        F.sum("host_minutes").alias("host_minutes"), *[F.kll_merge_agg_double(kind, SKETCH_SIZE).alias(kind) for kind in ("cpu", "mem")]
    )


def fleet_percentiles(hours: DataFrame) -> DataFrame:
    """Percentiles of CPU and memory use over all hosts, per hour, day and month.

    `hours` are stored hourly summaries; the minutes are not read again.
    """
    days = materialize(combine_summaries(hours, "day"), "daily-load")
    summaries = {"hour": hours, "day": days, "month": combine_summaries(days, "month")}
    percentiles = [
        F.kll_sketch_get_quantile_double(kind, F.lit(p / 100)).alias(f"{kind}_perc_p{p}") for kind in ("cpu", "mem") for p in (50, 95, 99)
    ]
    parts = [s.select(F.lit(name).alias("period"), from_utc_text("start").alias("start"), "host_minutes", *percentiles) for name, s in summaries.items()]
    return reduce(DataFrame.union, parts)
