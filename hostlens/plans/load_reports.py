"""Reports on how busy hosts are: unusual minutes, lasting changes, and hosts that move alike.

All of them start from the busy percentage of each instance and minute tick.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostlens.functions import is_finite
from hostlens.operators.metrics import cpu_used_percent

QUARTER_S = 900


def busy_percent(samples: DataFrame) -> DataFrame:
    """The finite busy percentages: instance, eval_ts, value."""
    return cpu_used_percent(samples).where(is_finite("value")).select("instance", "eval_ts", "value")


def unusual_load(samples: DataFrame, spreads: float = 5.0, points: float = 1.0) -> DataFrame:
    """Minutes in which a host was far from what is usual for it at that UTC hour of the day.

    Usual is the median over all days, and the spread is the median distance
    from it; both are hardly moved by the unusual minutes themselves. A minute
    is reported if it lies more than `spreads` spreads and more than `points`
    percentage points away, above or below.
    """
    rows = busy_percent(samples).withColumn("hour", F.floor(F.unix_seconds("eval_ts") / 3600) % 24)
    same_hour = Window.partitionBy("instance", "hour")
    judged = (
        rows.withColumn("usual_perc", F.median("value").over(same_hour))
        .withColumn("distance", F.abs(F.col("value") - F.col("usual_perc")))
        .withColumn("spread_perc", F.median("distance").over(same_hour))
    )
    far = (F.col("distance") > spreads * F.col("spread_perc")) & (F.col("distance") > points)
    return judged.where(far).select("instance", "eval_ts", "value", "usual_perc", "spread_perc")


def split_levels(levels: np.ndarray, least_penalty: float = 100.0) -> list[int]:
    """Where the periods of the cheapest split begin, the first at 0.

    A split costs the squared distances of all levels from their period's mean,
    plus a penalty for each change: 3 v ln(n), where v is half the mean squared
    step between neighbours. At equal cost fewer and earlier changes win.

    Candidates that can no longer begin the last period of a cheapest split are
    dropped, so the work stays near linear where levels do change.
    """
    n = len(levels)
    if n < 2:
        return [0]
    penalty = max(3 * np.mean(np.diff(levels) ** 2) / 2 * math.log(n), least_penalty)
    # Centred, so that the sums of squares keep their digits.
    centred = levels - levels.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    cost, changes, begins = np.full(n + 1, -penalty), np.full(n + 1, -1), np.zeros(n + 1, int)
    open_ = np.array([0])
    for end in range(1, n + 1):
        within = squares[end] - squares[open_] - (sums[end] - sums[open_]) ** 2 / (end - open_)
        total = cost[open_] + within
        near = total <= total.min() + 1e-9 * max(1.0, squares[-1])
        fewest = near & (changes[open_] == changes[open_][near].min())
        at = int(np.flatnonzero(fewest)[0])
        begins[end], cost[end], changes[end] = open_[at], total[at] + penalty, changes[open_[at]] + 1
        open_ = np.append(open_[total <= total.min() + penalty + 1e-6], end)
    starts, end = [], n
    while end:
        end = int(begins[end])
        starts.append(end)
    return starts[::-1]


def load_shifts(samples: DataFrame) -> DataFrame:
    """Per host, the periods in which its usual load stayed on one level.

    The load of a quarter-hour is its median, so that single busy minutes do not
    count as a change. `shift_perc` is the step from the period before. A host's
    quarter-hours (35,000 a year) are split by one task.
    """
    quarter = F.floor(F.unix_seconds("eval_ts") / QUARTER_S) * QUARTER_S
    levels = busy_percent(samples).groupBy("instance", quarter.alias("quarter")).agg(F.median("value").alias("level"))

    def periods(host: pd.DataFrame) -> pd.DataFrame:
        host = host.sort_values("quarter")
        starts = split_levels(host["level"].to_numpy())
        means = np.add.reduceat(host["level"].to_numpy(), starts) / np.diff([*starts, len(host)])
        quarters = host["quarter"].to_numpy()
        ends = quarters[[*(s - 1 for s in starts[1:]), len(host) - 1]] + QUARTER_S
        return pd.DataFrame({"instance": host["instance"].iloc[0], "start_s": quarters[starts], "end_s": ends, "level_perc": means})

    found = levels.groupBy("instance").applyInPandas(periods, "instance string, start_s long, end_s long, level_perc double")
    before = F.lag("level_perc").over(Window.partitionBy("instance").orderBy("start_s"))
    return found.select(
        "instance",
        F.timestamp_seconds("start_s").alias("start_ts"),
        F.timestamp_seconds("end_s").alias("end_ts"),
        "level_perc",
        (F.col("level_perc") - before).alias("shift_perc"),
    )
