"""Streaming collector: a raw sample stream evaluated at every minute tick.

The single stateful operator is the per-series frame aggregate of
`series_frames`, keyed by the tick frame (an event-time window on `ts`).
With a watermark of `lateness`, a tick is final once the newest sample time
exceeds tick + lateness; in append mode its frames are then emitted once,
all in the same micro-batch, and the per-host joins and aggregates run as
ordinary batch code inside `foreachBatch`. State holds one small row per
series and open frame, so it is bounded by fleet size, not by history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hostlens.operators.envelopes import utilization_rows
from hostlens.operators.hosts import encode_snapshots, hosts_from_frames, nest_snapshot
from hostlens.operators.series import series_frames
from hostlens.plans.utilization import snapshot_points, write_lines


def closed_frames(samples: DataFrame, lateness: str = "30 seconds", job: str = "prometheus") -> DataFrame:
    """Per-series frames of a sample stream, emitted once each tick is final."""
    return series_frames(samples.withWatermark("ts", lateness), job=job)


def _start(frames: DataFrame, handle, checkpoint: str, every: str, available_now: bool) -> StreamingQuery:
    writer = frames.writeStream.outputMode("append").foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def stream_host_utilization(
    samples: DataFrame,
    output: str,
    checkpoint: str,
    lateness: str = "30 seconds",
    every: str = "1 minute",
    available_now: bool = False,
    job: str = "prometheus",
) -> StreamingQuery:
    """Append each final tick's utilization rows to `<output>/batch_id=<id>`."""

    def handle(frames: DataFrame, batch_id: int) -> None:
        rows = utilization_rows(hosts_from_frames(frames))
        rows.write.mode("overwrite").parquet(os.path.join(output, f"batch_id={batch_id}"))

    return _start(closed_frames(samples, lateness, job), handle, checkpoint, every, available_now)


def stream_snapshots(
    samples: DataFrame,
    output: str,
    points: str,
    checkpoint: str,
    lateness: str = "30 seconds",
    every: str = "1 minute",
    available_now: bool = False,
    job: str = "prometheus",
) -> StreamingQuery:
    """Emit each final tick's fleet snapshot once, as Parquet and as a line-protocol point."""

    def handle(frames: DataFrame, batch_id: int) -> None:
        snaps = encode_snapshots(nest_snapshot(hosts_from_frames(frames))).persist()
        try:
            snaps.write.mode("overwrite").parquet(os.path.join(output, f"batch_id={batch_id}"))
            write_lines(snapshot_points(snaps), os.path.join(points, f"batch_id={batch_id}"))
        finally:
            snaps.unpersist()

    return _start(closed_frames(samples, lateness, job), handle, checkpoint, every, available_now)
