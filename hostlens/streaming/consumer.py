"""Streaming consumer: message topic -> utilization rows, per micro-batch.

The source is a Kafka topic, or any file stream with the same columns. Each
micro-batch goes through the batch consumer operators inside
`foreachBatch`; offsets are checkpointed, and each batch's output replaces
its own folder, so a restart neither loses nor doubles a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostlens.functions import from_utc_text
from hostlens.operators.envelopes import drop_incomplete, flat_columns
from hostlens.plans.consumer import message_hosts, utilization_from_messages
from hostlens.schemas import MESSAGE_SCHEMA, UTILIZATION_COLUMNS
from hostlens.streaming.sinks import BatchSink, batch_folder_sink, skip_empty_batches


def read_messages(
    spark: SparkSession,
    topics: list[str] | None = None,
    fmt: str = "kafka",
    path: str | None = None,
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to one or several topics as a stream of text keys and values.

    With `fmt='kafka'`, `options` must hold `kafka.bootstrap.servers` (and may
    hold a consumer group); records are projected to topic, partition,
    offset, time, key and value. Any other format reads files with the
    message columns from `path`, filtered to `topics` when given.
    """
    options = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", ",".join(topics or []))
        for k, v in options.items():
            reader = reader.option(k, v)
        raw = reader.load()
        return raw.select(
            "topic",
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"),
            F.col("timestamp").alias("kafka_ts"),
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
        )
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format(fmt)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in options.items():
        reader = reader.option(k, v)
    stream = reader.load(path)
    return stream.where(F.col("topic").isin(topics)) if topics else stream


def _trigger(writer, every: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=every or "2 seconds")


def stream_utilization(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    every: str = "2 seconds",
    available_now: bool = False,
    sink: BatchSink | None = None,
) -> StreamingQuery:
    """Turn each micro-batch's envelopes into clean rows and write them.

    Dedup covers one batch only: a value repeated in a later batch is
    written again. Batches without input records write nothing.
    """
    sink = sink or batch_folder_sink(output)
    writer = messages.writeStream.foreachBatch(skip_empty_batches(utilization_from_messages, sink)).option(
        "checkpointLocation", checkpoint
    )
    return _trigger(writer, every, available_now).start()


def stream_current_utilization(
    messages: DataFrame, output: str, checkpoint: str, every: str = "2 seconds", available_now: bool = False
) -> StreamingQuery:
    """Keep each host's newest utilization row, in whatever order messages come in.

    Every batch writes the whole table, one row for each host, to a folder of its
    own under `output`; the newest folder is the current table. Of different
    rows for one minute, the greatest counts.
    """
    rows = drop_incomplete(message_hosts(messages, all_points=True).select(*flat_columns()))
    by_time = F.struct("Timestamp", *[c for c in UTILIZATION_COLUMNS if c not in ("instance_ip", "Timestamp")])
    newest = rows.groupBy("instance_ip").agg(F.max(by_time).alias("newest"))
    table = newest.select("instance_ip", "newest.*").select(*UTILIZATION_COLUMNS)
    writer = table.writeStream.outputMode("complete").foreachBatch(batch_folder_sink(output)).option("checkpointLocation", checkpoint)
    return _trigger(writer, every, available_now).start()


def deduplicated_rows(messages: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Clean rows of a message stream, deduplicated across batches.

    Event time is the row's Timestamp. A row equal to one already emitted
    within the horizon is dropped, and so is a row older than the watermark
    (newest time seen minus `lateness`); state older than the watermark is
    evicted, so it stays bounded by the horizon.
    """
    rows = drop_incomplete(message_hosts(messages).select(*flat_columns()))
    timed = rows.withColumn("event_time", from_utc_text("Timestamp")).withWatermark("event_time", lateness)
    return timed.dropDuplicates([*UTILIZATION_COLUMNS, "event_time"]).select(*UTILIZATION_COLUMNS)


def stream_utilization_dedup(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    lateness: str = "10 minutes",
    every: str = "2 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """The streaming consumer with cross-batch dedup inside an event-time horizon."""
    rows = deduplicated_rows(messages, lateness)
    writer = rows.writeStream.outputMode("append").foreachBatch(batch_folder_sink(output)).option(
        "checkpointLocation", checkpoint
    )
    return _trigger(writer, every, available_now).start()
