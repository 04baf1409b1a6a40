"""Declared schemas of every table and wire format the jobs read or write.

Nothing is inferred: scans, streams and JSON decoding all use these.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw scraped samples: one row per (series, time).
SAMPLE_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("labels", T.MapType(T.StringType(), T.StringType())),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
    ]
)

# Log of pushed samples: one row per sample received.
ARRIVAL_SCHEMA = T.StructType([*SAMPLE_SCHEMA.fields, T.StructField("received_at", T.TimestampType())])

# Stored instant-query HTTP responses.
RESPONSE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("query_name", T.StringType()),
        T.StructField("eval_ts", T.TimestampType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Body of an instant-query response. The sample pair is [seconds, "text"];
# the number arrives as its JSON text.
RESPONSE_BODY_SCHEMA = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField("resultType", T.StringType()),
                    T.StructField(
                        "result",
                        T.ArrayType(T.StringType()),
                    ),
                ]
            ),
        ),
    ]
)

# One element of data.result, kept as text above so that each is parsed by itself.
RESULT_ELEMENT_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.MapType(T.StringType(), T.StringType())),
        T.StructField("value", T.ArrayType(T.StringType())),
    ]
)

# Message records of the relayed topic.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]

# Query-result envelope held in a message value. The name is read as any JSON
# value, since a text column would also take numbers.
SERIES_SCHEMA = T.StructType(
    [
        T.StructField("name", T.VariantType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("values", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)
RESULTS_TYPE = T.ArrayType(T.StructType([T.StructField("series", T.ArrayType(SERIES_SCHEMA))]))
ENVELOPE_SCHEMA = T.StructType([T.StructField("results", RESULTS_TYPE)])

# The six readings of a host record, in record order:
# (record field, key prefix inside the reading, metric query name).
# The prefixes are irregular and case-sensitive in the wire format.
READINGS = [
    ("CpuAllocated", "CpuAllocated", "cpu_allocated"),
    ("CpuUsed", "CpuUsed", "cpu_used"),
    ("CpuUsedMilli", "CpuUsedMilli", "cpu_used_milli"),
    ("MemoryAllocated", "MemAllocated", "mem_allocated"),
    ("MemoryUsed", "MemoryUsed", "mem_used"),
    ("MemoryUsedBytes", "MemUsedByte", "mem_used_bytes"),
]


def reading_type(prefix: str) -> T.StructType:
    """A reading: the evaluation time in epoch seconds and the value."""
    return T.StructType(
        [
            T.StructField(f"{prefix}Timestamp", T.DoubleType()),
            T.StructField(f"{prefix}Value", T.DoubleType()),
        ]
    )


_READING_FIELDS = [T.StructField(field, reading_type(prefix)) for field, prefix, _ in READINGS]
HOST_NAMES = ["Instance", "NodeName"]
HOST_RECORD_SCHEMA = T.StructType([*(T.StructField(n, T.StringType()) for n in HOST_NAMES), *_READING_FIELDS])
# The same as it is parsed, with names of any type.
PARSED_HOST_SCHEMA = T.StructType([*(T.StructField(n, T.VariantType()) for n in HOST_NAMES), *_READING_FIELDS])

# Fleet snapshot: the host records of one tick, each kept as text to be parsed by itself.
SNAPSHOT_SCHEMA = T.StructType([T.StructField("MetricList", T.ArrayType(T.StringType()))])

# One encoded fleet snapshot per tick, as the collector stores it.
SNAPSHOT_ROW_SCHEMA = T.StructType(
    [T.StructField("eval_ts", T.TimestampType()), T.StructField("snapshot", T.StringType())]
)

# Flat utilization row, in output order.
UTILIZATION_SCHEMA = T.StructType(
    [
        T.StructField("instance_ip", T.StringType()),
        T.StructField("instance_name", T.StringType()),
        T.StructField("Timestamp", T.StringType()),
        T.StructField("cpu_allocated_mcores", T.DoubleType()),
        T.StructField("cpu_used_perc", T.DoubleType()),
        T.StructField("cpu_used_mcores", T.DoubleType()),
        T.StructField("mem_allocated_kibs", T.DoubleType()),
        T.StructField("mem_used_perc", T.DoubleType()),
        T.StructField("mem_used_kibs", T.DoubleType()),
    ]
)
UTILIZATION_COLUMNS = [f.name for f in UTILIZATION_SCHEMA.fields]

# Metric names the utilization jobs read.
CPU_METRIC = "node_cpu_seconds_total"
MEM_TOTAL = "node_memory_MemTotal_bytes"
MEM_BUFFERS = "node_memory_Buffers_bytes"
MEM_CACHED = "node_memory_Cached_bytes"
MEM_FREE = "node_memory_MemFree_bytes"
MEM_SLAB = "node_memory_Slab_bytes"
MEMORY_GAUGES = [MEM_TOTAL, MEM_BUFFERS, MEM_CACHED, MEM_FREE, MEM_SLAB]
INFO_METRIC = "node_uname_info"
