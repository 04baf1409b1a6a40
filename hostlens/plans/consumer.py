"""Consumer jobs: message envelopes (or stored responses) to clean
utilization rows, and the collector export from stored responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlens.functions import finite_or_null, format_epoch, from_utc_text, once, parse_json, text_only
from hostlens.operators.envelopes import (
    decode_envelopes,
    decode_snapshots,
    envelope_results,
    explode_hosts,
    explode_points,
    extract_all_payloads,
    extract_payload,
    first_cell,
    message_payloads,
    utilization_rows,
)
from hostlens.operators.hosts import encode_snapshots, nest_snapshot, point_lines
from hostlens.operators.responses import hosts_from_responses
from hostlens.operators.series import EVERY_S, OFFSET_S, SECOND_US
from hostlens.schemas import MESSAGE_KEY, READINGS, UTILIZATION_COLUMNS

_KEYS = ("endpoint", "eval_ts")
# A snapshot whose host list may hold anything.
_ANY_HOSTS = T.StructType([T.StructField("MetricList", T.ArrayType(T.VariantType()))])
_RFC_3339 = r"^\d{4}-\d\d-\d\d[Tt ]\d\d:\d\d:\d\d(\.\d+)?([Zz]|[+-]\d\d:\d\d)$"


def message_hosts(messages: DataFrame, all_points: bool = False) -> DataFrame:
    """Host records carried by message envelopes.

    By default only the first point of each envelope is read; `all_points`
    reads every point of every series and result, so batched ticks survive.
    """
    envelopes = decode_envelopes(message_payloads(messages))
    payloads = extract_all_payloads(envelopes) if all_points else extract_payload(envelopes)
    return explode_hosts(decode_snapshots(payloads))


def utilization_from_messages(messages: DataFrame) -> DataFrame:
    """Clean, deduplicated utilization rows from the first point of each envelope."""
    return utilization_rows(message_hosts(messages))


def utilization_from_all_points(messages: DataFrame) -> DataFrame:
    """Clean, deduplicated utilization rows from every point of every envelope."""
    return utilization_rows(message_hosts(messages, all_points=True))


def build_snapshots_from_responses(responses: DataFrame) -> DataFrame:
    """One JSON fleet snapshot per endpoint and tick from stored responses."""
    nested = nest_snapshot(hosts_from_responses(responses), keys=_KEYS, order=("pos",))
    return encode_snapshots(nested, keys=_KEYS)


def utilization_from_responses(responses: DataFrame) -> DataFrame:
    """Clean utilization rows straight from stored responses, no message hop."""
    return utilization_rows(hosts_from_responses(responses))


def collector_points(responses: DataFrame) -> DataFrame:
    """Each endpoint's per-tick snapshot as one line-protocol point."""
    snaps = build_snapshots_from_responses(responses)
    return snaps.select(*_KEYS, point_lines(snaps, tag_columns=("endpoint",)).alias("line"))


def utilization_rollup(rows: DataFrame) -> DataFrame:
    """Capacity report: minimum, mean and maximum of each measure per host and UTC hour.

    Every row counts alike. NaN and infinite values are left out; a measure
    without any other value is null. A host is its address, whatever its name.
    """
    hour = from_utc_text(F.concat(F.substring("Timestamp", 1, 13), F.lit(":00:00")))
    figures = [
        how(finite_or_null(c)).alias(f"{c}_{name}")
        for c in UTILIZATION_COLUMNS[3:]
        for name, how in (("min", F.min), ("mean", F.avg), ("max", F.max))
    ]
    return rows.groupBy("instance_ip", hour.alias("hour")).agg(*figures)


def snapshot_delays(messages: DataFrame) -> DataFrame:
    """Per fleet and minute tick, when its snapshot came in and how long that took.

    Every tick from a fleet's first to its last has a row; one that no message
    carries has no time and 0 copies. Points without a readable time, a fleet
    tag or a host carry no tick.
    """
    envelopes = messages.select(*MESSAGE_KEY, "kafka_ts", once(envelope_results()).alias("results"))
    time, fleet, payload = (F.get("point", i) for i in range(3))
    hosts = parse_json(payload, _ANY_HOSTS)["MetricList"]
    holds_host = F.exists(hosts, lambda h: F.schema_of_variant(h).startswith("OBJECT"))
    us = F.unix_micros(F.when(time.rlike(_RFC_3339), F.try_to_timestamp(time)))
    minute = EVERY_S * SECOND_US
    tick = us - F.pmod(us - OFFSET_S * SECOND_US, F.lit(minute))
    carried = (
        explode_points(envelopes)
        .where(fleet.isNotNull() & holds_host)
        .select(fleet.alias("fleet"), tick.alias("tick"), "kafka_ts", F.struct(*MESSAGE_KEY).alias("message"))
        .where(F.col("tick").isNotNull())
        .groupBy("fleet", "tick")
        .agg(F.min("kafka_ts").alias("received_at"), F.count_distinct("message").alias("copies"))
    )
    following = F.lead("tick").over(Window.partitionBy("fleet").orderBy("tick"))
    # A tick stands for itself and for the missing ones up to the next.
    last = F.greatest(F.col("following") - minute, F.col("tick"))
    spread = carried.withColumn("following", following).withColumn(
        "at", F.explode(F.sequence("tick", F.coalesce(last, F.col("tick")), F.lit(minute)))
    )
    here = F.col("at") == F.col("tick")
    received = F.when(here, F.col("received_at"))
    return spread.select(
        "fleet",
        F.timestamp_micros("at").alias("eval_ts"),
        received.alias("received_at"),
        ((F.unix_micros(received) - F.col("at")) / SECOND_US).alias("delay_s"),
        F.when(here, F.col("copies")).otherwise(0).cast("long").alias("copies"),
    )


def _is_complete(host: Column) -> Column:
    """True for a host record that gives all nine utilization columns."""
    complete = host["Instance"].isNotNull() & host["NodeName"].isNotNull()
    for field, prefix, _ in READINGS:
        complete = complete & host[field][f"{prefix}Value"].isNotNull()
    return complete & format_epoch(host["CpuAllocated"]["CpuAllocatedTimestamp"]).isNotNull()


def _is_object(text: Column) -> Column:
    """True for text that is one valid JSON object, read as the only element of a list."""
    values = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    first, second = (F.try_variant_get(values, f"$[{i}]", "variant") for i in (0, 1))
    return F.coalesce(F.schema_of_variant(first).startswith("OBJECT"), F.lit(False)) & second.isNull()


def quarantined_messages(messages: DataFrame) -> DataFrame:
    """Messages that give the consumer no utilization row, each with the first reason that applies.

    `no_value`, `bad_envelope` (not one JSON object), `no_snapshot` (no text
    where the snapshot belongs), `bad_snapshot` (that text is not one JSON
    object), `no_hosts` or `incomplete_hosts`. Messages whose rows merely repeat
    earlier ones are fine and do not appear.
    """
    # What the consumer itself makes of a message decides whether it is set aside.
    read = messages.select(*MESSAGE_KEY, "value", once(first_cell(envelope_results())).alias("payload"))
    hosts = F.coalesce("hosts", F.array())
    useless = decode_snapshots(read).where(~F.exists(hosts, lambda h: F.coalesce(_is_complete(h), F.lit(False))))
    cell = F.try_variant_get(F.try_parse_json("value"), "$.results[0].series[0].values[0][2]", "variant")
    snapshot = F.get(F.transform(F.array(cell), text_only), 0)
    reason = (
        F.when(F.coalesce("value", F.lit("")) == F.lit(""), "no_value")
        .when(~_is_object(F.col("value")), "bad_envelope")
        .when(F.col("snapshot").isNull(), "no_snapshot")
        .when(~_is_object(F.col("snapshot")), "bad_snapshot")
        .when(~F.exists(hosts, lambda h: h.isNotNull()), "no_hosts")
        .otherwise("incomplete_hosts")
    )
    return useless.select(*MESSAGE_KEY, "value", "hosts", once(snapshot).alias("snapshot")).select(*MESSAGE_KEY, "value", reason.alias("reason"))
