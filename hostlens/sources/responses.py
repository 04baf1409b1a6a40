"""Instant-query responses: the six metric queries, and a distributed fetch.

`fetch_responses` sends one HTTP GET per request row from the executors, so
the number of requests in flight scales with the number of tasks and no
response body passes through the Spark driver. The transport is a plain
function, so a recorded or stub transport can stand in for the network.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The six instant queries the collector evaluates, as PromQL text, keyed by
# the query name the response table uses.
QUERIES = {
    "cpu_allocated": 'ceil(sum by (idle, instance) (irate(node_cpu_seconds_total{job="prometheus"}[1m])))',
    "cpu_used": '100-(avg by (instance) (irate(node_cpu_seconds_total{job="prometheus",mode="idle"}[1m])) * 100)',
    "cpu_used_milli": (
        '(100-(avg by (instance) (irate(node_cpu_seconds_total{job="prometheus",mode="idle"}[1m])) * 100))'
        '*(ceil(sum by (idle, instance) (irate(node_cpu_seconds_total{job="prometheus"}[1m]))))*10'
    ),
    "mem_allocated": "node_memory_MemTotal_bytes",
    "mem_used": (
        "(((node_memory_MemTotal_bytes-(node_memory_Buffers_bytes+node_memory_Cached_bytes"
        "+node_memory_MemFree_bytes+node_memory_Slab_bytes))/node_memory_MemTotal_bytes)*100)"
        "*on(instance)group_left(nodename)(node_uname_info)"
    ),
    "mem_used_bytes": (
        "(node_memory_MemTotal_bytes-(node_memory_Buffers_bytes+node_memory_Cached_bytes"
        "+node_memory_MemFree_bytes+node_memory_Slab_bytes))"
        "*on(instance)group_left(nodename)(node_uname_info)"
    ),
}

# transport(endpoint, query_text, eval_epoch_seconds, extra) -> (http_status, body).
# `extra` holds the request row's other columns; a status of None means no answer.
Transport = Callable[[str, str, float, dict], tuple[int | None, str | None]]

FETCHED_FIELDS = [
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
]


def http_transport(scheme: str = "http", timeout_s: float = 10.0) -> Transport:
    """GET /api/v1/query with the query text and the tick as `time`.

    Certificate checks stay on for https. Any transport error gives a null
    status and body for that request only.
    """

    def send(endpoint: str, query: str, at: float, extra: dict) -> tuple[int | None, str | None]:
        params = urllib.parse.urlencode({"query": query, "time": f"{at:.3f}"})
        url = f"{scheme}://{endpoint}/api/v1/query?{params}"
        try:
            with urllib.request.urlopen(url, timeout=timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None

    return send


def query_text(name: str = "query_name") -> F.Column:
    """The PromQL text of a query name column (null for an unknown name)."""
    pairs = [x for k, v in QUERIES.items() for x in (F.lit(k), F.lit(v))]
    return F.element_at(F.create_map(*pairs), F.col(name))


def requests_at(schedule: DataFrame) -> DataFrame:
    """The six query requests of every (endpoint, eval_ts) row of `schedule`.

    A generator over a six-entry literal map: no join, and the output grows
    with the schedule only.
    """
    entries = F.map_entries(F.create_map(*[x for k, v in QUERIES.items() for x in (F.lit(k), F.lit(v))]))
    return schedule.select("endpoint", "eval_ts", F.inline(entries).alias("query_name", "query"))


def fetch_responses(
    requests: DataFrame,
    transport: Transport | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Send each request row's query to its endpoint and keep the response.

    `requests` has `endpoint`, `query` (PromQL text) and `eval_ts`, and any
    other columns, which are carried through. Output: the request columns
    plus `fetched_at`, `http_status` and `body`. Rows are spread over
    `partitions` tasks (a round-robin repartition), which bounds how many
    requests run at once; each task sends its rows one after another.
    """
    transport = transport or http_transport()
    out_schema = T.StructType(requests.schema.fields + FETCHED_FIELDS)
    extra_cols = [c for c in requests.columns if c not in ("endpoint", "query", "eval_ts")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            fetched, status, body = [], [], []
            ticks = pd.to_datetime(pdf["eval_ts"], utc=True)
            for i in range(len(pdf)):
                extra = {c: pdf[c].iloc[i] for c in extra_cols}
                code, text = transport(pdf["endpoint"].iloc[i], pdf["query"].iloc[i], ticks.iloc[i].timestamp(), extra)
                fetched.append(pd.Timestamp(time.time_ns() // 1000, unit="us", tz="UTC"))
                status.append(code)
                body.append(text)
            pdf = pdf.copy()
            pdf["fetched_at"] = fetched
            pdf["http_status"] = pd.array(status, dtype="Int32")
            pdf["body"] = body
            yield pdf

    spread = requests.repartition(partitions) if partitions else requests
    return spread.mapInPandas(run, out_schema)
