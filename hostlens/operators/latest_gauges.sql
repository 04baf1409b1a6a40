-- Newest sample of each memory gauge and info series at most 5 minutes old at
-- each minute tick.
-- Stated independently of the Spark plan: ticks are generated and samples are
-- range-joined to the frames holding them.
WITH clean AS (
    SELECT metric,
           list_sort(list_filter(map_entries(labels), lambda e: e.value IS NOT NULL AND e.value <> '')) AS skey,
           ts,
           value
    FROM samples
    WHERE metric IN ('node_memory_MemTotal_bytes', 'node_memory_Buffers_bytes', 'node_memory_Cached_bytes',
                     'node_memory_MemFree_bytes', 'node_memory_Slab_bytes', 'node_uname_info')
),
dedup AS (
    SELECT metric, skey, ts, max(value) AS value
    FROM clean
    GROUP BY metric, skey, ts
),
bounds AS (
    SELECT date_trunc('minute', min(ts)) - INTERVAL 2 MINUTE AS lo, max(ts) + INTERVAL 6 MINUTE AS hi
    FROM samples
),
ticks AS (
    SELECT unnest(range(lo + INTERVAL 1 SECOND, hi, INTERVAL 1 MINUTE)) AS t
    FROM bounds
),
latest AS (
    SELECT t, d.metric, d.skey, arg_max(d.value, d.ts) AS value, max(d.ts) AS ts
    FROM dedup d
    JOIN ticks ON d.ts BETWEEN t - INTERVAL 300 SECOND AND t
    GROUP BY t, d.metric, d.skey
)
SELECT t AT TIME ZONE 'UTC' AS eval_ts, metric, map_from_entries(skey) AS labels, value, ts AT TIME ZONE 'UTC' AS ts
FROM latest
