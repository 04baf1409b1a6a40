-- Used memory bytes per host label set and minute tick, named after the
-- host's single info series and multiplied by its value.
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
),
mem AS (
    SELECT t, skey,
           coalesce(map_from_entries(skey)['instance'], '') AS instance,
           max(value) FILTER (WHERE metric = 'node_memory_MemTotal_bytes') AS total,
           max(value) FILTER (WHERE metric = 'node_memory_Buffers_bytes') AS buffers,
           max(value) FILTER (WHERE metric = 'node_memory_Cached_bytes') AS cached,
           max(value) FILTER (WHERE metric = 'node_memory_MemFree_bytes') AS free,
           max(value) FILTER (WHERE metric = 'node_memory_Slab_bytes') AS slab,
           count(DISTINCT metric) AS gauges
    FROM latest
    WHERE metric <> 'node_uname_info'
    GROUP BY t, skey
),
info AS (
    SELECT t,
           coalesce(map_from_entries(skey)['instance'], '') AS instance,
           count(*) AS sets,
           max(map_from_entries(skey)['nodename']) AS nodename,
           max(value) AS info_value
    FROM latest
    WHERE metric = 'node_uname_info'
    GROUP BY t, instance
),
named AS (
    SELECT m.t,
           map_from_entries(list_sort(list_concat(
               list_filter(m.skey, lambda e: e.key <> 'nodename'),
               CASE WHEN i.nodename IS NULL THEN [] ELSE [{'key': 'nodename', 'value': i.nodename}] END
           ))) AS labels,
           m.total,
           m.total - (m.buffers + m.cached + m.free + m.slab) AS used,
           i.info_value
    FROM mem m
    JOIN info i ON i.t = m.t AND i.instance = m.instance AND i.sets = 1
    WHERE m.gauges = 5
)
SELECT t AT TIME ZONE 'UTC' AS eval_ts, labels, used * info_value AS value
FROM named
