-- Per-host, per-minute utilization from raw samples, stated independently of
-- the Spark plan: ticks are generated explicitly, samples are range-joined to
-- the frames holding them, and the last two samples are found by ranking.
WITH clean AS (
    SELECT metric,
           list_sort(list_filter(map_entries(labels), lambda e: e.value IS NOT NULL AND e.value <> '')) AS skey,
           ts,
           value
    FROM samples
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
cpu_ranked AS (
    SELECT t, d.skey, d.ts, d.value,
           row_number() OVER (PARTITION BY t, d.skey ORDER BY d.ts DESC) AS rn
    FROM dedup d
    JOIN ticks ON d.ts BETWEEN t - INTERVAL 60 SECOND AND t
    WHERE d.metric = 'node_cpu_seconds_total'
      AND list_contains(d.skey, {'key': 'job', 'value': 'prometheus'})
),
cpu_pairs AS (
    SELECT a.t, a.skey, a.value AS v2, b.value AS v1,
           (epoch_us(a.ts) - epoch_us(b.ts)) / 1000000.0 AS dt
    FROM cpu_ranked a
    JOIN cpu_ranked b ON a.t = b.t AND a.skey = b.skey AND a.rn = 1 AND b.rn = 2
),
cpu_rates AS (
    SELECT t,
           coalesce(map_from_entries(skey)['instance'], '') AS instance,
           map_from_entries(skey)['mode'] AS mode,
           CASE WHEN v2 < v1 AND NOT isnan(v1) AND NOT isnan(v2) THEN v2 / dt ELSE (v2 - v1) / dt END AS rate
    FROM cpu_pairs
),
cpu AS (
    SELECT t, instance,
           ceil(round(sum(rate), 9)) AS cores,
           100.0 - avg(rate) FILTER (WHERE mode = 'idle') * 100.0 AS busy
    FROM cpu_rates
    GROUP BY t, instance
),
latest AS (
    SELECT t, d.metric, d.skey, arg_max(d.value, d.ts) AS value
    FROM dedup d
    JOIN ticks ON d.ts BETWEEN t - INTERVAL 300 SECOND AND t
    WHERE d.metric IN ('node_memory_MemTotal_bytes', 'node_memory_Buffers_bytes',
                       'node_memory_Cached_bytes', 'node_memory_MemFree_bytes',
                       'node_memory_Slab_bytes', 'node_uname_info')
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
hosts AS (
    SELECT m.t, m.instance, coalesce(i.nodename, '') AS nodename,
           c.cores, c.busy, c.busy * c.cores * 10.0 AS milli,
           m.total,
           CASE WHEN m.total = 0 THEN NULL
                ELSE (m.total - (m.buffers + m.cached + m.free + m.slab)) / m.total * 100.0 * i.info_value END AS pct,
           (m.total - (m.buffers + m.cached + m.free + m.slab)) * i.info_value AS used
    FROM mem m
    JOIN info i ON i.t = m.t AND i.instance = m.instance AND i.sets = 1
    JOIN cpu c ON c.t = m.t AND c.instance = m.instance
    WHERE m.gauges = 5
)
SELECT DISTINCT
       instance AS instance_ip,
       nodename AS instance_name,
       strftime(t AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS "Timestamp",
       cores * 1000 AS cpu_allocated_mcores,
       busy AS cpu_used_perc,
       milli AS cpu_used_mcores,
       total / 1024 AS mem_allocated_kibs,
       pct AS mem_used_perc,
       used / 1024 AS mem_used_kibs
FROM hosts
WHERE isfinite(cores) AND isfinite(busy) AND isfinite(milli)
  AND isfinite(total) AND isfinite(pct) AND isfinite(used)
