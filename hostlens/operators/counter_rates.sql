-- Per-second rate of every CPU-time counter series at each minute tick, from the
-- last two distinct sample times in [t - 60 s, t], with counter resets.
-- Stated independently of the Spark plan: ticks are generated and samples are
-- range-joined to the frames holding them.
WITH clean AS (
    SELECT list_sort(list_filter(map_entries(labels), lambda e: e.value IS NOT NULL AND e.value <> '')) AS skey,
           ts,
           value
    FROM samples
    WHERE metric = 'node_cpu_seconds_total' AND labels['job'] = 'prometheus'
),
dedup AS (
    SELECT skey, ts, max(value) AS value
    FROM clean
    GROUP BY skey, ts
),
bounds AS (
    SELECT date_trunc('minute', min(ts)) - INTERVAL 2 MINUTE AS lo, max(ts) + INTERVAL 2 MINUTE AS hi
    FROM samples
),
ticks AS (
    SELECT unnest(range(lo + INTERVAL 1 SECOND, hi, INTERVAL 1 MINUTE)) AS t
    FROM bounds
),
ranked AS (
    SELECT t, d.skey, d.ts, d.value,
           row_number() OVER (PARTITION BY t, d.skey ORDER BY d.ts DESC) AS rn
    FROM dedup d
    JOIN ticks ON d.ts BETWEEN t - INTERVAL 60 SECOND AND t
),
pairs AS (
    SELECT a.t, a.skey, a.value AS v2, b.value AS v1,
           (epoch_us(a.ts) - epoch_us(b.ts)) / 1000000.0 AS dt
    FROM ranked a
    JOIN ranked b ON a.t = b.t AND a.skey = b.skey AND a.rn = 1 AND b.rn = 2
)
SELECT t AT TIME ZONE 'UTC' AS eval_ts,
       map_from_entries(skey) AS labels,
       CASE WHEN v2 < v1 AND NOT isnan(v1) AND NOT isnan(v2) THEN v2 / dt ELSE (v2 - v1) / dt END AS rate
FROM pairs
