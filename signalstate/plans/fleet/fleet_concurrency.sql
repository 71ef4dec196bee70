WITH holds AS (
    SELECT device_ts,
        least(lead(device_ts) OVER (PARTITION BY did ORDER BY device_ts), device_ts + 1800000)
            AS until_ts
    FROM samples
    WHERE ignition IS NOT NULL
    QUALIFY ignition = 1
),
spans AS (
    SELECT hour_start, greatest(device_ts, hour_start) AS from_ts,
        least(until_ts, hour_start + 3600000) AS to_ts
    FROM (
        SELECT *, unnest(range(device_ts // 3600000 * 3600000, until_ts, 3600000)) AS hour_start
        FROM holds
    )
),
levels AS (
    SELECT hour_start, ts, count(*) AS vehicles
    FROM (SELECT DISTINCT hour_start, from_ts AS ts FROM spans)
    JOIN spans USING (hour_start)
    WHERE from_ts <= ts AND ts < to_ts
    GROUP BY ALL
)
SELECT hour_start, max(vehicles) AS peak_vehicles, first(ts ORDER BY vehicles DESC, ts) AS peak_ts,
    on_ms / 3600000 AS mean_vehicles
FROM levels
JOIN (SELECT hour_start, sum(to_ts - from_ts) AS on_ms FROM spans GROUP BY ALL) USING (hour_start)
GROUP BY hour_start, on_ms
