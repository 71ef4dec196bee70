WITH switches AS (
    SELECT did, device_ts, ignition
    FROM samples
    WHERE ignition IS NOT NULL
    QUALIFY ignition IS DISTINCT FROM lag(ignition) OVER (PARTITION BY did ORDER BY device_ts)
),
trips AS (
    SELECT did, device_ts AS start_ts,
        lead(device_ts) OVER (PARTITION BY did ORDER BY device_ts) AS end_ts
    FROM switches
    QUALIFY ignition = 1
)
SELECT trips.did, start_ts, end_ts,
    arg_max(odo, device_ts) - arg_min(odo, device_ts) AS distance_km,
    arg_min(soc, device_ts) - arg_max(soc, device_ts) AS soc_used,
    max(speed) AS max_speed,
    count(speed) AS speed_samples
FROM trips
JOIN samples
    ON samples.did = trips.did AND device_ts BETWEEN start_ts AND coalesce(end_ts, device_ts)
GROUP BY ALL
