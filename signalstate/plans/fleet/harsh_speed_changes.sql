SELECT *, (speed - previous_speed) * 1000 / greatest(elapsed_ms, 1000) AS kmh_per_second
FROM (
    SELECT did, device_ts, lag(speed) OVER series AS previous_speed, speed,
        device_ts - lag(device_ts) OVER series AS elapsed_ms
    FROM samples
    WHERE speed IS NOT NULL
    WINDOW series AS (PARTITION BY did ORDER BY device_ts)
)
WHERE abs(speed - previous_speed) * 1000 > 5 * greatest(elapsed_ms, 1000)
