SELECT did, window_start, count(*) AS n_readings, avg(speed) AS mean_speed, max(speed) AS max_speed
FROM (
    SELECT did, speed, (floor(instant / 300000)::BIGINT - unnest([0, 1])) * 300000 AS window_start
    FROM (
        SELECT DISTINCT did, device_ts, instant, speed
        FROM typed_events
        WHERE did IS NOT NULL AND instant IS NOT NULL AND speed BETWEEN 0 AND 180
    )
)
GROUP BY ALL
