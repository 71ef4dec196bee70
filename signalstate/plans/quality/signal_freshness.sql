WITH updates AS (
    SELECT did, sensor_name,
        max(row_time) FILTER (arrival = last_reading) AS updated_at,
        count(*) FILTER (last_reading IS NULL OR arrival > last_reading) AS misses
    FROM (
        SELECT *, max(CASE WHEN reading IS NOT NULL THEN arrival END)
            OVER (PARTITION BY did, sensor_name) AS last_reading
        FROM typed_events
    )
    GROUP BY ALL
)
SELECT did, sensor_name, updated_at, newest - updated_at AS age_ms,
    CASE WHEN age_ms IS NULL THEN 'missing' WHEN age_ms > 86400000 THEN 'stale' ELSE 'fresh' END
        AS freshness,
    coalesce(misses, 0) AS unreadable_since
FROM (
    SELECT did, unnest(['odometer', 'soc', 'speed', 'ignition_status']) AS sensor_name,
        (SELECT max(row_time) FROM signal_events) AS newest
    FROM (SELECT DISTINCT did FROM signal_events WHERE did IS NOT NULL)
)
LEFT JOIN updates USING (did, sensor_name)
