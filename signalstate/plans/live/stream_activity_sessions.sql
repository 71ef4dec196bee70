SELECT did, min(instant) AS first_instant, max(instant) AS last_instant, count(*) AS n_events,
    count(*) FILTER (sensor_name = 'speed') AS speed_events
FROM (
    SELECT *, count(*) FILTER (gap > 900000) OVER (PARTITION BY did ORDER BY instant) AS session_no
    FROM (
        SELECT *, instant - lag(instant) OVER (PARTITION BY did ORDER BY instant) AS gap
        FROM typed_events
        WHERE did IS NOT NULL AND instant IS NOT NULL
    )
)
GROUP BY did, session_no
