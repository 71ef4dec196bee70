SELECT did, utc_day,
    coalesce(sum(rise) FILTER (rise BETWEEN 0 AND allowed), 0) AS distance_km,
    count(*) AS n_steps,
    count(*) FILTER (rise NOT BETWEEN 0 AND allowed) AS rejected_steps
FROM (
    SELECT did, utc_day, odo - lag(odo) OVER series AS rise,
        1 + 180 * (device_ts - lag(device_ts) OVER series) / 3600000 AS allowed
    FROM samples
    WHERE odo IS NOT NULL
    WINDOW series AS (PARTITION BY did ORDER BY device_ts)
)
WHERE rise IS NOT NULL
GROUP BY ALL
