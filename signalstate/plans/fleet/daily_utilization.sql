WITH holds AS (
    SELECT did, speed, ignition, day_no,
        greatest(device_ts, day_no * 86400000) AS from_ts,
        least(until_ts, (day_no + 1) * 86400000) AS to_ts
    FROM (
        SELECT *,
            unnest(generate_series(device_ts // 86400000, (until_ts - 1) // 86400000)) AS day_no
        FROM (
            SELECT *, least(
                lead(device_ts) OVER (PARTITION BY did, sensor_name ORDER BY device_ts),
                device_ts + 1800000
            ) AS until_ts
            FROM samples
        )
    )
),
switched_on AS (SELECT * FROM holds WHERE ignition = 1),
with_speed AS (
    SELECT did, day_no, driven.speed,
        least(driven.to_ts, switched_on.to_ts) - greatest(driven.from_ts, switched_on.from_ts) AS ms
    FROM switched_on
    JOIN holds AS driven USING (did, day_no)
    WHERE driven.speed IS NOT NULL AND ms > 0
)
SELECT did, DATE '1970-01-01' + day_no::INT AS utc_day, on_ms,
    coalesce(sum(ms) FILTER (speed > 0), 0)::BIGINT AS moving_ms,
    coalesce(sum(ms) FILTER (speed = 0), 0)::BIGINT AS idle_ms,
    sum(speed * ms) / sum(ms) AS mean_speed
FROM (SELECT did, day_no, sum(to_ts - from_ts)::BIGINT AS on_ms FROM switched_on GROUP BY ALL)
LEFT JOIN with_speed USING (did, day_no)
GROUP BY ALL
