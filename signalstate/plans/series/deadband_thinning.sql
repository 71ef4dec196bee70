WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT did, sensor_name, device_ts, reading,
        CASE sensor_name WHEN 'odometer' THEN 0.995 WHEN 'soc' THEN 1 WHEN 'speed' THEN 5 ELSE 0 END
            AS band,
        row_number() OVER (PARTITION BY did, sensor_name ORDER BY device_ts) AS place
    FROM samples
),
walk AS (
    SELECT did, sensor_name, place, struct_pack(device_ts, reading) AS kept
    FROM numbered
    WHERE place = 1
    UNION ALL
    SELECT later.did, later.sensor_name, later.place,
        CASE
            WHEN device_ts - kept.device_ts >= 3600000 OR abs(reading - kept.reading) > band
                THEN struct_pack(device_ts, reading)
            ELSE kept
        END
    FROM walk
    JOIN numbered AS later
        ON later.did = walk.did AND later.sensor_name = walk.sensor_name
        AND later.place = walk.place + 1
)
SELECT did, sensor_name, kept.device_ts, kept.reading, count(*) AS n_represented
FROM walk
GROUP BY ALL
