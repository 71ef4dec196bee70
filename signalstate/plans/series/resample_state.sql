WITH grid AS (
    SELECT DISTINCT did,
        unnest(range((device_ts + 59999) // 60000 * 60000, device_ts + 300000, 60000)) AS grid_ts
    FROM samples
),
cells AS (
    SELECT *, unnest(['odometer', 'soc', 'speed', 'ignition_status']) AS sensor_name FROM grid
),
steps AS (
    SELECT *, lead(device_ts) OVER series - device_ts AS span, lead(odo) OVER series - odo AS rise
    FROM samples
    WINDOW series AS (PARTITION BY did, sensor_name ORDER BY device_ts)
)
SELECT cells.did, grid_ts,
    max(odo + CASE WHEN span <= 600000 THEN rise * (grid_ts - device_ts) / span ELSE 0 END) AS odo,
    max(soc) AS soc,
    max(speed) AS speed,
    max(ignition) AS ignition
FROM cells
ASOF JOIN steps
    ON cells.did = steps.did AND cells.sensor_name = steps.sensor_name AND grid_ts >= device_ts
GROUP BY ALL
