SELECT did, sensor_name,
    min(device_ts) AS valid_from,
    lead(min(device_ts)) OVER (PARTITION BY did, sensor_name ORDER BY min(device_ts)) AS valid_to,
    max(device_ts) AS last_seen,
    reading,
    count(*) AS n_samples
FROM (
    SELECT *, row_number() OVER (PARTITION BY did, sensor_name ORDER BY device_ts)
        - row_number() OVER (PARTITION BY did, sensor_name, reading ORDER BY device_ts) AS run
    FROM samples
)
GROUP BY did, sensor_name, reading, run
