SELECT grain, did, sensor_name, device_ts // length_ms * length_ms AS period_start,
    count(*) AS n_samples,
    min(reading) AS min_reading,
    max(reading) AS max_reading,
    avg(reading) AS mean_reading,
    arg_min(reading, device_ts) AS first_reading,
    arg_max(reading, device_ts) AS last_reading
FROM (
    SELECT *, unnest(['hour', 'day']) AS grain, unnest([3600000, 86400000]) AS length_ms
    FROM samples
)
GROUP BY ALL
