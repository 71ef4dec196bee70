SELECT did, calendar.utc_day,
    arg_max(odo, device_ts) AS odo,
    arg_max(soc, device_ts) AS soc,
    arg_max(speed, device_ts) AS speed,
    arg_max(ignition, device_ts) AS ignition,
    count(*) FILTER (samples.utc_day = calendar.utc_day) AS n_samples,
    max(device_ts) AS last_ts
FROM (SELECT DISTINCT utc_day FROM samples) AS calendar
JOIN samples ON samples.utc_day <= calendar.utc_day
GROUP BY ALL
