SELECT request_id,
    count(device_ts) AS n_rows,
    min(device_ts) AS first_ts,
    max(device_ts) AS last_ts,
    last(int_value ORDER BY device_ts) AS last_int_value,
    last(float_value ORDER BY device_ts) AS last_float_value,
    last(string_value ORDER BY device_ts) AS last_string_value
FROM lookup_requests AS request
LEFT JOIN history_store AS stored
    ON stored.did = request.did AND stored.sensor_name = request.sensor_name
    AND device_ts BETWEEN coalesce(from_ts, device_ts) AND coalesce(to_ts, device_ts)
GROUP BY request_id
