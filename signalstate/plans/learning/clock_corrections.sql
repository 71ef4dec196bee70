SELECT did, sensor_name, device_ts,
    origin + round((device_ts - origin - offset_ms) / (1 + drift_ms_per_day / 86400000))::BIGINT
        AS corrected_ts
FROM history_store
JOIN clocks USING (did)
WHERE device_ts >= 946684800000 AND device_ts < 4102444800000
