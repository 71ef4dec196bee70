SELECT did, device_ts, sensor_name,
    CASE WHEN sensor_name = 'odometer' THEN '0' ELSE '1' END AS value_type,
    CASE WHEN sensor_name = 'odometer' THEN round_even(amount * 100, 0) / 100 END AS float_value,
    CASE WHEN sensor_name <> 'odometer' THEN trunc(amount)::BIGINT::VARCHAR END AS int_value,
    replace(strftime(measured, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS event_time,
    replace(strftime(received, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS received_time
FROM (
    SELECT did, device_ts,
        make_timestamp(device_ts * 1000) AS measured,
        make_timestamp(coalesce(received_ts, device_ts) * 1000) AS received,
        unnest(['odometer', 'soc', 'speed', 'ignition_status']) AS sensor_name,
        unnest([odo, soc, speed, ignition]) AS amount
    FROM device_snapshots
    WHERE did IS NOT NULL AND device_ts IS NOT NULL
)
WHERE abs(amount) < 1e15
