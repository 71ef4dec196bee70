SELECT did, sensor_name, state_value, history_value, history_ts,
    CASE
        WHEN did NOT IN (SELECT did FROM state_store) THEN 'no_state_row'
        WHEN state_value IS NULL THEN 'missing_in_state'
        WHEN history_value IS NULL THEN 'missing_in_history'
        ELSE 'different'
    END AS issue
FROM (
    SELECT * FROM (
        SELECT did, unnest(['odometer', 'soc', 'speed', 'ignition_status']) AS sensor_name,
            unnest([odo, soc, speed, ignition]) AS state_value
        FROM state_store
    )
    WHERE isfinite(state_value)
)
FULL JOIN (
    SELECT did, sensor_name,
        arg_max(reading, device_ts) AS history_value, max(device_ts) AS history_ts
    FROM stored_events
    WHERE did IS NOT NULL AND reading IS NOT NULL AND device_ts IS NOT NULL
    GROUP BY ALL
) USING (did, sensor_name)
WHERE state_value IS DISTINCT FROM history_value
