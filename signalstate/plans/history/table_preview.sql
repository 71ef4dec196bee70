SELECT store_name,
    row_number() OVER (
        PARTITION BY store_name
        ORDER BY did NULLS LAST, sensor_name NULLS LAST, device_ts NULLS LAST
    )::INT AS row_no,
    did, sensor_name, device_ts, int_value, float_value, event_time, odo, soc, speed, ignition
FROM (
    SELECT 'history' AS store_name, * FROM history_store
    UNION ALL BY NAME SELECT 'state' AS store_name, * FROM state_store
)
QUALIFY row_no <= 3
