SELECT make_timestamp(row_time * 1000)::DATE AS utc_day, sensor_name,
    CASE
        WHEN did IS NULL OR device_ts IS NULL THEN 'no_key'
        WHEN value_slot IS NULL THEN 'unknown_sensor'
        WHEN amount IS NULL AND (value_slot <> 'string_value' OR string_value IS NULL)
            THEN 'unreadable'
        WHEN amount < min_value OR amount > max_value THEN 'out_of_range'
        WHEN expected_tag IS NOT NULL AND value_type IS DISTINCT FROM expected_tag THEN 'wrong_tag'
        WHEN instant IS NULL THEN 'bad_time'
        ELSE 'ok'
    END AS verdict,
    count(*) AS n_events,
    count(DISTINCT did) AS n_vehicles
FROM (
    SELECT typed_events.*, value_slot, min_value, max_value,
        signal_catalog.value_type AS expected_tag,
        CASE
            WHEN value_slot = 'float_value' AND isfinite(float_value) THEN float_value
            WHEN value_slot = 'int_value' THEN integer_value
        END AS amount
    FROM typed_events
    LEFT JOIN signal_catalog USING (sensor_name)
)
GROUP BY ALL
