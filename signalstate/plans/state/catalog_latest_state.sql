SELECT did, sensor_name, state_column,
    CASE
        WHEN value_slot = 'float_value' AND isfinite(float_value) THEN float_value
        WHEN value_slot = 'int_value' THEN integer_value
    END AS number_value,
    CASE WHEN value_slot = 'string_value' THEN string_value END AS text_value,
    row_time
FROM typed_events
JOIN signal_catalog USING (sensor_name)
WHERE did IS NOT NULL AND (number_value IS NOT NULL OR text_value IS NOT NULL)
QUALIFY arrival = max(arrival) OVER (PARTITION BY did, sensor_name)
