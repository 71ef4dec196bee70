SELECT did, sensor_name, device_ts, value_type, string_value, int_value, float_value, event_time,
    received_time, db_ingestion_time
FROM interpreted
WHERE log_name IN ('history_store', 'normalized_log')
QUALIFY row_number() OVER (
    PARTITION BY did, sensor_name, device_ts ORDER BY arrival DESC NULLS LAST
) = 1
