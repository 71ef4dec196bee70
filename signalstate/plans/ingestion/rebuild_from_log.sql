SELECT did, sensor_name, device_ts, value_type, string_value, int_value, float_value, event_time,
    received_time, row_time_text AS db_ingestion_time
FROM raw_events
QUALIFY arrival = max(arrival) OVER (PARTITION BY did, sensor_name, device_ts)
