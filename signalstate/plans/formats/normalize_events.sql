SELECT log_partition, log_offset, did AS did_key, did, device_ts, sensor_name, value_type,
    string_value, int_value, float_value, event_time, received_time,
    row_time_text AS db_ingestion_time
FROM raw_events
