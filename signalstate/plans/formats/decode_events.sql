SELECT log_partition, log_offset, row_time, record_key, did, device_ts, sensor_name, value_type,
    float_value, string_value, int_value, event_time, received_time
FROM raw_events
