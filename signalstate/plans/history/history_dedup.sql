SELECT did, sensor_name, device_ts, value_type, string_value, int_value, float_value, event_time,
    received_time, row_time_text AS db_ingestion_time, log_partition, log_offset,
    count(*) OVER same_key AS versions
FROM typed_events
WINDOW same_key AS (PARTITION BY did, sensor_name, device_ts)
QUALIFY arrival = max(arrival) OVER same_key
