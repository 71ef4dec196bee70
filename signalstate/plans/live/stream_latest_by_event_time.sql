SELECT did, sensor_name, reading, instant AS event_instant, log_partition, log_offset
FROM typed_events
WHERE did IS NOT NULL AND reading IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY did, sensor_name ORDER BY instant DESC NULLS LAST, arrival DESC
) = 1
