SELECT log_partition, log_offset, did, odo, soc, speed, ignition,
    CASE
        WHEN reading IS NOT NULL THEN 'routed'
        WHEN sensor_name IN ('odometer', 'soc', 'speed', 'ignition_status') THEN 'unreadable'
        ELSE 'other_sensor'
    END AS outcome
FROM typed_events
