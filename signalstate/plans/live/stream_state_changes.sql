SELECT log_partition, log_offset, did, sensor_name,
    lag(reading) OVER (PARTITION BY did, sensor_name ORDER BY arrival) AS previous_reading,
    last_value(odo IGNORE NULLS) OVER so_far AS odo,
    last_value(soc IGNORE NULLS) OVER so_far AS soc,
    last_value(speed IGNORE NULLS) OVER so_far AS speed,
    last_value(ignition IGNORE NULLS) OVER so_far AS ignition
FROM typed_events
WHERE did IS NOT NULL AND reading IS NOT NULL
WINDOW so_far AS (PARTITION BY did ORDER BY arrival)
QUALIFY reading IS DISTINCT FROM previous_reading
