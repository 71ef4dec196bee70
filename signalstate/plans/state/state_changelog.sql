SELECT log_partition, log_offset, did,
    last_value(event_time IGNORE NULLS) OVER so_far AS event_time,
    last_value(odo IGNORE NULLS) OVER so_far AS odo,
    last_value(soc IGNORE NULLS) OVER so_far AS soc,
    last_value(speed IGNORE NULLS) OVER so_far AS speed,
    last_value(ignition IGNORE NULLS) OVER so_far AS ignition,
    row_time_text AS ingestion_time
FROM typed_events
WHERE did IS NOT NULL
WINDOW so_far AS (PARTITION BY did ORDER BY arrival)
