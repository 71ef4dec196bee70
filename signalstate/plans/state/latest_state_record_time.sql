SELECT did,
    arg_max(event_time, place) AS event_time,
    arg_max(odo, place) AS odo,
    arg_max(soc, place) AS soc,
    arg_max(speed, place) AS speed,
    arg_max(ignition, place) AS ignition,
    arg_max(row_time_text, place) AS ingestion_time,
    count(DISTINCT log_partition) AS n_partitions
FROM (
    SELECT *, row_number() OVER (ORDER BY row_time, log_partition, log_offset) AS place
    FROM raw_events
)
WHERE did IS NOT NULL
GROUP BY did
