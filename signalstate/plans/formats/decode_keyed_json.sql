SELECT log_partition, log_offset, record_key, 'state' AS record_kind,
    did, event_time, odo, soc, speed, ignition, ingestion_time
FROM state_records
WHERE is_valid
UNION ALL BY NAME
SELECT log_partition, log_offset, record_key,
    CASE WHEN payload IS NULL THEN 'deleted' ELSE 'invalid' END AS record_kind
FROM state_records
WHERE NOT is_valid
