SELECT did, event_time, odo, soc, speed, ignition, ingestion_time
FROM (
    SELECT * FROM state_store
    UNION ALL BY NAME SELECT * FROM state_records WHERE is_valid AND did IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY did ORDER BY log_offset DESC NULLS LAST, log_partition DESC
) = 1
