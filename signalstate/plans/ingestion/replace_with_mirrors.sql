WITH versions AS (
    SELECT 'history' AS store_name, did, sensor_name, device_ts, int_value, float_value,
        row_time_text AS ingestion_time, arrival
    FROM raw_events
    UNION ALL BY NAME
    SELECT 'history' AS store_name, did, sensor_name, device_ts, int_value, float_value,
        db_ingestion_time AS ingestion_time
    FROM history_store
    UNION ALL BY NAME
    SELECT 'state' AS store_name, *, 0 AS arrival FROM arrival_states WHERE log_name = 'raw_log'
    UNION ALL BY NAME
    SELECT 'state' AS store_name, * FROM state_store
)
SELECT store_name, did, sensor_name, device_ts, int_value,
    CASE WHEN isfinite(float_value) THEN float_value END AS float_value,
    CASE WHEN isfinite(odo) THEN odo END AS odo,
    soc, speed, ignition, ingestion_time
FROM versions
QUALIFY 1 = row_number() OVER (
    PARTITION BY store_name, did, sensor_name, device_ts ORDER BY arrival DESC NULLS LAST
)
