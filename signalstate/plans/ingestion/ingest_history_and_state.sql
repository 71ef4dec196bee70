SELECT did, event_time, odo, soc, speed, ignition, ingestion_time, history_rows
FROM (
    SELECT did, count(*) AS history_rows
    FROM (SELECT DISTINCT did, sensor_name, device_ts FROM raw_events)
    GROUP BY did
)
LEFT JOIN (SELECT * FROM arrival_states WHERE log_name = 'raw_log') USING (did)
