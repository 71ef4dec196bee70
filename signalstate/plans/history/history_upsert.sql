SELECT did, sensor_name, device_ts, value_type, string_value, int_value, float_value, event_time,
    received_time, coalesce(row_time_text, db_ingestion_time) AS db_ingestion_time,
    CASE
        WHEN arrival IS NULL THEN 'kept'
        WHEN bool_or(arrival IS NULL) OVER same_key THEN 'replaced'
        ELSE 'inserted'
    END AS outcome
FROM interpreted
WHERE log_name IN ('history_store', 'signal_events')
WINDOW same_key AS (PARTITION BY did, sensor_name, device_ts)
QUALIFY arrival IS NOT DISTINCT FROM max(arrival) OVER same_key
