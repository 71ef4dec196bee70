SELECT log_name, log_partition,
    count(*) AS n_records,
    min(log_offset) AS least_offset,
    max(log_offset) AS greatest_offset,
    min(row_time) AS least_row_time,
    max(row_time) AS greatest_row_time,
    count(*) - count(record_key) AS null_keys,
    count(DISTINCT record_key) AS distinct_keys,
    max(key_records) AS top_key_records
FROM (
    SELECT *,
        count(record_key) OVER (PARTITION BY log_name, log_partition, record_key) AS key_records
    FROM (
        SELECT log_name, log_partition, log_offset, row_time, record_key FROM json_records
        UNION ALL
        SELECT 'signal_events', log_partition, log_offset, row_time, did FROM signal_events
    )
)
GROUP BY ALL
