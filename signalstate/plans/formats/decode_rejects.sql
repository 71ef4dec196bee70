SELECT log_partition, log_offset, row_time, record_key, payload, reason
FROM event_records
WHERE log_name = 'raw_log' AND reason IS NOT NULL
