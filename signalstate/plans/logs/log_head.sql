SELECT log_name,
    row_number() OVER (PARTITION BY log_name ORDER BY log_partition, log_offset)::INT AS row_no,
    log_partition, log_offset, row_time, record_key, payload
FROM json_records
QUALIFY row_no <= 10
