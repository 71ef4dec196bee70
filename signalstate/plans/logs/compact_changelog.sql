SELECT *
FROM (
    SELECT record_key, log_partition, log_offset, row_time, payload,
        count(*) OVER (PARTITION BY record_key) - 1 AS superseded
    FROM state_log
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY record_key ORDER BY log_offset DESC, log_partition DESC
    ) = 1
)
WHERE payload IS NOT NULL
