SELECT log_partition,
    lag(log_offset) OVER by_offset + 1 AS first_missing,
    log_offset - 1 AS last_missing,
    log_offset - lag(log_offset) OVER by_offset - 1 AS n_missing,
    lag(row_time) OVER by_offset AS row_time_before,
    row_time AS row_time_after
FROM raw_log
WINDOW by_offset AS (PARTITION BY log_partition ORDER BY log_offset)
QUALIFY n_missing > 0
