WITH records AS (
    SELECT 'raw_log' AS log_name, log_partition, log_offset, row_time FROM raw_log
    UNION ALL SELECT 'normalized_log', log_partition, log_offset, row_time FROM normalized_log
    UNION ALL SELECT 'signal_events', log_partition, log_offset, row_time FROM signal_events
),
judged AS (
    SELECT *,
        row_time < epoch_ms(TIMESTAMP '2026-03-10') AS is_old,
        bool_or(NOT is_old) OVER (PARTITION BY log_name, log_partition ORDER BY log_offset) AS kept
    FROM records
)
SELECT log_name, log_partition,
    count(*) FILTER (NOT kept) AS removed_records,
    count(*) FILTER (kept) AS kept_records,
    count(*) FILTER (kept AND is_old) AS overdue_records,
    coalesce(min(log_offset) FILTER (kept), max(log_offset) + 1) AS start_offset,
    min(row_time) FILTER (kept) AS oldest_row_time
FROM judged
GROUP BY log_name, log_partition
