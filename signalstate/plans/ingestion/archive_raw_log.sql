SELECT make_timestamp(row_time * 1000)::DATE AS utc_day, log_partition,
    count(*) AS n_records,
    count(*) FILTER (payload IS NULL) AS null_payloads,
    count(*) FILTER (payload = '') AS empty_payloads,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
    min(log_offset) AS least_offset,
    max(log_offset) AS greatest_offset
FROM raw_log
GROUP BY ALL
