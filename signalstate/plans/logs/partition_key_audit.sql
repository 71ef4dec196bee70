SELECT did,
    count(*) AS n_records,
    count(*) FILTER (record_key IS NULL) AS keyless,
    count(*) FILTER (record_key <> did) AS miskeyed,
    count(DISTINCT log_partition) AS n_partitions,
    first(log_partition ORDER BY held DESC, log_partition) AS main_partition
FROM (SELECT *, count(*) OVER (PARTITION BY did, log_partition) AS held FROM raw_events)
WHERE did IS NOT NULL
GROUP BY did
HAVING keyless > 0 OR miskeyed > 0 OR n_partitions > 1
