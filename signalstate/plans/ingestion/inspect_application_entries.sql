-- All that the census says but stored_records, which depends on how the log fell into batches.
WITH last_per_vehicle AS (
    SELECT did, arg_max(row_time, arrival) AS row_time
    FROM raw_events
    WHERE did IS NOT NULL
    GROUP BY did
),
entries AS (
    SELECT 'quarantine' AS output_name, NULL AS did, row_time
    FROM event_records
    WHERE log_name = 'raw_log' AND reason IS NOT NULL
    UNION ALL SELECT 'normalized', did, row_time FROM raw_events
    UNION ALL
    SELECT 'history', did, arg_max(row_time, arrival)
    FROM raw_events
    GROUP BY did, sensor_name, device_ts
    UNION ALL SELECT 'changelog', * FROM last_per_vehicle
    UNION ALL SELECT 'state', * FROM last_per_vehicle
)
SELECT output_name,
    count(*) AS n_entries,
    count(DISTINCT did) AS n_vehicles,
    count(*) FILTER (did IS NULL AND output_name <> 'quarantine') AS null_dids,
    min(row_time) AS least_row_time,
    max(row_time) AS greatest_row_time
FROM entries
GROUP BY output_name
