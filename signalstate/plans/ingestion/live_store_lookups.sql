WITH history AS (
    SELECT did, sensor_name, device_ts FROM history_store
    UNION SELECT did, sensor_name, device_ts FROM raw_events
),
series AS (
    SELECT request_id, did,
        count(*) FILTER (
            device_ts BETWEEN coalesce(from_ts, device_ts) AND coalesce(to_ts, device_ts)
        ) AS n_rows,
        max(device_ts) AS newest_ts
    FROM lookup_requests LEFT JOIN history USING (did, sensor_name)
    GROUP BY request_id, did
)
SELECT request_id, n_rows, newest_ts,
    coalesce(fresh.odo, stored.odo) AS odo,
    coalesce(fresh.soc, stored.soc) AS soc,
    coalesce(fresh.speed, stored.speed) AS speed,
    coalesce(fresh.ignition, stored.ignition) AS ignition
FROM series
LEFT JOIN (SELECT * FROM arrival_states WHERE log_name = 'raw_log') AS fresh USING (did)
LEFT JOIN state_store AS stored USING (did)
