SELECT request_id, did, max(odo) AS odo, max(soc) AS soc, max(speed) AS speed,
    max(ignition) AS ignition, min(device_ts) AS oldest_ts, max(device_ts) AS newest_ts
FROM (
    SELECT request_id, request.did, device_ts, odo, soc, speed, ignition
    FROM lookup_requests AS request
    LEFT JOIN (SELECT * FROM stored_events WHERE reading IS NOT NULL) AS stored
        ON stored.did = request.did AND device_ts <= coalesce(to_ts, 9223372036854775807)
    QUALIFY row_number() OVER (
        PARTITION BY request_id, stored.sensor_name ORDER BY device_ts DESC
    ) = 1
)
GROUP BY request_id, did
