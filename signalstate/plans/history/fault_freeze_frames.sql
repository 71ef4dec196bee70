SELECT did, device_ts, fault, max(odo) AS odo, max(soc) AS soc, max(speed) AS speed,
    max(ignition) AS ignition, min(read_at) AS oldest_ts, max(read_at) AS newest_ts
FROM (
    SELECT raised.did, raised.device_ts, raised.string_value AS fault,
        stored.device_ts AS read_at, odo, soc, speed, ignition
    FROM history_store AS raised
    LEFT JOIN (SELECT * FROM stored_events WHERE reading IS NOT NULL) AS stored
        ON stored.did = raised.did AND stored.device_ts <= raised.device_ts
    WHERE raised.sensor_name = 'fault_code' AND fault <> ''
        AND raised.did IS NOT NULL AND raised.device_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY raised.did, raised.device_ts, stored.sensor_name ORDER BY read_at DESC
    ) = 1
)
GROUP BY ALL
