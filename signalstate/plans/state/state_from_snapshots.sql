SELECT did,
    last(odo ORDER BY device_ts, odo) FILTER (odo IS NOT NULL) AS odo,
    last(soc ORDER BY device_ts, soc) FILTER (soc IS NOT NULL) AS soc,
    last(speed ORDER BY device_ts, speed) FILTER (speed IS NOT NULL) AS speed,
    last(ignition ORDER BY device_ts, ignition) FILTER (ignition IS NOT NULL) AS ignition,
    max(device_ts) AS last_ts
FROM (
    SELECT did, device_ts,
        CASE WHEN abs(odo) < 1e15 THEN round_even(odo * 100, 0) / 100 END AS odo,
        TRY_CAST(trunc(soc) AS INT) AS soc,
        TRY_CAST(trunc(speed) AS INT) AS speed,
        ignition
    FROM device_snapshots
    WHERE did IS NOT NULL AND device_ts IS NOT NULL
)
WHERE coalesce(odo, soc, speed, ignition) IS NOT NULL
GROUP BY did
