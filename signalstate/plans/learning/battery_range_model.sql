WITH driving_hours AS (
    SELECT did,
        arg_max(odo, device_ts) - arg_min(odo, device_ts) AS km,
        arg_min(soc, device_ts) - arg_max(soc, device_ts) AS used
    FROM samples
    GROUP BY did, device_ts // 3600000
    HAVING count(odo) >= 2 AND count(soc) >= 2 AND km > 0 AND km <= 180 AND used >= 0
)
SELECT did, n_hours, points_per_km,
    CASE WHEN soc BETWEEN 0 AND 100 THEN soc / nullif(points_per_km, 0) END AS range_km
FROM (
    SELECT did, count(*) AS n_hours, sum(km * used) / sum(km * km) AS points_per_km
    FROM driving_hours
    GROUP BY did
)
LEFT JOIN state_store USING (did)
