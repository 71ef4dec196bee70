SELECT
    CASE
        WHEN ignition = 0 THEN 'off'
        WHEN ignition IS DISTINCT FROM 1 OR speed IS NULL THEN 'unknown'
        WHEN speed > 0 THEN 'moving'
        ELSE 'idle'
    END AS vehicle_status,
    count(*) AS n_vehicles,
    avg(soc) FILTER (soc BETWEEN 0 AND 100) AS mean_soc
FROM (
    SELECT coalesce(fresh.soc, stored.soc) AS soc,
        coalesce(fresh.speed, stored.speed) AS speed,
        coalesce(fresh.ignition, stored.ignition) AS ignition
    FROM (SELECT * FROM arrival_states WHERE log_name = 'signal_events') AS fresh
    FULL JOIN state_store AS stored USING (did)
)
GROUP BY ALL
