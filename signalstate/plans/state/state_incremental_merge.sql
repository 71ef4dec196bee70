SELECT did,
    coalesce(fresh.event_time, stored.event_time) AS event_time,
    coalesce(fresh.odo, stored.odo) AS odo,
    coalesce(fresh.soc, stored.soc) AS soc,
    coalesce(fresh.speed, stored.speed) AS speed,
    coalesce(fresh.ignition, stored.ignition) AS ignition,
    coalesce(fresh.ingestion_time, stored.ingestion_time) AS ingestion_time,
    CASE
        WHEN stored.did IS NULL THEN 'inserted' WHEN fresh.did IS NULL THEN 'kept' ELSE 'updated'
    END AS outcome
FROM (SELECT * FROM arrival_states WHERE log_name = 'signal_events') AS fresh
FULL JOIN state_store AS stored USING (did)
