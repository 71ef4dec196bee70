SELECT did,
    coalesce(fresh.event_time, stored.event_time) AS event_time,
    coalesce(fresh.odo, CASE WHEN isfinite(stored.odo) THEN stored.odo END) AS odo,
    coalesce(fresh.soc, stored.soc) AS soc,
    coalesce(fresh.speed, stored.speed) AS speed,
    coalesce(fresh.ignition, stored.ignition) AS ignition,
    coalesce(fresh.ingestion_time, stored.ingestion_time) AS ingestion_time,
    1::BIGINT AS changelog_records
FROM (SELECT * FROM arrival_states WHERE log_name = 'raw_log') AS fresh
FULL JOIN state_store AS stored USING (did)
