SELECT request_id, did, event_time, odo, soc, speed, ignition, ingestion_time,
    state_store.did IS NOT NULL AS is_found
FROM lookup_requests
LEFT JOIN state_store USING (did)
