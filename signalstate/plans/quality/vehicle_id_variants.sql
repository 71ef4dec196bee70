SELECT did, n_events,
    first_value(did) OVER alike AS likely_did,
    first_value(n_events) OVER alike AS likely_did_events
FROM (SELECT did, count(*) AS n_events FROM signal_events WHERE did IS NOT NULL GROUP BY did)
WINDOW alike AS (PARTITION BY ltrim(lower(trim(did, ' ')), '0') ORDER BY n_events DESC, did)
QUALIFY did <> likely_did
