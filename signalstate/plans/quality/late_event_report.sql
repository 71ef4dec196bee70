SELECT did,
    count(*) AS n_events,
    count(*) - count(measured) AS untimed_events,
    count(*) FILTER (lateness > 0) AS late_events,
    count(*) FILTER (lateness > 3600000) AS over_hour_events,
    coalesce(max(lateness), 0) AS max_lateness_ms
FROM (
    SELECT did, CASE WHEN instant <= row_time + 3600000 THEN instant END AS measured,
        max(measured) OVER (PARTITION BY did ORDER BY arrival) - measured AS lateness
    FROM typed_events
    WHERE did IS NOT NULL
)
GROUP BY did
