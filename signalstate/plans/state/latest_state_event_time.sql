SELECT did,
    arg_max(event_time, place) AS event_time,
    arg_max(odo, place) AS odo,
    arg_max(soc, place) AS soc,
    arg_max(speed, place) AS speed,
    arg_max(ignition, place) AS ignition,
    arg_max(row_time_text, arrival) AS ingestion_time
FROM (
    SELECT *, row_number() OVER (ORDER BY instant NULLS FIRST, arrival) AS place FROM typed_events
)
WHERE did IS NOT NULL
GROUP BY did
