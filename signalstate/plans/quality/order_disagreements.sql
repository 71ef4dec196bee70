SELECT did, sensor_name,
    last(reading ORDER BY arrival) AS arrival_value,
    last(reading ORDER BY instant NULLS FIRST, arrival) AS newest_value,
    last(instant ORDER BY arrival) AS arrival_instant,
    max(instant) AS newest_instant
FROM typed_events
WHERE did IS NOT NULL AND reading IS NOT NULL
GROUP BY did, sensor_name
HAVING arrival_value <> newest_value
