SELECT moving.log_partition, moving.log_offset, moving.did, moving.instant AS speed_instant,
    moving.speed, partner.instant AS odo_instant, partner.odo
FROM (
    SELECT * FROM typed_events WHERE did IS NOT NULL AND instant IS NOT NULL AND speed IS NOT NULL
) AS moving
LEFT JOIN (SELECT * FROM typed_events WHERE odo IS NOT NULL) AS partner
    ON partner.did = moving.did AND moving.instant - partner.instant BETWEEN 0 AND 10000
QUALIFY row_number() OVER (
    PARTITION BY moving.arrival ORDER BY partner.instant DESC, partner.arrival DESC
) = 1
