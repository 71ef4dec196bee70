SELECT later.log_partition, later.log_offset, later.did,
    CASE WHEN later.odo IS NULL THEN 'moving_while_off' ELSE 'odometer_backwards' END AS issue,
    later.reading, earlier.reading AS earlier_reading, earlier.row_time AS earlier_row_time
FROM (
    SELECT *, CASE WHEN odo IS NULL THEN 'ignition_status' ELSE 'odometer' END AS compared_with
    FROM typed_events
    WHERE odo IS NOT NULL OR speed > 0
) AS later
ASOF JOIN (SELECT * FROM typed_events WHERE reading IS NOT NULL) AS earlier
    ON later.did = earlier.did AND later.compared_with = earlier.sensor_name
    AND later.arrival > earlier.arrival
WHERE later.odo < earlier.odo OR earlier.ignition = 0
