SELECT did, sensor_name, device_ts, versions, distinct_contents, first_row_time, last_row_time,
    CASE
        WHEN earliest.string_value IS NOT NULL AND latest.string_value IS NULL
            OR earliest.int_value IS NOT NULL AND latest.int_value IS NULL
            OR earliest.float_value IS NOT NULL AND latest.float_value IS NULL THEN 'erased'
        WHEN earliest.string_value IS DISTINCT FROM latest.string_value
            OR earliest.int_value IS DISTINCT FROM latest.int_value
            OR earliest.float_value IS DISTINCT FROM latest.float_value THEN 'value_changed'
        WHEN earliest IS DISTINCT FROM latest THEN 'metadata_changed'
        ELSE 'same'
    END AS verdict
FROM (
    SELECT did, sensor_name, device_ts,
        count(*) AS versions,
        count(DISTINCT said) AS distinct_contents,
        arg_min(row_time, arrival) AS first_row_time,
        arg_max(row_time, arrival) AS last_row_time,
        arg_min(said, arrival) AS earliest,
        arg_max(said, arrival) AS latest
    FROM (
        SELECT *, struct_pack(
            value_type, string_value, int_value, float_value, event_time, received_time
        ) AS said
        FROM typed_events
    )
    GROUP BY ALL
)
WHERE versions > 1
