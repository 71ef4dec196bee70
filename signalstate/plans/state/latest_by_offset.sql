SELECT did, sensor_name,
    arg_max(float_value, arrival) AS float_value,
    arg_max(int_value, arrival) AS int_value,
    arg_max(string_value, arrival) AS string_value,
    arg_max(event_time, arrival) AS event_time,
    count(*) AS n_events,
    arg_max(row_time, arrival) AS last_row_time
FROM typed_events
WHERE did IS NOT NULL AND sensor_name IS NOT NULL
GROUP BY did, sensor_name
