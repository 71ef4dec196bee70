SELECT field_name,
    CASE json_type(doc, '$."' || field_name || '"')
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object'
        ELSE 'number'
    END AS json_kind,
    field_name IN ('did', 'timestamp', 'name', 'value_type', 'float_value', 'string_value',
        'int_value', 'eventTime', 'receivedTime') AS is_declared,
    count(*) AS n_records,
    min(row_time) AS first_row_time,
    max(row_time) AS last_row_time
FROM (
    SELECT doc, row_time, unnest(json_keys(doc)) AS field_name
    FROM json_records
    WHERE log_name = 'raw_log'
)
GROUP BY ALL
