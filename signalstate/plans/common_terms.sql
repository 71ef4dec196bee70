-- Terms that the jobs' SQL definitions share. DuckDB dialect.
WITH
-- Records of the three JSON logs, with the payload as `doc` if it is an object.
json_records AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS doc
    FROM (
        SELECT 'raw_log' AS log_name, * FROM raw_log
        UNION ALL BY NAME SELECT 'normalized_log' AS log_name, * FROM normalized_log
        UNION ALL BY NAME SELECT 'state_log' AS log_name, * FROM state_log
    )
),
event_records AS NOT MATERIALIZED (
    SELECT log_name, log_partition, log_offset, row_time, record_key, payload,
        doc ->> 'did' AS did,
        TRY_CAST(doc ->> 'timestamp' AS BIGINT) AS device_ts,
        doc ->> (CASE log_name WHEN 'raw_log' THEN 'name' ELSE 'sensor_name' END) AS sensor_name,
        doc ->> 'value_type' AS value_type,
        TRY_CAST(doc ->> 'float_value' AS DOUBLE) AS float_value,
        doc ->> 'string_value' AS string_value,
        doc ->> 'int_value' AS int_value,
        doc ->> 'eventTime' AS event_time,
        doc ->> 'receivedTime' AS received_time,
        doc ->> 'dbIngestion_time' AS db_ingestion_time,
        CASE
            WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'empty'
            WHEN doc IS NULL THEN 'not_object'
            WHEN (doc ->> 'timestamp') IS NOT NULL
                AND (device_ts IS NULL OR (doc ->> 'timestamp') NOT SIMILAR TO ' *[+-]?\d+ *')
                THEN 'bad_timestamp'
            WHEN (doc ->> 'float_value') IS NOT NULL AND isfinite(float_value) IS NOT TRUE
                THEN 'bad_float'
        END AS reason
    FROM json_records
    WHERE log_name <> 'state_log'
),
state_records AS NOT MATERIALIZED (
    SELECT log_partition, log_offset, record_key, payload,
        doc ->> 'did' AS did,
        doc ->> 'eventTime' AS event_time,
        TRY_CAST(doc ->> 'odo' AS DOUBLE) AS odo,
        TRY_CAST(regexp_extract(doc ->> 'soc', '^ *[+-]?\d+ *$') AS INT) AS soc,
        TRY_CAST(regexp_extract(doc ->> 'speed', '^ *[+-]?\d+ *$') AS INT) AS speed,
        TRY_CAST(regexp_extract(doc ->> 'ignition', '^ *[+-]?\d+ *$') AS INT) AS ignition,
        doc ->> 'ingestion_time' AS ingestion_time,
        doc IS NOT NULL
            AND ((doc ->> 'odo') IS NULL OR isfinite(odo) IS TRUE)
            AND ((doc ->> 'soc') IS NULL OR soc IS NOT NULL)
            AND ((doc ->> 'speed') IS NULL OR speed IS NOT NULL)
            AND ((doc ->> 'ignition') IS NULL OR ignition IS NOT NULL) AS is_valid
    FROM json_records
    WHERE log_name = 'state_log'
),
-- Events of any origin with their reading, their instants and their place in arrival order.
interpreted AS NOT MATERIALIZED (
    SELECT *,
        CASE
            WHEN sensor_name = 'odometer' AND isfinite(float_value) THEN float_value
            WHEN sensor_name IN ('soc', 'speed', 'ignition_status') THEN integer_value
        END AS reading,
        CASE sensor_name WHEN 'odometer' THEN reading END AS odo,
        CASE sensor_name WHEN 'soc' THEN integer_value END AS soc,
        CASE sensor_name WHEN 'speed' THEN integer_value END AS speed,
        CASE sensor_name WHEN 'ignition_status' THEN integer_value END AS ignition,
        epoch_us(TRY_CAST(regexp_extract(event_time, zoned) AS TIMESTAMPTZ)) // 1000 AS instant,
        epoch_us(TRY_CAST(regexp_extract(received_time, zoned) AS TIMESTAMPTZ)) // 1000 AS received,
        log_offset::HUGEINT * 4294967296 + log_partition AS arrival,
        strftime(make_timestamp(row_time * 1000), '%Y-%m-%dT%H:%M:%S.%gZ') AS row_time_text
    FROM (
        SELECT *,
            TRY_CAST(regexp_extract(int_value, '^ *[+-]?\d+ *$') AS INT) AS integer_value,
            '^\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z|[+-]\d\d:\d\d)$' AS zoned
        FROM (
            SELECT 'signal_events' AS log_name, * FROM signal_events
            UNION ALL BY NAME SELECT 'history_store' AS log_name, * FROM history_store
            UNION ALL BY NAME SELECT * FROM event_records WHERE reason IS NULL
        )
    )
),
typed_events AS (SELECT * FROM interpreted WHERE log_name = 'signal_events'),
raw_events AS (SELECT * FROM interpreted WHERE log_name = 'raw_log'),
stored_events AS (SELECT * FROM interpreted WHERE log_name = 'history_store'),
samples AS (
    SELECT did, sensor_name, device_ts, reading, odo, soc, speed, ignition,
        DATE '1970-01-01' + (device_ts // 86400000)::INT AS utc_day
    FROM stored_events
    WHERE did IS NOT NULL AND device_ts >= 946684800000 AND device_ts < 4102444800000
        AND (odo >= 0 OR soc BETWEEN 0 AND 100 OR speed BETWEEN 0 AND 180 OR ignition IN (0, 1))
),
-- The state that each log leaves when the last value to arrive wins. arg_max passes over nulls.
arrival_states AS NOT MATERIALIZED (
    SELECT log_name, did,
        arg_max(event_time, arrival) AS event_time,
        arg_max(odo, arrival) AS odo,
        arg_max(soc, arrival) AS soc,
        arg_max(speed, arrival) AS speed,
        arg_max(ignition, arrival) AS ignition,
        arg_max(row_time_text, arrival) AS ingestion_time
    FROM interpreted
    WHERE did IS NOT NULL
    GROUP BY log_name, did
),
-- Three fits of each vehicle's clock error, each over the points near the one before.
clock_points AS (
    SELECT did, device_ts - instant AS y, instant,
        (instant - min(instant) OVER (PARTITION BY did)) / 86400000 AS x,
        min(instant) OVER (PARTITION BY did) AS origin,
        count(*) OVER (PARTITION BY did) AS n_points
    FROM stored_events
    WHERE did IS NOT NULL AND device_ts BETWEEN instant - 1800000 AND instant + 1800000
),
first_fit AS (
    SELECT did, regr_intercept(y, x) AS a, regr_slope(y, x) AS b
    FROM clock_points
    GROUP BY did
    HAVING count(*) >= 10 AND max(instant) - min(instant) >= 86400000
),
second_fit AS (
    SELECT did, regr_intercept(y, x) AS a, regr_slope(y, x) AS b
    FROM clock_points JOIN first_fit AS fit USING (did)
    WHERE abs(y - fit.a - fit.b * x) <= 30000
    GROUP BY did
    HAVING count(*) >= 10 AND max(instant) - min(instant) >= 86400000
),
third_fit AS (
    SELECT did, origin, n_points, count(*) AS n_kept,
        regr_intercept(y, x) AS a, regr_slope(y, x) AS b
    FROM clock_points JOIN second_fit AS fit USING (did)
    WHERE abs(y - fit.a - fit.b * x) <= 30000
    GROUP BY did, origin, n_points
    HAVING count(*) >= 10 AND max(instant) - min(instant) >= 86400000
),
clocks AS (
    SELECT did, n_points, n_kept,
        CASE WHEN abs(a) < 0.001 THEN 0 ELSE a END AS offset_ms,
        CASE WHEN abs(b) < 0.001 THEN 0 ELSE b END AS drift_ms_per_day,
        origin
    FROM third_fit
)
