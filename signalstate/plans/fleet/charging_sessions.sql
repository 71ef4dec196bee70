WITH steps AS (
    SELECT did, device_ts, soc,
        soc < lag(soc) OVER series OR device_ts - lag(device_ts) OVER series > 7200000 AS breaks
    FROM samples
    WHERE soc IS NOT NULL
    WINDOW series AS (PARTITION BY did ORDER BY device_ts)
),
rises AS (
    SELECT did,
        first(device_ts ORDER BY soc, device_ts DESC) AS start_ts,
        first(device_ts ORDER BY soc DESC, device_ts) AS end_ts,
        min(soc) AS start_soc,
        max(soc) AS end_soc
    FROM (
        SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY did ORDER BY device_ts) AS run
        FROM steps
    )
    GROUP BY did, run
)
SELECT *, (end_soc - start_soc) * 3600000 / (end_ts - start_ts) AS points_per_hour
FROM rises
WHERE end_soc - start_soc >= 5
