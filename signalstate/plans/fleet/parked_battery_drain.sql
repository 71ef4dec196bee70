WITH pairs AS (
    SELECT did, lag(device_ts) OVER series AS from_ts, device_ts AS to_ts,
        lag(soc) OVER series - soc AS lost
    FROM samples
    WHERE soc IS NOT NULL
    WINDOW series AS (PARTITION BY did ORDER BY device_ts)
),
parked AS (
    SELECT did, from_ts, to_ts, lost
    FROM pairs
    JOIN (SELECT * FROM samples WHERE ignition IS NOT NULL) USING (did)
    WHERE lost >= 0 AND device_ts <= to_ts
    GROUP BY ALL
    HAVING arg_max(ignition, device_ts) FILTER (device_ts <= from_ts) = 0
        AND count(*) FILTER (device_ts > from_ts AND ignition = 1) = 0
)
SELECT did, count(*) AS n_pairs, sum(to_ts - from_ts)::BIGINT AS parked_ms,
    sum(lost)::BIGINT AS points_lost, sum(lost) * 86400000 / sum(to_ts - from_ts) AS points_per_day
FROM parked
GROUP BY did
