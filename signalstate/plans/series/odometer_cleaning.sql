WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT did, device_ts, odo, row_number() OVER (PARTITION BY did ORDER BY device_ts) AS place
    FROM samples
    WHERE odo IS NOT NULL
),
walk AS (
    SELECT *, 'anchor' AS verdict, odo AS clean_odo, device_ts AS trusted_ts, 0 AS rejections
    FROM numbered
    WHERE place = 1
    UNION ALL
    SELECT did, device_ts, odo, place, verdict,
        CASE WHEN verdict = 'rejected' THEN clean_odo ELSE odo END,
        CASE WHEN verdict = 'rejected' THEN trusted_ts ELSE device_ts END,
        CASE WHEN verdict = 'rejected' THEN rejections + 1 ELSE 0 END
    FROM (
        SELECT later.*, clean_odo, trusted_ts, rejections,
            CASE
                WHEN later.odo - clean_odo
                    BETWEEN 0 AND 1 + 180 * (later.device_ts - trusted_ts) / 3600000 THEN 'accepted'
                WHEN rejections = 3 THEN 'anchor'
                ELSE 'rejected'
            END AS verdict
        FROM walk
        JOIN numbered AS later ON later.did = walk.did AND later.place = walk.place + 1
    )
)
SELECT did, device_ts, odo, verdict, clean_odo FROM walk
