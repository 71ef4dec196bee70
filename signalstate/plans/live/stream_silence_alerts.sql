SELECT *
FROM (
    SELECT *,
        coalesce(resumed_at, (SELECT max(row_time) FROM signal_events)) - silent_from AS silent_ms
    FROM (
        SELECT did, row_time AS silent_from,
            lead(row_time) OVER (PARTITION BY did ORDER BY row_time) AS resumed_at
        FROM (SELECT DISTINCT did, row_time FROM signal_events WHERE did IS NOT NULL)
    )
)
WHERE silent_ms > 43200000
