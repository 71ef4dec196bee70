SELECT log_partition, log_offset, did, row_time, soc,
    row_number() OVER (PARTITION BY did ORDER BY arrival) AS alert_no
FROM (
    SELECT *
    FROM (
        SELECT *, count(*) FILTER (soc >= 30) OVER (PARTITION BY did ORDER BY arrival) AS recoveries
        FROM typed_events
        WHERE did IS NOT NULL AND soc BETWEEN 0 AND 100
    )
    WHERE soc < 20
    QUALIFY arrival = min(arrival) OVER (PARTITION BY did, recoveries)
)
