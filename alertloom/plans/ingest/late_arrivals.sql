WITH lags AS (
    SELECT partition_no,
        (epoch_us(max(posted) OVER so_far) - epoch_us(posted)) / 1e6 AS behind
    FROM {bus_records | messages | timed}
    WHERE posted IS NOT NULL
    WINDOW so_far AS (PARTITION BY partition_no ORDER BY offset_no)
)
SELECT partition_no,
    CASE
        WHEN behind = 0 THEN 'in_order'
        WHEN behind <= 60 THEN 'minute'
        WHEN behind <= 3600 THEN 'hour'
        WHEN behind <= 86400 THEN 'day'
        ELSE 'longer'
    END AS band,
    count(*) AS record_count, max(behind) AS max_lag_seconds
FROM lags
GROUP BY ALL
