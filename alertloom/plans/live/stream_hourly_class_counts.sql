WITH records AS (
    SELECT *, sent_at > posted + INTERVAL 1 HOUR AS is_late
    FROM {bus_records | messages | timed | split | classified}
    WHERE posted IS NOT NULL
)
SELECT date_trunc('hour', posted) AS hour_start, class_name AS prediction,
    count(*) FILTER (NOT is_late) AS on_time, count(*) FILTER (is_late) AS late,
    count(DISTINCT id) FILTER (NOT is_late) AS alerts
FROM records
GROUP BY ALL
