WITH intervals AS (
    SELECT time_bucket(INTERVAL 3 MINUTE, timezone('UTC', sent_at)) AS start, count(*) AS records
    FROM bus_records
    GROUP BY start
)
SELECT start::DATE AS sent_day, sum(records)::BIGINT AS record_count, count(*) AS busy_intervals,
    first(start ORDER BY records DESC, start) AS peak_start, max(records) AS peak_records
FROM intervals
GROUP BY sent_day
