SELECT time_bucket(INTERVAL 15 MINUTE, posted) - to_minutes(earlier) AS window_start,
    floor(lat * 100)::INT AS cell_y, floor(lng * 100)::INT AS cell_x, count(DISTINCT id) AS alerts
FROM (
    SELECT *, unnest([0, 15, 30, 45]) AS earlier
    FROM {bus_records | messages | timed | split | geocoded}
    WHERE id IS NOT NULL AND posted IS NOT NULL AND located
)
GROUP BY ALL
