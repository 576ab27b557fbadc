WITH hourly AS (
    SELECT floor(lat * 100)::INT AS cell_y, floor(lng * 100)::INT AS cell_x,
        date_trunc('hour', timezone('UTC', created_at)) AS hour_start, count(DISTINCT id) AS alerts
    FROM {index_docs | on_map}
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT own.*, coalesce(sum(earlier.alerts), 0)::BIGINT AS prior_alerts
FROM hourly AS own
LEFT JOIN hourly AS earlier ON earlier.cell_y = own.cell_y AND earlier.cell_x = own.cell_x
    AND date_diff('hour', earlier.hour_start, own.hour_start) BETWEEN 1 AND 24
GROUP BY ALL
HAVING own.alerts >= 5 AND 8 * own.alerts > prior_alerts
