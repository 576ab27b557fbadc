WITH timed AS (
    SELECT *, date_trunc('hour', timezone('UTC', created_at)) AS hour_start
    FROM index_docs
    WHERE created_at IS NOT NULL
),
series AS (
    SELECT midnight + to_hours(hour_no) AS hour_start, prediction
    FROM (SELECT DISTINCT hour_start::DATE::TIMESTAMP AS midnight FROM timed),
        range(24) AS clock(hour_no), (SELECT DISTINCT prediction FROM timed)
)
SELECT hour_start, prediction, count(doc_no) AS docs, count(DISTINCT id) AS alerts
FROM series LEFT JOIN timed USING (hour_start, prediction)
GROUP BY ALL
