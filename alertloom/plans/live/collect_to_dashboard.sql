WITH published AS (
    SELECT item ->> 'id' AS id, item ->> 'created_at' AS created_at, item ->> 'text' AS text
    FROM (SELECT unnest(items) AS item FROM {search_responses | answered})
)
SELECT date_trunc('hour', posted) AS hour_start, class_name AS prediction, count(*) AS docs,
    count(DISTINCT id) AS alerts, count(*) FILTER (located) AS located_docs
FROM {published | timed | split | geocoded | classified}
WHERE text IS NOT NULL AND posted IS NOT NULL
GROUP BY ALL
