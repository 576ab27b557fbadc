WITH alerts AS (
    SELECT id, timezone('UTC', posted) AS created_at, lat, lng, tweet, class_name AS prediction
    FROM {bus_records | messages | timed | split | geocoded | classified}
    WHERE id IS NOT NULL
)
SELECT DISTINCT search_id, id FROM {alerts | searched}
