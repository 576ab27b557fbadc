WITH typed AS (
    SELECT *, if(regexp_full_match(id, '\d+'), try_cast(id AS BIGINT), NULL) AS number
    FROM index_docs
)
SELECT doc_no,
    CASE
        WHEN id IS NOT NULL AND number IS NULL THEN 'bad_id'
        WHEN len(geo) = 2 AND abs(geo[1]) <= 180 AND abs(geo[2]) <= 90 THEN 'ok'
        ELSE 'bad_geo'
    END AS status,
    number AS id, timezone('UTC', created_at) AS created_at, lat, lng, tweet, geo, prediction
FROM typed
