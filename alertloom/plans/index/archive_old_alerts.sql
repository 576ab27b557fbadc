WITH timed AS (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM index_docs)
SELECT doc_no,
    CASE WHEN created_at < TIMESTAMP '2024-03-04 12:00' THEN 'archive' ELSE 'index' END AS stored_in,
    CASE WHEN stored_in = 'archive' THEN created_at::DATE END AS archive_day,
    id, created_at, lat, lng, tweet, geo, prediction
FROM timed
