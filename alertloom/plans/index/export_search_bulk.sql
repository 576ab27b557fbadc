SELECT doc_no, id, timezone('UTC', created_at) AS created_at, lat, lng, tweet, geo, prediction
FROM index_docs
WHERE len(geo) = 2 AND abs(geo[1]) <= 180 AND abs(geo[2]) <= 90
