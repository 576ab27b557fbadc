SELECT prediction, count(*) AS docs, count(DISTINCT id) AS alerts,
    count(*) FILTER (doc_no IN (SELECT doc_no FROM {index_docs | on_map})) AS located_docs,
    docs / (SELECT count(*) FROM index_docs) AS doc_share,
    timezone('UTC', min(created_at)) AS first_at, timezone('UTC', max(created_at)) AS last_at
FROM index_docs
GROUP BY prediction
