SELECT prediction, (row_number() OVER newest_first)::INT AS rank_no, doc_no, id,
    timezone('UTC', created_at) AS created_at, lat, lng, tweet
FROM {index_docs | current}
WHERE created_at IS NOT NULL
WINDOW newest_first AS (PARTITION BY prediction ORDER BY created_at DESC, doc_no DESC)
QUALIFY rank_no <= 10
