SELECT * REPLACE (timezone('UTC', created_at) AS created_at), count(*) OVER post AS copies,
    count(DISTINCT tweet) OVER post AS variants
FROM index_docs
WINDOW post AS (PARTITION BY id, if(id IS NULL, doc_no, NULL))
QUALIFY doc_no = max(doc_no) OVER post
