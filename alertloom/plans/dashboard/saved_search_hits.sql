SELECT search_id, count(doc_no) AS docs, count(DISTINCT id) AS alerts,
    timezone('UTC', max(created_at)) AS last_at
FROM saved_searches LEFT JOIN {index_docs | searched} USING (search_id)
GROUP BY search_id
