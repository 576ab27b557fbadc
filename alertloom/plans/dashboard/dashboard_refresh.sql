WITH cells AS (
    SELECT doc_no, floor(lat * 100)::BIGINT || ',' || floor(lng * 100)::BIGINT AS cell
    FROM {index_docs | on_map}
)
SELECT 'class' AS panel, prediction AS bucket, count(*) AS docs FROM index_docs GROUP BY 2
UNION ALL
SELECT 'hour', coalesce(strftime(timezone('UTC', created_at), '%Y-%m-%d %H'), 'unknown'), count(*)
FROM index_docs
GROUP BY 2
UNION ALL
SELECT 'cell', coalesce(cell, 'unlocated'), count(*)
FROM index_docs LEFT JOIN cells USING (doc_no)
GROUP BY 2
