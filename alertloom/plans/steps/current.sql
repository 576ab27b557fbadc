-- The document written last for each id.
SELECT * FROM input WHERE id IS NOT NULL QUALIFY doc_no = max(doc_no) OVER (PARTITION BY id)
