WITH fetches AS (SELECT DISTINCT id, fetched_at, text FROM posts WHERE text IS NOT NULL),
versions AS (
    SELECT *, fetched_at = min(fetched_at) OVER post AS is_first,
        fetched_at = max(fetched_at) OVER post AS is_last
    FROM {fetches | split | classified}
    WINDOW post AS (PARTITION BY id)
)
SELECT id, timezone('UTC', a.fetched_at) AS first_fetched_at,
    timezone('UTC', b.fetched_at) AS last_fetched_at, a.text AS old_text, b.text AS new_text,
    a.name <> b.name AS moved, a.class_name AS old_prediction, b.class_name AS new_prediction
FROM versions AS a JOIN versions AS b USING (id)
WHERE a.is_first AND b.is_last AND a.text <> b.text
