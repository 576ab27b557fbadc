WITH sent AS (SELECT id, list(tweet) AS messages FROM {bus_records | messages | split} GROUP BY id),
stored AS (SELECT id, list(tweet) AS tweets FROM index_docs GROUP BY id)
SELECT id, coalesce(len(messages), 0) AS record_count, coalesce(len(tweets), 0) AS doc_count,
    CASE
        WHEN tweets IS NULL THEN 'not_indexed'
        WHEN messages IS NULL THEN 'index_only'
        WHEN list_has_all(messages, tweets) THEN 'agrees'
        ELSE 'differs'
    END AS status
FROM sent FULL JOIN stored USING (id)
WHERE id IS NOT NULL
